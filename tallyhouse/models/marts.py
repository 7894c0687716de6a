"""Thin rollups of the line fact. Each revenue measure is defined once and shared by all grains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.lines import is_adjustment, is_return
from tallyhouse.functions.measures import MONEY, money_sum, integer_sum


def aggregate_invoice_subtotals(lines: DataFrame, grain: str) -> DataFrame:
    """Pre-aggregate lines by `grain` and invoice, as input to `aggregate_revenue_measures`.

    An invoice's lines are co-located, so this reduces them before the shuffle and spreads a skewed
    day or country across all tasks. Counting the resulting rows replaces two distinct counts. An
    invoice never mixes return and non-return lines.
    """
    net = F.sum("line_amount")
    is_cancelled = bool_or(is_return())
    return lines.groupBy(grain, "invoice_id").agg(
        net.alias("net"),
        when(is_cancelled, net).alias("returned"),
        expr("sum(line_amount) filter (where not is_merchandise)").alias(
            "non_merchandise"
        ),
        F.sum(when(is_adjustment(), col("quantity"))).alias("adjusted_units"),
        lit(1).alias("invoices"),
        is_cancelled.cast("int").alias("cancelled_invoices"),
    )


def aggregate_revenue_measures(subtotals_df: DataFrame, grain: str) -> DataFrame:
    """Compute the eight revenue measures by `grain`. Cancelled revenue is reported as positive."""
    net, returned, non_merchandise = map(
        money_sum, ("net", "returned", "non_merchandise")
    )
    return subtotals_df.groupBy(grain).agg(
        (net - returned).cast(MONEY).alias("gross_revenue"),
        (-returned).alias("cancelled_revenue"),
        net.alias("net_revenue"),
        (net - non_merchandise).cast(MONEY).alias("merchandise_revenue"),
        non_merchandise.alias("non_merchandise_revenue"),
        integer_sum("invoices").alias("total_invoice_count"),
        integer_sum("cancelled_invoices").alias("cancelled_invoice_count"),
        integer_sum("adjusted_units").alias("adjustment_quantity"),
    )


def revenue_by(lines: DataFrame, grain: str) -> DataFrame:
    """Compute the revenue measures by `grain`, which can be any column of `lines`."""
    return aggregate_revenue_measures(aggregate_invoice_subtotals(lines, grain), grain)


def daily_revenue(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "invoice_date")


def monthly_revenue(lines: DataFrame) -> DataFrame:
    with_month_df = lines.withColumn("invoice_month", month_start("invoice_date"))
    return revenue_by(with_month_df, "invoice_month")


def country_revenue(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "country")


def transaction_detail(lines: DataFrame) -> DataFrame:
    """Compute quantity and revenue by product, country and day, with returns in separate rows."""
    return lines.groupBy(
        "stock_code",
        "country",
        col("invoice_date").alias("report_date"),
        is_return().alias("is_cancelled"),
        "is_merchandise",
    ).agg(
        integer_sum("quantity").alias("total_quantity"),
        integer_sum("quantity", is_adjustment()).alias("adjustment_quantity"),
        money_sum("line_amount").alias("line_revenue"),
    )
