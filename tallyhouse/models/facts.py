"""The atomic line fact and its invoice-level rollup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.lines import (
    GUEST_ID,
    RETURN_PREFIX,
    is_cancelled_invoice,
    signed_amount,
)
from tallyhouse.functions.measures import MONEY, money_sum
from tallyhouse.models.dimensions import with_product_type
from tallyhouse.operators.ordered import accumulate, row_number, running_sum
from tallyhouse.operators.skew import HotGroups, num_partitions_for_rows

LINE_KEY = ("invoice_id", "line_number")
FACT_COLUMNS = (
    "invoice_id",
    "stock_code",
    "country",
    "invoice_date",
    "transaction_type",
    "is_merchandise",
    "quantity",
    "unit_price",
    "line_amount",
    "customer_id",
    "line_number",
    "invoice_ts",
    "_loaded_at",
)
# Lines that tie on all of these columns are identical in the fact, so numbering is deterministic.
LINE_ORDER = (
    "invoice_ts",
    "stock_code",
    "quantity",
    "unit_price",
    "_loaded_at",
    "customer_id",
    "country",
)
_LINES_PER_TASK = 750_000


def _line_amount() -> Column:
    """Return the signed line amount. Overflow fails the job, even with ANSI mode off."""
    amount = signed_amount()
    overflow_error = expr(
        "raise_error('line amount too large on invoice ' || invoice_id)"
    )
    return coalesce(
        amount.try_cast("decimal(18,2)"), when(isnotnull(amount), overflow_error)
    )


def classify(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set `transaction_type` and `is_merchandise` from the lookup of non-merchandise codes.

    Cancellation takes precedence over stock code (refunded postage is a return), and stock code
    over price (free postage is postage, while free merchandise is a stock adjustment).
    """
    transaction_type = expr(f"""
        case
            when startswith(invoice_id, '{RETURN_PREFIX}') then 'return'
            when not is_merchandise then product_type
            when unit_price = 0 then 'adjustment'
            else 'sale'
        end
    """)
    enriched_df = with_product_type(lines, lookup)
    return enriched_df.withColumn("transaction_type", transaction_type).drop(
        "product_type"
    )


def build_fact_lines(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the line fact without line numbers, which most queries do not need.

    Requires no shuffle and also supports streaming DataFrames.
    """
    lines = classify(staged, lookup).withColumns(
        {
            "invoice_date": day_of("invoice_ts"),
            "line_amount": _line_amount(),
            "customer_id": coalesce("customer_id", lit(GUEST_ID)),
        }
    )
    return lines.select(*(column for column in FACT_COLUMNS if column != "line_number"))


def number_lines(lines: DataFrame, hot_invoices: HotGroups | None = None) -> DataFrame:
    """Number the lines of each invoice from 1. `lines` must contain complete invoices."""
    if hot_invoices is None:
        hot_invoices = HotGroups.find(lines, ["invoice_id"])
    numbered_df = accumulate(lines, hot_invoices, LINE_ORDER, place=row_number())
    return numbered_df.withColumn("line_number", col("place").cast("int")).select(
        *FACT_COLUMNS
    )


def repartition_by_day_range(lines: DataFrame, secondary_key: str) -> DataFrame:
    """Range-partition lines by invoice date, splitting high-volume days on `secondary_key`."""
    num_partitions = num_partitions_for_rows(lines, _LINES_PER_TASK)
    return lines.repartitionByRange(num_partitions, "invoice_date", secondary_key)


def number_lines_by_day(lines: DataFrame) -> DataFrame:
    """Number lines like `number_lines`, in one shuffle that also clusters them for monthly writes.

    Lines are numbered in timestamp order, so each day of an invoice can be numbered independently.
    Later days are offset by the count of earlier lines. An extra row carries that offset and
    sorts first because its timestamp is null.
    """
    keys = ["invoice_date", "invoice_id"]
    invoice_window = Window.partitionBy("invoice_id").orderBy("invoice_date")
    offset = F.sum("count").over(
        invoice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines.groupBy(*keys).count().select(*keys, offset.alias("earlier_lines"))
    )
    # The amount is cheaper to recompute than to shuffle.
    combined_df = lines.drop("line_amount").unionByName(
        offsets_df.filter("earlier_lines > 0"), allowMissingColumns=True
    )
    numbered_df = accumulate(
        combined_df.repartitionByRange(
            num_partitions_for_rows(lines, _LINES_PER_TASK), *keys
        ),
        HotGroups.find(lines, keys),
        LINE_ORDER,
        place=running_sum(coalesce("earlier_lines", lit(1))),
    )
    return (
        numbered_df.filter("earlier_lines is null")
        .withColumns(
            {"line_number": col("place").cast("int"), "line_amount": _line_amount()}
        )
        .select(*FACT_COLUMNS)
    )


def line_fact(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one classified row per physical invoice line, with a signed amount and line number."""
    return number_lines(build_fact_lines(staged, lookup))


def aggregate_invoice_parts(lines: DataFrame) -> DataFrame:
    """Aggregate lines across products, which typically leaves one or two rows per invoice."""
    group_cols = "customer_id", "country", "transaction_type", "is_merchandise"
    return lines.groupBy("invoice_id", "invoice_date", "_loaded_at", *group_cols).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("line_amount"),
    )


def invoice_fact(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per invoice.

    If an invoice's lines have conflicting buyers, the greatest (customer_id, country) pair is
    used, so an account takes precedence over a guest and the result is deterministic.
    """
    hot_invoices = HotGroups.find(lines, ["invoice_id"])
    # Pre-aggregate very large invoices by product to keep each `collect_set` small.
    invoices_df = lines.groupBy(
        "invoice_id", when(hot_invoices.is_hot(), col("stock_code"))
    ).agg(
        F.max(struct("customer_id", "country")).alias("buyer"),
        F.min("invoice_date").alias("invoice_date"),
        count("*").alias("lines"),
        size(collect_set("stock_code")).cast("bigint").alias("products"),
        F.sum("quantity").alias("units"),
        money_sum("line_amount").alias("net"),
        money_sum("line_amount", col("is_merchandise")).alias("merchandise"),
    )
    if hot_invoices:
        invoices_df = invoices_df.groupBy("invoice_id").agg(
            F.max("buyer").alias("buyer"),
            F.min("invoice_date").alias("invoice_date"),
            *(
                F.sum(c).alias(c)
                for c in ("lines", "products", "units", "net", "merchandise")
            ),
        )
    return invoices_df.select(
        "invoice_id",
        "buyer.*",
        "invoice_date",
        is_cancelled_invoice().alias("is_cancelled"),
        col("lines").alias("line_count"),
        col("products").alias("distinct_product_count"),
        col("units").alias("total_quantity"),
        col("merchandise").cast(MONEY).alias("merchandise_revenue"),
        expr("net - merchandise").cast(MONEY).alias("non_merchandise_revenue"),
        col("net").cast(MONEY).alias("net_revenue"),
    )
