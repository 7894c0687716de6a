"""Audits that report anomalies not covered by the data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallyhouse.functions.dates import day_of, is_on_days
from tallyhouse.functions.lines import is_purchase, is_return, is_sale, signed_amount
from tallyhouse.functions.measures import MONEY, money_sum, integer_sum
from tallyhouse.functions.text import is_product_number
from tallyhouse.loading.validation import accepted_lines
from tallyhouse.models.facts import number_lines
from tallyhouse.operators.fingerprints import find_mismatched_days
from tallyhouse.operators.ranking import percentile_of, value_histogram
from tallyhouse.operators.skew import HotGroups
from tallyhouse.schemas import SOURCE_COLUMNS
from tallyhouse.sources.scratch import materialize

PRICE_OUTLIER_FACTOR = 10


def _count_occurrences_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per distinct raw line, with its occurrence counts in `left` and `right`."""

    def tag_side(lines: DataFrame, is_left: bool) -> DataFrame:
        return lines.select(*SOURCE_COLUMNS, lit(is_left).alias("is_left"))

    return (
        tag_side(left, True)
        .unionByName(tag_side(right, False))
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
        )
        .withColumn("invoice_day", day_of("invoice_date"))
    )


def drift_by_day(sheets: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarize row differences between the raw table and the sheets by day, counting duplicates.

    Only days with mismatched fingerprints are shuffled for the exact comparison.
    """
    days = find_mismatched_days(
        accepted_lines(sheets), raw, "invoice_date", SOURCE_COLUMNS
    )
    source = accepted_lines(sheets.filter(is_on_days("invoicedate", days)))
    count_diff = col("left") - col("right")
    return (
        _count_occurrences_by_side(source, raw.filter(is_on_days("invoice_date", days)))
        .groupBy("invoice_day")
        .agg(
            integer_sum("left").alias("source_rows"),
            integer_sum("right").alias("raw_rows"),
            integer_sum(count_diff, count_diff > 0).alias("missing_rows"),
            integer_sum(-count_diff, count_diff < 0).alias("surplus_rows"),
            money_sum(count_diff * signed_amount(), count_diff != 0).alias(
                "amount_difference"
            ),
        )
        .filter(col("missing_rows") + col("surplus_rows") > 0)
    )


def count_duplicates_by_day(
    first_sheet: DataFrame, second_sheet: DataFrame
) -> DataFrame:
    """Return daily counts and amounts of duplicates across the two sheets and within a sheet."""
    overlap_count = least("left", "right")
    repeat_count = greatest("left", "right") - 1
    return (
        _count_occurrences_by_side(first_sheet, second_sheet)
        .groupBy("invoice_day")
        .agg(
            integer_sum(col("left") + col("right")).alias("row_count"),
            integer_sum(overlap_count).alias("overlap_rows"),
            money_sum(overlap_count * signed_amount(), overlap_count > 0).alias(
                "overlap_amount"
            ),
            integer_sum(repeat_count).alias("repeated_rows"),
            money_sum(repeat_count * signed_amount(), repeat_count > 0).alias(
                "repeated_amount"
            ),
        )
        .filter(col("overlap_rows") + col("repeated_rows") > 0)
    )


def find_inconsistent_invoices(lines: DataFrame) -> DataFrame:
    """Return one row per invoice and violated rule; `found` counts distinct values or bad lines."""
    is_negative = (col("quantity") < 0) | (col("unit_price") < 0)
    # Pre-aggregation reduces a consistent invoice to one row, so the distinct counts are cheap.
    pre_aggregated = lines.groupBy(
        "invoice_id", "customer_id", "country", "invoice_date"
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("line_amount").alias("net_revenue"),
        count_if(is_return() & (col("quantity") >= 0)).alias("return_not_negative"),
        count_if(is_sale() & is_negative).alias("negative_sale"),
    )

    def null_unless_above(count: Column, threshold: int) -> Column:
        return when(count > threshold, count)

    rules = {
        "many_customers": null_unless_above(count_distinct("customer_id"), 1),
        "many_countries": null_unless_above(count_distinct("country"), 1),
        "many_days": null_unless_above(count_distinct("invoice_date"), 1),
        "return_not_negative": null_unless_above(F.sum("return_not_negative"), 0),
        "negative_sale": null_unless_above(F.sum("negative_sale"), 0),
    }
    return (
        pre_aggregated.groupBy("invoice_id")
        .agg(
            integer_sum("line_count").alias("line_count"),
            money_sum("net_revenue").alias("net_revenue"),
            *(expr.alias(rule) for rule, expr in rules.items()),
        )
        .unpivot(
            ["invoice_id", "line_count", "net_revenue"],
            list(rules),
            "rule_name",
            "found",
        )
        .filter(isnotnull("found"))
        .select("invoice_id", "rule_name", "found", "line_count", "net_revenue")
    )


def find_nonstandard_codes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return merchandise stock codes that do not match the product number format."""
    is_nonstandard = col("is_merchandise") & ~is_product_number("stock_code")
    usage_stats = (
        lines.filter(is_nonstandard)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("invoice_id").alias("invoice_count"),
            money_sum("line_amount").alias("net_revenue"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
    )
    return (
        products.filter(is_nonstandard)
        .select("stock_code", "description")
        .join(usage_stats, "stock_code")
    )


def find_price_outliers(
    lines: DataFrame, factor: int = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Return purchases priced more than `factor` times above or below their product's exact median.

    Outliers are rare, so only invoices that contain one are sorted to assign line numbers.
    """
    medians = materialize(
        value_histogram(lines.filter(is_purchase()), ["stock_code"], "unit_price")
        .groupBy("stock_code")
        .agg(percentile_of("unit_price", 50).alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    hot_products = HotGroups.find(lines, ["stock_code"])
    hot_invoices = HotGroups.find(lines, ["invoice_id"])

    def filter_outliers(df: DataFrame) -> DataFrame:
        with_medians = hot_products.join(df.filter(is_purchase()), medians)
        return with_medians.filter(
            (price > median * factor) | (price * factor < median)
        )

    outlier_invoice_ids = materialize(
        filter_outliers(lines).select("invoice_id").distinct()
    )
    numbered_lines = number_lines(
        hot_invoices.join(lines, outlier_invoice_ids, "left_semi"), hot_invoices
    )
    return filter_outliers(numbered_lines).select(
        "invoice_id",
        "line_number",
        "stock_code",
        "quantity",
        "unit_price",
        "median_price",
        (col("quantity") * (price - median)).cast(MONEY).alias("excess_amount"),
    )
