"""The line fact joined to its dimensions, for queries on dimension attributes."""

from pyspark.sql import DataFrame

from tallyhouse.operators.skew import skewed_join


def with_dimensions(
    lines: DataFrame,
    calendar_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
) -> DataFrame:
    """Enrich each line with its date, product and customer attributes.

    Left joins keep every line, with nulls where a stale dimension has no match. Guest lines, a
    quarter of the total, share one hot key; the skew-aware join matches them to the unknown
    member without sending them all to one task.
    """
    dimensions_by_key = {
        "invoice_date": calendar_df.withColumnRenamed("date_day", "invoice_date"),
        "stock_code": products_df.select("stock_code", "description", "product_type"),
        "customer_id": customers_df.selectExpr(
            "customer_id",
            "country as home_country",
            "first_invoice_date as customer_since",
        ),
    }
    for join_key, dimension_df in dimensions_by_key.items():
        lines = skewed_join(lines, dimension_df, [join_key], "left")
    return lines
