"""Validate sheet rows and map the accepted ones to the raw table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyhouse.functions.dates import truncate_to_seconds
from tallyhouse.sources.sheets import REQUIRED_CELLS

ACCEPTED = "accepted"
# The smallest price that overflows decimal(10,2) after rounding. Spark also orders NaN above it.
_PRICE_LIMIT = 99_999_999.995


def with_verdict(sheets: DataFrame) -> DataFrame:
    """Add a `verdict` column with each row's first validation failure, or 'accepted'."""
    null_checks = [when(isnull(column), f"null_{column}") for column in REQUIRED_CELLS]
    price_check = when(F.abs("price") >= _PRICE_LIMIT, "bad_price")
    return sheets.withColumn(
        "verdict", coalesce(*null_checks, price_check, lit(ACCEPTED))
    )


def rejected_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their verdict."""
    return with_verdict(sheets).filter(col("verdict") != ACCEPTED)


def accepted_lines(sheets: DataFrame) -> DataFrame:
    """Return the valid rows with the raw table's column names and types. Text is left unchanged.

    This is the only float-to-decimal conversion for money. It rounds the float's shortest decimal
    representation to cents.
    """
    return (
        with_verdict(sheets)
        .filter(col("verdict") == ACCEPTED)
        .select(
            col("invoice").alias("invoice_id"),
            col("stockcode").alias("stock_code"),
            "description",
            "quantity",
            truncate_to_seconds("invoicedate").alias("invoice_date"),
            col("price").try_cast("decimal(10,2)").alias("unit_price"),
            "customer_id",
            "country",
            "sheet_name",
        )
    )


def count_verdicts(sheets: DataFrame) -> DataFrame:
    """Return the row count and invoice timestamp range for each sheet and verdict."""
    return (
        with_verdict(sheets)
        .groupBy("sheet_name", "verdict")
        .agg(
            count("*").alias("row_count"),
            F.min("invoicedate").alias("first_invoice_ts"),
            F.max("invoicedate").alias("last_invoice_ts"),
        )
    )
