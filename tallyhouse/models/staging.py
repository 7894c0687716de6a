"""Thin staging view over the raw invoice lines, shared by all downstream models."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import normalize_code
from tallyhouse.schemas import RAW_COLUMNS


def stage(raw: DataFrame) -> DataFrame:
    """Normalize `stock_code` and rename `invoice_date` to `invoice_ts`, keeping every row."""
    return (
        raw.select(*RAW_COLUMNS)
        .withColumn("stock_code", normalize_code("stock_code"))
        .withColumnRenamed("invoice_date", "invoice_ts")
    )
