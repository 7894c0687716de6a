"""Jobs that build one model directly from an input directory, store it and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import CALENDAR, LINES, RAW, STAGING, StarSchema
from tallyhouse.models.dimensions import get_calendar_bounds, build_date_dimension
from tallyhouse.models.staging import stage
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse


def _store(
    name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return Warehouse(spark, warehouse_dir).store(
        name, StarSchema.over(spark, data_dir)[name]
    )


def stg_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with normalized stock codes and register them as a temp view."""
    staged = stage(read_input(spark, data_dir, RAW))
    staged.createOrReplaceTempView(STAGING)
    return staged


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension for 2009 to 2012, extended by whole years to cover every line."""
    bounds = get_calendar_bounds(read_input(spark, data_dir, RAW))
    return Warehouse(spark, warehouse_dir).store(
        CALENDAR, build_date_dimension(spark, *bounds)
    )


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one row per stock code with its latest known description, type and activity span."""
    return _store("dim_products", spark, data_dir, warehouse_dir)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one row per customer with their latest country, plus an unknown member for guests."""
    return _store("dim_customers", spark, data_dir, warehouse_dir)


def fct_invoice_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the atomic fact of classified, signed and numbered lines, partitioned by month."""
    return _store(LINES, spark, data_dir, warehouse_dir)


def fct_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one row per invoice with its buyer, size and revenue, partitioned by month."""
    return _store("fct_invoices", spark, data_dir, warehouse_dir)


def mart_revenue_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute gross, cancelled and net revenue, invoice counts and stock adjustments by day."""
    return _store("mart_revenue_daily", spark, data_dir, warehouse_dir)


def mart_revenue_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute gross, cancelled and net revenue, invoice counts and stock adjustments by month."""
    return _store("mart_revenue_monthly", spark, data_dir, warehouse_dir)


def mart_revenue_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute gross, cancelled and net revenue, invoice counts and stock adjustments by country."""
    return _store("mart_revenue_by_country", spark, data_dir, warehouse_dir)


def mart_daily_transaction_detail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute quantity and revenue by product, country and day, with returns in separate rows."""
    return _store("mart_daily_transaction_detail", spark, data_dir, warehouse_dir)


def mart_customer_rfm(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary quintiles, and their segment."""
    return _store("mart_customer_rfm", spark, data_dir, warehouse_dir)
