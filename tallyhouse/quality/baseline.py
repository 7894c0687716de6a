"""CSV baseline of monthly net revenue, used to verify that a rebuild leaves totals unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.lines import signed_amount
from tallyhouse.functions.measures import MONEY, money_sum, is_within_one_cent
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.scratch import materialize

BASELINE_SCHEMA = f"invoice_mth date, net_revenue {MONEY}"


def write_baseline(raw_lines: DataFrame, path: str) -> int:
    """Write monthly net revenue to a new directory, and return the number of months."""
    monthly_revenue = materialize(
        raw_lines.groupBy(month_start("invoice_date").alias("invoice_mth")).agg(
            money_sum(signed_amount()).alias("net_revenue")
        )
    )
    write_csv(monthly_revenue.sortWithinPartitions("invoice_mth"), path)
    return monthly_revenue.count()


def read_baseline(
    spark: SparkSession, path: str, expected_months: int | None = None
) -> DataFrame:
    """Read a baseline, raising if `expected_months` is given and the row count does not match."""
    baseline = read_csv(spark, path, BASELINE_SCHEMA)
    if (
        expected_months is not None
        and (actual_months := baseline.count()) != expected_months
    ):
        raise DataQualityError(
            f"{path} holds {actual_months} months instead of {expected_months}"
        )
    return baseline


def compare_with_baseline(monthly_revenue: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row per month in either input, showing whether revenue matches to the cent."""
    expected = baseline.select(
        col("invoice_mth").alias("invoice_month"),
        col("net_revenue").alias("baseline_revenue"),
    )
    difference = (col("net_revenue") - col("baseline_revenue")).cast(MONEY)
    status = (
        when(isnull("net_revenue"), "missing")
        .when(isnull("baseline_revenue"), "extra")
        .when(is_within_one_cent(difference), "match")
        .otherwise("differs")
    )
    return expected.join(
        monthly_revenue.select("invoice_month", "net_revenue"), "invoice_month", "full"
    ).withColumns({"difference": difference, "status": status})
