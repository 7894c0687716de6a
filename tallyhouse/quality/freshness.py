"""Source freshness check for the raw table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from tallyhouse.functions.dates import local_time

# Give the nightly load a 12-hour grace period before warning.
FRESHNESS_LIMIT = timedelta(hours=36)


def check_freshness(
    raw_df: DataFrame,
    check_times: Sequence[datetime],
    max_age: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Return the latest load's age per check time, with 'warn' if stale or missing, else 'pass'."""
    age = col("as_of") - col("last_loaded_at")
    is_fresh = col("age_seconds") <= int(max_age.total_seconds())
    return (
        raw_df.agg(F.max("_loaded_at").alias("last_loaded_at"))
        .select(
            explode(array(*map(local_time, check_times))).alias("as_of"),
            "last_loaded_at",
        )
        .withColumn("age_seconds", age.cast("interval second").cast("bigint"))
        .withColumn("status", when(is_fresh, "pass").otherwise("warn"))
    )
