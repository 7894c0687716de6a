"""Order-independent checksums for comparing large tables without shuffling their rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from tallyhouse.functions.dates import day_of


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash whose sum is an order-independent, duplicate-sensitive checksum."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")


def fingerprint(df: DataFrame) -> str:
    """Return a hex checksum of the DataFrame's contents, independent of row order."""
    (hash_sum,) = df.agg(F.sum(row_hash(df.columns))).first()
    return f"{int(hash_sum or 0) % 2**64:016x}"


def find_mismatched_days(
    left: DataFrame, right: DataFrame, timestamp_col: str, columns: Sequence[str]
) -> list[date]:
    """Return the sorted dates of `timestamp_col` where `left` and `right` differ on `columns`."""
    day = day_of(timestamp_col).alias("day")
    hash_expr = row_hash(columns)
    checksum_diffs = (
        left.select(day, hash_expr.alias("balance"))
        .union(right.select(day, -hash_expr))
        .groupBy("day")
        .agg(F.sum("balance").alias("balance"))
    )
    return sorted(row.day for row in checksum_diffs.filter("balance != 0").collect())
