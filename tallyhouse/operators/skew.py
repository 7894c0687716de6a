"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

HOT_GROUP_SETTING = "spark.tallyhouse.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000
# Any group outside the largest 10,000 has under 1/10,000 of the rows, which one task can handle.
MAX_HOT_GROUPS = 10_000
_SAMPLES_PER_HOT_GROUP = 100
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
_BYTES_PER_SPREAD_TASK = 2 * 1024 * 1024
_BYTES_PER_FILE = 128 * 1024 * 1024
# Eight keys per 64-bit word give a false positive rate of about 5%.
_KEYS_PER_BLOOM_WORD = 8
_MAX_BLOOM_WORDS = 1 << 20


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at or above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """The heavily skewed values of `keys`, identified by hash.

    This only routes rows between two equivalent plans, so sampling is sufficient for detection,
    and neither a missed key nor a hash collision can affect the result.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotGroups":
        threshold = get_hot_group_threshold(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
        largest_groups = (
            rows.select(*keys)
            .sample(fraction=fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("hash"))
            .count()
            .filter(col("count") >= threshold * fraction)
            .orderBy(desc("count"))
            .limit(MAX_HOT_GROUPS)
        )
        return cls(
            tuple(keys), tuple(group["hash"] for group in largest_groups.collect())
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        if not self:
            return lit(False)
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return expr(f"xxhash64({quoted_keys}) in ({', '.join(map(str, self.hashes))})")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those from regular groups and those from hot groups."""
        return rows.filter(~self.is_hot()), rows.filter(self.is_hot())

    def join(
        self, rows: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to a lookup with at most one row per key, without shuffling hot rows.

        Lookup rows for hot keys, at most `MAX_HOT_GROUPS`, are broadcast. `how` may be any join
        type that drops unmatched rows of `per_group`.
        """
        keys = list(self.keys)
        if not self:
            return rows.join(per_group, keys, how)
        regular_rows, hot_rows = self.split(rows)
        regular_lookup, hot_lookup = self.split(per_group)
        return regular_rows.join(regular_lookup, keys, how).unionByName(
            hot_rows.join(broadcast(hot_lookup), keys, how)
        )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on input files and ignores `explode` fan-out."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_broadcast(rows: DataFrame) -> bool:
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def num_partitions_for_fanout(materialized_df: DataFrame) -> int:
    """Return the partition count for a fan-out of `materialized_df`, which Spark underestimates."""
    spark = materialized_df.sparkSession
    partitions_by_size = _estimated_bytes(materialized_df) // _BYTES_PER_SPREAD_TASK
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), max_partitions
    )


def num_partitions_for_rows(materialized_df: DataFrame, rows_per_task: int) -> int:
    """Return a partition count targeting `rows_per_task`, with at least one partition per core."""
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(materialized_df.count() / rows_per_task), num_cores)


def coalesce_by_size(rows: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Coalesce `rows` without a shuffle.

    Targets one partition per 128 MB of `materialized_df`, and at least one per core.
    """
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        max(
            min(_estimated_bytes(materialized_df) // _BYTES_PER_FILE, 2**31 - 1),
            num_cores,
        )
    )


def materialize_compact(rows: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Materialize a cheap transformation of `materialized_df`, coalescing to avoid small files."""
    return materialize(coalesce_by_size(rows, materialized_df))


def prepare_lookup(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per `key`, adding a broadcast hint if the input is small enough.

    Since the key is known to be unique, Spark can eliminate a left join whose values are unused.
    """
    if _estimated_bytes(rows) > MAX_BROADCAST_BYTES:
        return rows.groupBy(key).agg(*aggregates)
    return broadcast(rows.coalesce(1).groupBy(key).agg(*aggregates))


def skewed_join(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup with at most one row per key, avoiding skewed shuffle partitions.

    Hot key detection only runs if `per_group` is too large to broadcast in full.
    """
    if _fits_broadcast(per_group):
        return rows.join(per_group, list(keys), how)
    return HotGroups.find(rows, keys).join(rows, per_group, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df`, which must have distinct rows and matching column types.

    If `keys_df` is too large to broadcast, a bounded-size Bloom filter drops most non-matching
    rows before the shuffle for the exact join.
    """
    keys_df, keys = materialize(keys_df), keys_df.columns
    if not _fits_broadcast(keys_df):
        num_words = min(keys_df.count() // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
        key_hash = xxhash64(*keys)
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            call_function("shiftleft", one, pos) for pos in bit_positions
        )
        word_index = pmod(shiftright(key_hash, 12), lit(num_words))
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            mask.bitwiseAND(col("_bits")) == mask
        )
        rows = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    return skewed_join(rows, keys_df, keys, "left_semi")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join two materialized DataFrames, salting `key` to handle many-to-many skew.

    The number of salt buckets per key scales with its output size. `left` rows are assigned to
    buckets by hashing the `spread_by` column, and `right` rows are replicated to every bucket.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    num_salts = least(
        ceil(left_count * right_count / get_hot_group_threshold(left.sparkSession)),
        left_count,
    )
    salt_counts = materialize(
        tagged_keys.groupBy(key).agg(num_salts.alias("lanes")).filter("lanes > 0")
    )
    salted_left, replicated_right = (
        skewed_join(rows, salt_counts, [key]).withColumn("lane", salt).drop("lanes")
        for rows, salt in (
            (left, pmod(xxhash64(spread_by), col("lanes"))),
            (right, explode(sequence(lit(0), col("lanes") - 1))),
        )
    )
    repartitioned_left = salted_left.repartition(
        num_partitions_for_fanout(left), key, "lane"
    )
    return repartitioned_left.join(replicated_right, [key, "lane"]).drop("lane")
