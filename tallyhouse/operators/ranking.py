"""Exact ntiles, percentiles and top-N rankings without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, when

from tallyhouse.functions.measures import floor_div
from tallyhouse.operators.ordered import (
    accumulate,
    accumulate_in_slices,
    group_size,
    group_sum,
    row_number,
    running_sum,
)
from tallyhouse.operators.skew import HotGroups
from tallyhouse.sources.scratch import materialize


def ntile_bucket(row_num: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the SQL `ntile` bucket for the 1-based `row_num` out of `row_count` rows.

    Bucket sizes differ by at most one row, with the larger buckets first.
    """
    base_size = floor_div(row_count, num_buckets)
    remainder = row_count % num_buckets
    index = row_num - 1
    bucket = when(
        index < remainder * (base_size + 1), floor_div(index, base_size + 1)
    ).otherwise(floor_div(index - remainder, base_size))
    return (bucket + 1).cast("int")


def with_ntiles(
    df: DataFrame,
    scores: Mapping[str, Column],
    tiebreaker_col: str,
    num_buckets: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add an ascending `ntile(num_buckets)` column for each named numeric expression in `scores`.

    `tiebreaker_col` must be unique within a group. All scores are unpivoted and ranked in one pass.
    """
    exploded_scores = posexplode(array(*scores.values())).alias("_score", "_value")
    ranked = accumulate_in_slices(
        [*groups, "_score"],
        df.select("*", exploded_scores),
        ["_value", tiebreaker_col],
        _place=row_number(),
        _size=group_size(),
    ).withColumn("_tile", ntile_bucket(col("_place"), col("_size"), num_buckets))
    return ranked.groupBy(*df.columns).agg(
        *(
            F.max(when(col("_score") == index, col("_tile"))).alias(name)
            for index, name in enumerate(scores)
        )
    )


def value_histogram(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Return the frequency distribution of `value_col` within each group.

    Each distinct value has a count (`occurrences`), a cumulative count (`up_to_here`) and its
    group's total row count (`in_group`).
    """
    counts = materialize(
        df.groupBy(*groups, value_col).agg(count("*").alias("occurrences"))
    )
    return accumulate(
        counts,
        HotGroups.find(counts, groups),
        [value_col],
        up_to_here=running_sum(col("occurrences")),
        in_group=group_sum(col("occurrences")),
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate a `value_histogram` to its nearest-rank percentile, at ceil(n * percent / 100)."""
    meets_percentile = col("up_to_here") * 100 >= col("in_group") * percent
    return F.min(when(meets_percentile, col(value_col)))


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark pushes the filter down as a per-task top-N, so little of a hot group is shuffled.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        col(rank_col) <= limit
    )
