"""Merge overlapping or nearby time intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from tallyhouse.functions.dates import duration, descending_time_key
from tallyhouse.operators.ordered import (
    Accumulate,
    preceding_last,
    preceding_max,
    apply_per_group,
)
from tallyhouse.operators.skew import HotGroups


def merge_intervals(
    df: DataFrame,
    hot_groups: HotGroups,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Replace each row's `start_col` and `end_col` with the bounds of its merged interval.

    Within each group of `hot_groups.keys`, an interval is merged with the preceding ones if it
    starts at most `max_gap` after their latest end.
    """

    def merge_bounds(intervals: DataFrame, add_measures: Accumulate) -> DataFrame:
        intervals = add_measures(
            intervals, [start_col], _reached=preceding_max(col(end_col))
        )
        is_within_gap = (
            col(start_col) <= col("_reached") + duration(max_gap)
        ).eqNullSafe(True)
        new_start = when(~is_within_gap, col(start_col))
        intervals = add_measures(
            intervals, [start_col, is_within_gap], _opened=preceding_last(new_start)
        )
        intervals = intervals.withColumn(start_col, coalesce(new_start, "_opened"))

        # With ends sorted descending, the running max of (start, end) is the row's merged interval.
        bounds = struct(start_col, end_col)
        intervals = add_measures(
            intervals,
            [start_col, descending_time_key(end_col)],
            _widest=preceding_max(bounds),
        )
        return intervals.withColumn(
            end_col, greatest(bounds, "_widest")[end_col]
        ).select(*df.columns)

    return apply_per_group(df, hot_groups, merge_bounds)
