"""Ordered window functions that scale to arbitrarily large groups.

A Spark window sorts each group in a single task. This module instead range-partitions large groups
into consecutive slices. Each slice is windowed independently and aggregated to one summary row. A
second window over those summaries supplies the values needed from preceding and following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.skew import HotGroups
from tallyhouse.sources.scratch import materialize

# Called as add_measures(rows, order, name=measure, ...); adds one column per measure.
Accumulate = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed over range-partitioned slices."""

    within: Callable[[WindowSpec], Column]
    """Computes the local result over the ordered rows of one group or slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to one value, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from its group's ordered slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the `within` and `carry` results into the final value."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_preceding(summary: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(summary).over(_preceding_frame(window)), lit(0))


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: count("*"),
        carry=_sum_preceding,
        combine=lambda within, carry: within + carry,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum of a non-null `value`, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=_sum_preceding,
        combine=lambda within, carry: within + carry,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Compute the sum of `value` over the entire group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda _, carry: carry,
    )


def group_size() -> WindowMeasure:
    return group_sum(lit(1))


def preceding_max(value: Column) -> WindowMeasure:
    """Compute the maximum `value` over preceding rows, or null if there is none."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def preceding_last(value: Column) -> WindowMeasure:
    """Get the last non-null `value` from preceding rows, or null if there is none."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the next row's `value` (SQL `lead`), or null on the last row. Values must be non-null."""
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def _accumulate_unsliced(
    groups: Sequence[str],
    rows: DataFrame,
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    window = Window.partitionBy(*groups).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def accumulate_in_slices(
    groups: Sequence[str],
    rows: DataFrame,
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `measures` over a few large groups, or over the whole DataFrame if `groups` is empty.

    `order` is ascending (negate a numeric column for descending) and should be unique within a
    group, since tied rows cannot be split across slices.
    """
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced = materialize(
        rows.repartitionByRange(*groups, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # The struct provides a join key even without grouping columns, and makes the join null-safe.
    sliced = sliced.withColumn("_group", struct(lit(0).alias("_any"), *groups))
    slice_keys = ["_group", "_slice"]
    sort_key = struct(*order)
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    carry_values = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *slice_keys,
            *(
                m.carry(col(n), summary_window).alias(f"_{n}")
                for n, m in measures.items()
            ),
        )
    )
    return (
        _accumulate_unsliced(slice_keys, sliced, order, **measures)
        .join(carry_values, slice_keys)
        .select(
            *rows.columns,
            *(m.combine(col(n), col(f"_{n}")).alias(n) for n, m in measures.items()),
        )
    )


def _accumulate_hot(
    groups: Sequence[str],
    rows: DataFrame,
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    # A materialized row ID breaks ties, so even duplicate rows split consistently across retries.
    rows_with_id = materialize(
        rows.withColumn("_serial", monotonically_increasing_id())
    )
    return accumulate_in_slices(
        groups, rows_with_id, [*order, "_serial"], **measures
    ).drop("_serial")


def apply_per_group(
    rows: DataFrame,
    hot_groups: HotGroups,
    transform: Callable[[DataFrame, Accumulate], DataFrame],
) -> DataFrame:
    """Apply `transform`, which may add measures repeatedly, within each group of `hot_groups.keys`.

    Regular groups use standard windows that share one shuffle; only hot groups incur slicing costs.
    """
    add_unsliced = partial(_accumulate_unsliced, hot_groups.keys)
    add_sliced = partial(_accumulate_hot, hot_groups.keys)
    if not hot_groups:
        return transform(rows, add_unsliced)
    regular_rows, hot_rows = hot_groups.split(rows)
    return transform(regular_rows, add_unsliced).unionByName(
        transform(hot_rows, add_sliced)
    )


def accumulate(
    rows: DataFrame,
    hot_groups: HotGroups,
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `measures` within each group, handling skew from a few very large groups."""
    return apply_per_group(
        rows, hot_groups, lambda df, add_measures: add_measures(df, order, **measures)
    )
