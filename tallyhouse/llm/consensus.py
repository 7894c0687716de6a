"""Bulk verification of large near-duplicate groups by comparing each member with a consensus set.

A group's *core* is the set of shingles found in most of its members. A member's *deviations* are
the core shingles it is missing and the non-core shingles it adds. Two members that share `common`
deviations have a Jaccard similarity of at least `t` if and only if

    (missing_1 + t added_1) + (missing_2 + t added_2) - (1 - t) core <= (1 + t) common

The left-hand side is a sum of one value per member, its *excess*. If that sum is not positive, the
two members are linked regardless of their deviations, and a histogram counts these links without
generating pairs. Any other pair can only be linked if it shares a deviation.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    explode,
    first,
    size,
    when,
)

from tallyhouse.operators.skew import materialize_compact, skewed_join
from tallyhouse.sources.scratch import materialize

Counts = TypeVar("Counts", Column, np.ndarray)


def compute_excess(
    threshold: Fraction,
    added: Counts,
    missing: Counts | int = 0,
    core_size: Counts | int = 0,
) -> Counts:
    """Return a member's contribution to the inequality's left-hand side, scaled to an integer."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        2 * (denominator * missing + numerator * added)
        - (denominator - numerator) * core_size
    )


def allowance(threshold: Fraction, common: Counts) -> Counts:
    """Return the inequality's right-hand side, on the same scale as `compute_excess`."""
    return 2 * (threshold.numerator + threshold.denominator) * common


def compare_with_core(
    members: DataFrame, shingles: Column, threshold: Fraction
) -> DataFrame:
    """Replace each member's `text` with its `deviations` and `excess`.

    Each row is one of the `count` members of a `group` and belongs to one `slice` out of `slices`.
    A core is at most twice the size of an average member and is replicated once per slice.
    """
    cores = (
        members.select("group", "count", "slices", explode(shingles).alias("shingle"))
        .groupBy("group", "count", "slices", "shingle")
        .agg(count("*").alias("holders"))
        .filter("2 * holders > count")
        .groupBy("group", "slices")
        .agg(collect_list("shingle").alias("core"))
        .selectExpr("group", "core", "explode(sequence(0, slices - 1)) as slice")
    )
    core = coalesce("core", array().cast("array<long>"))
    diff_cols = {
        "added": array_except(shingles, core),
        "lacked": array_except(core, shingles),
    }
    sizes = (size(column).cast("long") for column in ("added", "lacked", core))
    return (
        members.join(cores, ["group", "slice"], "left")
        .withColumns(diff_cols)
        .withColumns(
            {
                "excess": compute_excess(threshold, *sizes),
                "deviations": concat(*diff_cols),
            }
        )
        .drop("text", "core", *diff_cols)
    )


def with_guaranteed_links(members: DataFrame) -> DataFrame:
    """Add `links`, the number of links guaranteed by excess alone, weighted by `copies`.

    `members` must be materialized. A member with any such link is also linked to `root`, the group
    member with the lowest excess. Both columns may be null for other members. The histogram's size
    scales with text length, not with the number of texts.
    """
    histogram = members.groupBy("group", "excess").agg(
        F.sum("copies").alias("copies"), F.min("node").alias("node")
    )
    excess_limits = histogram.select("group", (-col("excess")).alias("excess"))
    cumulative_window = Window.partitionBy("group").orderBy("excess")
    link_counts = (
        histogram.unionByName(excess_limits, allowMissingColumns=True)
        .withColumn("links", F.sum("copies").over(cumulative_window))
        .withColumn("root", first("node", ignorenulls=True).over(cumulative_window))
        .filter("node is null and root is not null")
        .select("group", (-col("excess")).alias("excess"), "root", "links")
    )
    link_counts = materialize_compact(link_counts, members)
    self_links = when(col("excess") <= 0, col("copies")).otherwise(0)
    joined = skewed_join(members, link_counts, ["group", "excess"], "left")
    return materialize(joined.withColumn("links", col("links") - self_links))


def get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members that may have more links, keeping only the `deviations` that can form one.

    Pairs in which both members have `is_settled` set need no further comparison. A deviation is
    therefore only relevant if multiple members share it and at least one of them is unsettled.
    """
    exploded = members.selectExpr(
        "node", "group", "is_settled", "explode(deviations) as shingle"
    )
    relevant_shingles = (
        exploded.groupBy("group", "shingle")
        .agg(count("*").alias("holders"), every("is_settled").alias("all_settled"))
        .filter("holders > 1 and not all_settled")
        .select("group", "shingle")
    )
    deviations = (
        skewed_join(
            exploded,
            materialize_compact(relevant_shingles, members),
            ["group", "shingle"],
        )
        .groupBy("node")
        .agg(collect_list("shingle").alias("deviations"))
    )
    return members.drop("deviations").join(deviations, "node")
