"""Compare the skew-aware operators with their unoptimized equivalents."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lead,
    lit,
    ntile,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators import ordered
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.ranking import percentile_of, value_histogram, with_ntiles
from tallyhouse.operators.skew import HotGroups, prepare_lookup, skewed_join
from tallyhouse.sources.inputs import create_literal_df
from tests.builders import get_query_plan, collect_rows
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def lopsided(spark_at_scale):
    """Skewed data with two hot keys (one null) and many small groups; `sparse` is mostly null."""
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{i % 30}" for i in range(200)]
    rows = [
        (
            key,
            position,
            rng.randint(-9, 9),
            rng.randrange(1000) if rng.random() < 0.02 else None,
        )
        for position, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return create_literal_df(
        spark_at_scale, rows, "key string, place int, value int, sparse int"
    )


def test_only_large_groups_are_hot(lopsided):
    _, hot_df = HotGroups.find(lopsided, ["key"]).split(lopsided)
    assert collect_rows(hot_df.groupBy("key").count()) == [(None, 100), ("hot", 300)]


def test_accumulate_matches_native_window_functions(lopsided):
    value, sparse = col("value"), col("sparse")
    actual_df = ordered.accumulate(
        lopsided,
        HotGroups.find(lopsided, ["key"]),
        ["place"],
        position=ordered.row_number(),
        running=ordered.running_sum(value),
        total=ordered.group_sum(value),
        highest=ordered.preceding_max(sparse),
        latest=ordered.preceding_last(sparse),
        following=ordered.next_value(value),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "position": row_number().over(ordered_window).cast("bigint"),
        "running": F.sum(value).over(ordered_window),
        "total": F.sum(value).over(group_window),
        "highest": F.max(sparse).over(preceding_window),
        "latest": last(sparse, ignorenulls=True).over(preceding_window),
        "following": lead(value).over(ordered_window),
    }
    assert_same_rows(actual_df, lopsided.withColumns(expected_columns))


def test_hot_group_of_duplicates_is_numbered_across_partitions(spark_at_scale):
    duplicates_df = spark_at_scale.range(600).select(lit("same").alias("key"))
    hot_groups = HotGroups.find(duplicates_df, ["key"])
    numbered_df = ordered.accumulate(
        duplicates_df, hot_groups, ["key"], place=ordered.row_number()
    )
    row_numbers, partition_ids = zip(
        *collect_rows(numbered_df.select("place", spark_partition_id()))
    )
    assert row_numbers == tuple(range(1, 601))
    assert len(set(partition_ids)) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_native_join(spark_at_scale, lopsided, how):
    lookup_rows = [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)]
    lookup_df = create_literal_df(spark_at_scale, lookup_rows, "key string, extra int")
    expected_df = lopsided.join(lookup_df, "key", how)
    assert_same_rows(skewed_join(lopsided, lookup_df, ["key"], how), expected_df)


def test_lookup_is_broadcast_only_within_size_limit(spark_at_scale):
    def get_join_plan(row_count):
        lookup_df = prepare_lookup(spark_at_scale.range(row_count), "id", count("*"))
        return get_query_plan(spark_at_scale.range(10**12).join(lookup_df, "id"))

    assert "Broadcast" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(10**9)


def test_ntiles_match_native_ntile_across_group_sizes(spark_at_scale):
    rng = random.Random(1)
    rows = [
        (size, n, rng.randrange(4))
        for size in (*range(1, 13), 203)
        for n in range(size)
    ]
    df = create_literal_df(spark_at_scale, rows, "size int, id int, value int")
    scores = {"up": col("value"), "down": -col("value")}
    expected_columns = {
        name: ntile(5).over(Window.partitionBy("size").orderBy(score, "id"))
        for name, score in scores.items()
    }
    assert_same_rows(
        with_ntiles(df, scores, "id", 5, ["size"]), df.withColumns(expected_columns)
    )


def test_global_ntiles_avoid_single_partition_shuffle(spark_at_scale):
    ntiles_df = with_ntiles(spark_at_scale.range(100), {"tile": -col("id")}, "id", 5)
    assert "SinglePartition" not in get_query_plan(ntiles_df)
    assert collect_rows(ntiles_df) == [(i, 5 - i // 20) for i in range(100)]


def test_percentiles_use_nearest_rank(lopsided):
    percents = (1, 50, 99, 100)
    groups = {}
    for key, position in collect_rows(lopsided, "key", "place"):
        groups.setdefault(key, []).append(position // 3)
    histogram = value_histogram(
        lopsided.selectExpr("key", "place div 3 as x"), ["key"], "x"
    )
    actual_df = histogram.groupBy("key").agg(
        *(percentile_of("x", percent) for percent in percents)
    )
    assert {key: values for key, *values in actual_df.collect()} == {
        key: [
            values[math.ceil(len(values) * percent / 100) - 1] for percent in percents
        ]
        for key, values in groups.items()
    }


def test_intervals_merge_within_max_gap(spark_at_scale):
    rng = random.Random(2)
    max_gap = timedelta(minutes=3)
    intervals = []
    for key in ["hot"] * 150 + ["cold"] * 20:
        start = datetime(2011, 1, 1) + timedelta(minutes=rng.randrange(1200))
        intervals.append(
            (key, start, start + timedelta(minutes=rng.choice([0, 0, 0, 2, 20])))
        )
    expected = []
    for key, start, end in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + max_gap:
            expected[-1] = (
                key,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, start, end, 1))

    schema = "key string, first timestamp_ntz, last timestamp_ntz"
    df = create_literal_df(spark_at_scale, intervals, schema)
    merged_df = merge_intervals(
        df, HotGroups.find(df, ["key"]), "first", "last", max_gap
    )
    assert collect_rows(merged_df.groupBy(*df.columns).count()) == expected
