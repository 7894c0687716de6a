"""Test pair counts, itemsets, similarity and graph operators against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.graphs import connected_components, pagerank
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.similarity import jaccard_similarity_join
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.scratch import passing_scratch, scratch_path
from tests.builders import collect_rows


def generate_baskets(seed, num_baskets, num_items, sizes):
    """Generate baskets by sampling items with replacement from a Zipf distribution."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, num_items + 1)]
    return [
        rng.choices(range(num_items), weights, k=rng.choice(sizes))
        for _ in range(num_baskets)
    ]


def make_basket_items_df(spark, baskets, schema="basket int, item int"):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_literal_df(spark, rows, schema)


def count_itemsets(baskets, size):
    return Counter(
        items for basket in baskets for items in combinations(sorted({*basket}), size)
    )


@pytest.mark.parametrize(
    ("width", "at_least", "overlap"),
    [
        (1000, 4, Fraction(0)),
        (6, 1, Fraction(0)),
        (6, 4, Fraction(0)),
        (6, 2, Fraction(1, 5)),
    ],
)
def test_pair_counts_are_exact_for_any_width(spark_at_scale, width, at_least, overlap):
    baskets = [
        *generate_baskets(0, 200, 50, [1, 2, 3, 5, 5, 25]),
        range(60),
        range(0, 60, 2),
    ]
    support = {item: count for (item,), count in count_itemsets(baskets, 1).items()}
    expected = [
        (a, b, pair_count, support[a], support[b])
        for (a, b), pair_count in sorted(count_itemsets(baskets, 2).items())
        if pair_count >= max(at_least, overlap * (support[a] + support[b] - pair_count))
    ]
    actual = Baskets.of(make_basket_items_df(spark_at_scale, baskets), width)
    assert actual.count() == len(baskets)
    assert collect_rows(actual.pairs(at_least, overlap)) == expected


def test_large_basket_avoids_quadratic_pair_explosion(spark):
    large_basket_df = spark.range(200_000).select(lit(-1), "id")
    items_df = make_basket_items_df(spark, [[1, 2], [1, 2, 3]]).union(large_basket_df)
    assert collect_rows(Baskets.of(items_df).pairs(3)) == [(1, 2, 3, 3, 3)]


def test_finds_frequent_itemsets_of_every_size(spark_at_scale):
    baskets = [*generate_baskets(1, 120, 12, [1, 3, 4, 9]), *[range(5, 11)] * 8]
    expected = {
        items: count
        for size in range(2, 10)
        for items, count in count_itemsets(baskets, size).items()
        if count >= 8
    }
    actual = find_frequent_itemsets(
        Baskets.of(make_basket_items_df(spark_at_scale, baskets), width=6), 8
    ).collect()
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )
    assert max(map(len, expected)) == 6


@pytest.mark.parametrize("width", [1000, 12, 3])
def test_jaccard_join_is_exact_for_any_width(spark_at_scale, width):
    sets = [{*members} for members in generate_baskets(2, 80, 40, [6, 9, 14])] + [
        {90, 91, 92}
    ] * 5
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(3, 10)
    }
    sets_df = make_basket_items_df(spark_at_scale, sets, "owner int, member int")
    assert collect_rows(
        jaccard_similarity_join(sets_df, Fraction(3, 10), width)
    ) == sorted(expected)


@pytest.mark.parametrize("owners", [5000, 50_000])
def test_jaccard_join_intermediate_rows_scale_linearly_with_hot_items(spark, owners):
    members_expr = "explode(array(-1, -2, 3 * id, 3 * id + 1, 3 * id + 2)) as member"
    sets_df = spark.range(owners).selectExpr("id as owner", members_expr)
    with passing_scratch(spark):
        assert jaccard_similarity_join(sets_df, Fraction(3, 10)).isEmpty()
        scratch_files = Path(urlparse(scratch_path(spark, "any")).path).parent.rglob(
            "*.parquet"
        )
        assert (
            5 * owners
            < sum(pq.read_metadata(path).num_rows for path in scratch_files)
            < 15 * owners
        )


def test_salted_join_spreads_hot_key_across_partitions(spark_at_scale):
    left_df = spark_at_scale.range(60).selectExpr("least(id, 2) as key", "id as a")
    right_df = spark_at_scale.range(1, 30).selectExpr("least(id, 2) as key", "id as b")
    joined_df = salted_join(left_df, right_df, "key", spread_by="a")
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 2").select(spark_partition_id()).distinct().count() == 3
    )


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((20, leaf) for leaf in range(10, 20)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert collect_rows(components_df) == [
        (2, 1),
        *((node, 10) for node in range(11, 21)),
        *((node, 100) for node in range(101, 160)),
    ]


def test_pagerank_with_hub_split_across_salt_buckets(spark_at_scale):
    edges = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 100)] + [
        (1, 2, 5),
        (200, 201, 1),
    ]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    out_weights = Counter()
    for node, _, weight in directed_edges:
        out_weights[node] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for node, target, weight in directed_edges:
            scores[target] += 0.85 * previous_scores[node] * weight / out_weights[node]

    actual_df = pagerank(
        create_literal_df(spark_at_scale, edges, "a int, b int, weight int"), 7, 0.85
    )
    assert dict(collect_rows(actual_df, "node", "score")) == pytest.approx(scores)
