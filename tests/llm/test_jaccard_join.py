import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import consensus, jaccard_join, jobs
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_similarity_classes,
)
from tallyhouse.llm.minhash import (
    min_required_matches,
    build_shingle_sets,
    compute_signatures,
)
from tallyhouse.llm.texts import Texts
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    rank,
    read_stored_rows,
    with_conflicting_columns,
)


def get_shingles(text):
    tokens = (text or "").encode().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(rows):
    """Return each row's (doc_id, class ID, link count) and the row indices in each class."""
    shingle_sets = [get_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    classes = [frozenset([i]) for i in range(len(rows))]
    link_counts = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors = [
            j
            for j, n in overlaps.items()
            if 5 * n >= 4 * (len(shingles) + len(shingle_sets[j]) - n)
        ]
        link_counts.append(len(neighbors))
        merged = classes[i].union(*(classes[j] for j in neighbors))
        for member in merged:
            classes[member] = merged
    class_ids = [
        min((rows[member][0] for member in members), key=rank) for members in classes
    ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), class_ids, link_counts)), set(
        classes
    )


def words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def measure_pair_survival_rate(common, own):
    """Return the fraction of 2,000 generated pairs that survive pruning.

    Each pair has `common` shared shingles and `own` shingles unique to each side.
    """
    num_words = own + common + 4
    texts = [
        words(start, start + num_words, f"{pair}-")
        for pair in range(2000)
        for start in (0, own)
    ]
    signatures = compute_signatures(
        *build_shingle_sets(Texts.of(pa.array(texts)), 5),
        SimilarityConfig().signature_length,
    )
    left = np.arange(0, len(texts), 2)
    return len(
        SimilarityConfig().pruner.survivors(signatures, left, left + 1)[0]
    ) / len(left)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    assert measure_pair_survival_rate(common=80, own=10) == 1
    assert measure_pair_survival_rate(common=40, own=30) == 0


def test_min_required_matches_agrees_with_posterior():
    rates = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches):
        density = rates**num_matches * (1 - rates) ** (32 - num_matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = min_required_matches(32, 0.8, 0.001)
    assert compute_posterior(min_matches - 1) < 0.001 <= compute_posterior(min_matches)


def test_threshold_is_exact_and_classes_are_transitive(spark):
    # The first three texts have 40, 50 and 62 shingles; the last two have 39 and 49.
    texts = [words(0, 44), words(0, 54), words(0, 66), words(100, 143), words(100, 153)]
    result = assign_similarity_classes(make_documents_df(spark, enumerate(texts)))
    assert sort_rows(result.collect()) == [
        (0, 0, 1),
        (1, 0, 2),
        (2, 0, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]


@pytest.mark.parametrize(
    "slices",
    [
        {},
        {"slice_nodes": 25, "slice_shingles": 1500},
        {"crowd_nodes": 12},
        {"crowd_nodes": 1},
    ],
)
def test_handles_large_clusters_of_exact_and_near_duplicates(spark_at_scale, slices):
    original = generate_text("original", 150)
    passage = generate_text("passage", 60)
    texts = [original] * 70 + [
        replace_random_words(original, seed, 1 + seed % 3) for seed in range(90)
    ]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(40)] + texts[
        70:80
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result = assign_similarity_classes(
        make_documents_df(spark_at_scale, rows), SimilarityConfig(**slices)
    )
    assert sort_rows(result.collect()) == brute_force(rows)[0]


def test_excess_within_allowance_matches_jaccard_threshold_for_any_consensus_set():
    rng = random.Random(0)
    for _ in range(5000):
        consensus_set, left, right = (
            set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(3)
        )
        threshold = Fraction(rng.randint(1, 10), 10)
        total_excess = sum(
            consensus.compute_excess(
                threshold,
                len(shingles - consensus_set),
                len(consensus_set - shingles),
                len(consensus_set),
            )
            for shingles in (left, right)
        )
        allowance = consensus.allowance(
            threshold, len((left ^ consensus_set) & (right ^ consensus_set))
        )
        assert (total_excess <= allowance) == (
            len(left & right) >= threshold * len(left | right)
        )


def test_handles_large_clusters_with_outliers_or_no_consensus(spark):
    original = generate_text("original", 120)
    texts = [replace_random_words(original, seed, 1 + seed % 5) for seed in range(150)]
    texts += [replace_random_words(text, "again", 1) for text in texts[:40]] + texts[
        20:50
    ]
    texts += [words(start, start + 60) for start in range(0, 300, 3)]
    rows = list(enumerate(texts))
    config = SimilarityConfig(slice_nodes=30)
    docs, (expected, classes) = make_documents_df(spark, rows), brute_force(rows)
    assert sort_rows(assign_similarity_classes(docs, config).collect()) == expected
    deduplicated = drop_near_duplicates(docs, config).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(map(min, classes))


@pytest.fixture
def tile_inputs(monkeypatch):
    """Record the number of input nodes for each `_by_tile` call."""
    original_by_tile = jaccard_join._by_tile
    counts = []

    def by_tile_spy(df, *args):
        counts.append(df.count())
        return original_by_tile(df, *args)

    monkeypatch.setattr(jaccard_join, "_by_tile", by_tile_spy)
    return counts


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, tile_inputs):
    rows = [
        (seed, replace_random_words(words(0, 200), seed, 1 + seed % 2))
        for seed in range(1200)
    ]
    result = assign_similarity_classes(make_documents_df(spark, rows)).collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, 0, len(rows) - 1) for doc_id, _ in rows
    )
    assert tile_inputs[1:] == [0, 0]


def test_drops_near_duplicates_of_one_text_without_pairwise_comparison(
    spark, tile_inputs
):
    rows = [
        (seed, replace_random_words(words(0, 200), seed, seed % 5))
        for seed in range(1200)
    ]
    assert (
        sort_rows(drop_near_duplicates(make_documents_df(spark, rows)).collect())
        == rows[:1]
    )
    assert tile_inputs[1:] == [0, 0]


def test_shared_passage_does_not_create_oversized_candidate_groups(spark, monkeypatch):
    original_by_tile = jaccard_join._by_tile
    max_group_sizes = []

    def by_tile_spy(df, *args):
        max_group_sizes.append(
            df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_by_tile(df, *args)

    monkeypatch.setattr(jaccard_join, "_by_tile", by_tile_spy)
    rows = [
        (doc_id, f"{words(0, 74)} {words(0, 30, f'{doc_id}-')}")
        for doc_id in range(1500)
    ]
    rows.append((1500, f"{rows[0][1]} more"))
    result = assign_similarity_classes(
        make_documents_df(spark, rows), SimilarityConfig(crowd_nodes=20)
    )
    assert sort_rows(result.filter("n_links > 0").collect()) == [
        (0, 0, 1),
        (1500, 0, 1),
    ]
    max_bucket_size, max_cluster_size = max_group_sizes
    assert max_bucket_size <= 20 and max_cluster_size < len(rows) / 20


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (30, " x\n"),
        (31, "x y"),
        (32, replace_random_words(make_edge_case_rows()[-1][1], 0, 50)),
    ]
    docs, (expected, classes) = with_conflicting_columns(
        make_documents_df(spark, rows)
    ), brute_force(rows)
    assert sort_rows(assign_similarity_classes(docs).collect()) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = [
        min((rows[i] for i in members), key=lambda row: rank(row[0]))
        for members in classes
    ]
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == sort_rows(
        representatives
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, larger_sample_dir):
    expected, _ = brute_force(
        read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert (
        sort_rows(jobs.near_duplicate_classes(spark, larger_sample_dir).collect())
        == expected
    )
