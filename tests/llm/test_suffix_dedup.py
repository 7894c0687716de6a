import hashlib
import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.suffix_arrays import burrows_wheeler_transform, build_lcp_array
from tallyhouse.llm.suffix_dedup import ShardingConfig, remove_repeated_strings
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


def brute_force(rows, width):
    rows, first_seen_rank = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(rows, key=lambda row: rank(row[0])):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank.setdefault(
                data[start : start + width], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def run_suffix_dedup(docs, *options):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in remove_repeated_strings(docs, *options).collect()
    )


@settings(max_examples=400)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abab" * 4])),
    st.integers(1, 30),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(parts, limit):
    data = b"".join(parts)
    suffix_array, bwt = burrows_wheeler_transform(Texts.of(pa.array([data])), limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(bwt, limit).tolist() == expected


def test_removes_only_duplicate_substrings_of_at_least_50_bytes(spark):
    substring = "".join(map(chr, range(65, 115)))
    rows = [
        (9, f"1{substring}2"),
        (3, f"3{substring}4"),
        (7, substring[:49]),
        (8, substring[1:]),
        (4, substring * 2),
    ]
    assert run_suffix_dedup(make_documents_df(spark, rows)) == [
        (3, 52, [], f"3{substring}4".encode()),
        (4, 100, [(0, 100)], b""),
        (7, 49, [], substring[:49].encode()),
        (8, 49, [], substring[1:].encode()),
        (9, 52, [(1, 51)], b"12"),
    ]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(9000),
        ShardingConfig(9000, few=3, many=20),
        ShardingConfig(30_000, 1, 1),
    ],
)
def test_result_is_independent_of_sharding(spark_at_scale, sharding):
    passage = generate_text("passage", 40)
    original = generate_text("original", 1500)
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 20)}"
        for seed in range(1, 60)
    ]
    texts += [replace_random_words(original, seed, 40) for seed in range(6)] + [
        original
    ] * 4
    texts += ["ab" * 300, "ba" * 40, "a" * 400, "a" * 50, generate_text("loop", 12) * 9]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert run_suffix_dedup(
        make_documents_df(spark_at_scale, rows), 50, sharding
    ) == sort_rows(brute_force(rows, 50))


@pytest.mark.parametrize("width", [8, 13, 16])
def test_handles_frequent_repeats_in_random_text(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(120)
    ]
    result = run_suffix_dedup(
        make_documents_df(spark, rows), width, ShardingConfig(3000, few=4, many=12)
    )
    assert result == sort_rows(brute_force(rows, width))


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert run_suffix_dedup(docs, 50, ShardingConfig(20_000)) == sort_rows(
        brute_force(make_edge_case_rows(), 50)
    )
    assert run_suffix_dedup(make_documents_df(spark, [])) == []
    assert run_suffix_dedup(make_documents_df(spark, [(None, None)])) == [
        (None, 0, [], b"")
    ]


def test_job_deduplicates_sample_data_and_shuffles_texts_once(spark, larger_sample_dir):
    rows = read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(rows, 50)
    ]
    result = jobs.repeated_strings(spark, larger_sample_dir)
    assert sort_rows(result.collect()) == sort_rows(expected)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
