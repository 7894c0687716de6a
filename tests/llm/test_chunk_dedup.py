import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import chunk_dedup, jobs
from tallyhouse.llm.chunk_dedup import (
    chunk_offsets,
    gear_hashes,
    remove_repeated_passages,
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


def split_into_chunks(text):
    offsets = chunk_offsets(Texts.of(pa.array([text])), 13)
    data = text.encode()
    return [data[start:end] for start, end in pairwise(offsets)]


def find_passage_boundaries(data):
    """Return the sets of byte offsets where a passage may start and end."""
    starts = set()
    ends = {space.end() for space in re.finditer(rb"\s", data)}
    for word in re.finditer(rb"\S+", data):
        offsets = range(*word.span()) if len(word[0]) >= 26 else [word.start()]
        starts.update(pos for pos in offsets if data[pos] & 0xC0 != 0x80)
        ends.add(word.end())
    return starts, ends | starts


def find_shortest_passages(data):
    """Yield the shortest spans reaching 51 words or 150 bytes that start or end at each word."""
    words = list(re.finditer(rb"\S+", data))
    starts = [word.start() for word in words]
    ends = [word.end() for word in words]
    for index, (start, end) in enumerate(zip(starts, ends)):
        if (last := min(bisect_left(ends, start + 150), index + 50)) < len(words):
            yield start, ends[last]
        if (first := max(bisect_right(starts, end - 150) - 1, index - 50)) >= 0:
            yield starts[first], end


def extend_chunk_run(data, run, matches, boundaries):
    """Extend a chunk run byte by byte while it matches earlier occurrences of its outer chunks."""
    start, end = run_start, run_end = run[0][0], run[-1][1]
    for source, shift, chunk_start, chunk_end in matches:
        if run_start + shift >= 0 and source.startswith(
            data[run_start:chunk_end], run_start + shift
        ):
            pos = run_start - 1
            while min(pos, pos + shift) >= 0 and data[pos] == source[pos + shift]:
                if pos in boundaries[data][0] and pos + shift in boundaries[source][0]:
                    start = min(start, pos)
                pos -= 1
        if source.startswith(data[chunk_start:run_end], chunk_start + shift):
            pos = run_end
            while (
                pos < min(len(data), len(source) - shift)
                and data[pos] == source[pos + shift]
            ):
                pos += 1
                if pos in boundaries[data][1] and pos + shift in boundaries[source][1]:
                    end = max(end, pos)
    return start, end


def brute_force(rows):
    first_seen_rank = {}
    occurrences = defaultdict(list)
    boundaries = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        doc_rank, data, removed_offsets = rank(doc_id), (text or "").encode(), set()
        boundaries[data] = find_passage_boundaries(data)

        def is_duplicate(span, doc_rank=doc_rank, data=data):
            return first_seen_rank.setdefault(data[slice(*span)], doc_rank) < doc_rank

        spans = list(
            pairwise(accumulate(map(len, split_into_chunks(text or "")), initial=0))
        )
        for run in (
            list(run) for duplicated, run in groupby(spans, is_duplicate) if duplicated
        ):
            matches = [
                (source, pos - chunk_start, chunk_start, chunk_end)
                for chunk_start, chunk_end in {*run[:20], *run[-20:]}
                for source_rank, source, pos in occurrences[data[chunk_start:chunk_end]]
                if source_rank < doc_rank and len(run) < len(spans)
            ]
            start, end = extend_chunk_run(data, run, matches, boundaries)
            if end - start >= 150 or len(data[start:end].split()) > 50:
                removed_offsets.update(range(start, end))
        for span in filter(is_duplicate, find_shortest_passages(data)):
            removed_offsets.update(range(*span))
        for chunk_start, chunk_end in spans:
            occurrences[data[chunk_start:chunk_end]].append(
                (doc_rank, data, chunk_start)
            )
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_offsets
        )
        yield doc_id, text and deduplicated.decode()


def cut(docs_df, **options):
    return sort_rows(
        remove_repeated_passages(docs_df, **options).select("doc_id", "text").collect()
    )


def test_gear_hashes_match_reference_rolling_hash():
    data = generate_text(0, 50).encode()
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(chunk_dedup._GEAR_TABLE[byte])) & 0xFFFF
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 600)
    edited_chunks = split_into_chunks(f"new start {text[:2000]} inserted {text[2000:]}")
    assert (
        len(edited_chunks) > 100
        and len(set(edited_chunks) - set(split_into_chunks(text))) <= 6
    )
    assert min(map(len, edited_chunks[:-1])) >= 13


def test_removes_long_duplicate_passages_and_preserves_other_text(spark):
    passages = [generate_text(f"passage{seed}", 51) for seed in range(150)]
    boilerplate = generate_text("stock line", 12)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {passages[doc_id % 150]} {generate_text(doc_id + 0.5, 60)}",
        )
        for doc_id in range(300)
    ] + [
        (doc_id, f"{generate_text(doc_id, 80)}\n{boilerplate}")
        for doc_id in range(300, 340)
    ]
    result = dict(cut(make_documents_df(spark, rows), block_bytes=40_000))
    for doc_id, text in rows:
        if doc_id not in range(150, 300):
            assert result[doc_id] == text
            continue
        passage = passages[doc_id % 150]
        assert len(text) - len(result[doc_id]) > 0.6 * len(passage)
        assert result[doc_id].startswith(generate_text(doc_id, 56))


@pytest.mark.parametrize("block_bytes", [5000, 10**7])
def test_removes_entire_passage_of_at_least_51_words_or_150_bytes(spark, block_bytes):
    def generate_numeric_text(seed, num_words, num_digits):
        rng = random.Random(f"{seed}/{num_words}/{num_digits}")
        return " ".join(
            f"{rng.randrange(10**num_digits):0{num_digits}}" for _ in range(num_words)
        )

    cases = [
        (51, 1, True),
        (52, 2, True),
        (19, 7, True),
        (50, 1, False),
        (18, 7, False),
    ]
    rows, expected = [], {}
    for seed, (num_words, num_digits, should_remove) in enumerate(cases * 40):
        passage = generate_numeric_text(seed, num_words, num_digits)
        prefix = f"{generate_text(seed, seed % 7)} {seed}x"
        suffix = f"y{seed} {generate_text(seed + 0.5, seed % 9)}"
        rows += [
            (seed, f"first {passage} last"),
            (1000 + seed, f"{prefix} {passage} {suffix}"),
        ]
        expected |= dict(rows[-2:]) | (
            {1000 + seed: f"{prefix} {suffix}"} if should_remove else {}
        )
    result = cut(make_documents_df(spark, rows), block_bytes=block_bytes)
    assert {doc_id: text.split() for doc_id, text in result} == {
        doc_id: text.split() for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("block_bytes", [5000, 10**7])
def test_matches_brute_force_when_most_documents_share_a_passage(
    spark_at_scale, block_bytes
):
    passage = generate_text("passage", 70)
    original = generate_text("original", 500)
    cjk_text = "".join(chr(0x4E00 + code * code % 997) for code in range(400))
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(seed + 0.5, 9)}"
        for seed in range(70)
    ]
    texts += [replace_random_words(original, seed, 6) for seed in range(5)] + [
        cjk_text,
        f"甲{cjk_text}乙",
    ]
    rows = [(index * 37 % 101, text) for index, text in enumerate(texts)]
    assert cut(
        make_documents_df(spark_at_scale, rows), block_bytes=block_bytes
    ) == sort_rows(brute_force(rows))


def test_deduplicates_repeated_word_runs_of_different_lengths(spark):
    rows = [(1, "spam " * 60), (2, f"{generate_text(2, 30)} {'spam ' * 90}")]
    (_, first), (_, second) = cut(make_documents_df(spark, rows))
    assert (
        first == rows[0][1]
        and second.startswith(generate_text(2, 30))
        and second.count("spam") < 10
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert cut(docs_df, block_bytes=20_000) == sort_rows(
        brute_force(make_edge_case_rows())
    )
    passthrough_df = remove_repeated_passages(docs_df).drop("text", "removed_spans")
    assert sort_rows(passthrough_df.collect()) == sort_rows(
        docs_df.drop("text").collect()
    )
    assert cut(make_documents_df(spark, [])) == []


def test_job_matches_brute_force_on_sample_data(spark, larger_sample_dir):
    rows = read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    result = jobs.repeated_passages(spark, larger_sample_dir).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(brute_force(rows))
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert all(
        len(row.text.encode()) + row.n_removed == sizes[row.doc_id] for row in result
    )
