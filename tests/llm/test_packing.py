import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import pack_sequences, build_piece_manifest
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def assert_packed(pieces, token_ids_by_doc, capacity):
    """Assert that each token is packed once and sequences are contiguous and match their size class."""
    token_counts = defaultdict(int)
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        lengths = lengths_by_sequence[piece.sequence_id, piece.size_class]
        assert piece.offset == sum(lengths) <= capacity - piece.length
        lengths.append(piece.length)
    for (_, size_class), lengths in lengths_by_sequence.items():
        if size_class:
            assert [capacity // length for length in lengths] == [
                size_class
            ] * size_class


@pytest.mark.parametrize(
    ("capacity", "max_slack"), [(64, 0), (100, 3), (100, 100), (1, 0)]
)
def test_packs_every_token_exactly_once(
    spark_at_scale, library_ids, capacity, max_slack
):
    rows = [(doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(260)]
    docs = make_documents_df(spark_at_scale, rows, partitions=2)
    pieces = build_piece_manifest(
        pack_sequences(docs, get_tokenizer_path(), 1, capacity, max_slack)
    )
    assert_packed(
        pieces.collect(),
        {doc_id: [*library_ids(text), 1] for doc_id, text in rows},
        capacity,
    )


def test_size_classes_and_padding_match_known_values(spark):
    # " a" encodes to the single token 257, so each document's token count, including the
    # end-of-document token, equals its doc_id.
    docs = make_documents_df(
        spark, [(size, " a" * (size - 1)) for size in (12, 6, 5, 3, 1)], partitions=1
    )
    sequences = pack_sequences(
        docs, get_tokenizer_path(), end_id=1, capacity=12, pad_id=9
    ).collect()
    assert sort_rows(
        (row.size_class, row.n_tokens, sorted(np.frombuffer(row.ids, "<u4").tolist()))
        for row in sequences
    ) == [
        (0, 4, [1, 1, 257, 257]),
        (1, 12, [1] + [257] * 11),
        (2, 11, [1, 1, 9] + [257] * 9),
    ]


def test_handles_edge_case_rows(spark, library_ids):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    pieces = build_piece_manifest(
        pack_sequences(docs, get_tokenizer_path(), 1)
    ).collect()
    sizes = [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        (p.doc_id, p.doc_tokens) for p in pieces if p.start == 0
    ) == sort_rows(sizes)
    assert sum(piece.length for piece in pieces) == sum(size for _, size in sizes)
    assert pack_sequences(
        make_documents_df(spark, []), get_tokenizer_path(), 1
    ).isEmpty()


def test_job_has_low_padding_overhead_on_sample_data(
    spark, larger_sample_dir, library_ids
):
    rows = read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    pieces = jobs.packed_pieces(spark, larger_sample_dir).collect()
    assert_packed(
        pieces, {doc_id: [*library_ids(text), 1] for doc_id, text in rows}, 2048
    )
    total_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.985 * total_capacity
