import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from tallyhouse.llm import jobs
from tallyhouse.llm.token_files import ChunkLayout, read_token_files, write_token_files
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.sources.tables import MissingTableError
from tests.builders import Stopped
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    rank,
    read_stored_rows,
    with_conflicting_columns,
)


def read_back(spark, path, *token_range):
    rows = sorted(
        read_token_files(spark, str(path), *token_range).collect(),
        key=lambda r: r.start,
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_compress_splits_token_ids_into_bit_or_byte_planes():
    token_ids = np.array([0x0102, 0x0304, 0x0507])
    byte_planes = [
        zstandard.decompress(frame)
        for frame in ChunkLayout(2, 8, 2).compress(token_ids)
    ]
    assert byte_planes == [b"\x02\x04", b"\x01\x03", b"\x07", b"\x05"]
    bit_planes = [
        zstandard.decompress(frame)[0]
        for frame in ChunkLayout(8, 1, 3).compress(token_ids)
    ]
    assert bit_planes == [0b001_00000, 0b101_00000, 0b011_00000]


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 0), (1, 0), (8, 70_000)])
def test_round_trip_across_multiple_files_and_chunks(
    spark_at_scale, tmp_path, library_ids, plane_bits, end_id
):
    rows = [
        (doc_id * 7 % 401, generate_text(doc_id, doc_id % 40)) for doc_id in range(400)
    ]
    docs = make_documents_df(spark_at_scale, rows)
    path = tmp_path / "with space"
    write_token_files(
        docs, str(path), get_tokenizer_path(), end_id, plane_bits, 333, file_ids=5000
    )
    token_ids = [[*library_ids(text), end_id] for _, text in sorted(rows)]
    expected = list(
        zip(sorted(dict(rows)), accumulate(map(len, token_ids), initial=0), token_ids)
    )
    assert read_back(spark_at_scale, path) == expected
    assert len(list(path.glob("data/*.planes"))) > 3
    start = expected[151][1] - 1
    stop = expected[260][1]
    assert read_back(spark_at_scale, path, start, stop) == expected[150:260]


def test_handles_edge_case_rows(spark, tmp_path, library_ids):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    write_token_files(docs, str(tmp_path), get_tokenizer_path(), 0)
    doc_ids, offsets, token_ids = zip(*read_back(spark, tmp_path))
    expected = [
        (doc_id, [*library_ids(text), 0]) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(zip(doc_ids, token_ids)) == sort_rows(expected)
    assert list(doc_ids) == sorted(doc_ids, key=rank)
    assert offsets == tuple(accumulate(map(len, token_ids[:-1]), initial=0))


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 0
    )
    assert read_back(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 0
        )


def test_ignores_orphan_file_from_lost_executor(spark, tmp_path):
    (tmp_path / "data").mkdir()
    # Simulate a truncated file left by a failed task attempt.
    (tmp_path / "data" / "000000-0000-lost.planes").write_bytes(b"\x28\xb5")
    write_token_files(
        make_documents_df(spark, [(5, " a")]), str(tmp_path), get_tokenizer_path(), 0
    )
    assert read_back(spark, tmp_path) == [(5, 0, [257, 0])]


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, tmp_path, stop_before
):
    docs = make_documents_df(spark, [(5, " a")])
    stop_before("index")
    with pytest.raises(Stopped):
        write_token_files(docs, str(tmp_path), get_tokenizer_path(), 0)
    with pytest.raises(MissingTableError):
        read_back(spark, tmp_path)
    write_token_files(docs, str(tmp_path), get_tokenizer_path(), 0)
    assert read_back(spark, tmp_path) == [(5, 0, [257, 0])]


def test_job_matches_reference_tokenizer_on_sample_data(
    spark, larger_sample_dir, library_ids
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    result = jobs.token_file_contents(spark, larger_sample_dir)
    assert sort_rows(result.collect()) == sort_rows(expected)
