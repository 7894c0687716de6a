"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, inline, monotonically_increasing_id

from tallyhouse.llm.arrays import (
    spans_to_mask,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    run_offsets,
    to_lists,
    to_structs,
)
from tallyhouse.llm.tasks import sanitize_utf8, ship_package
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokenizing import Encoder

_SEQUENCES_SCHEMA = (
    "size_class long, n_tokens long, ids binary, pieces "
    "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_MIXED_CLASS = 0


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 32,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack into sequences of `capacity` tokens.

    A piece with more than `capacity / (k + 1)` and at most `capacity / k` tokens is in size class
    `k`, and a sequence of that class holds exactly `k` pieces. This requires no search and no
    knowledge of other lengths, so each task packs its own partition without a shuffle.

    A document first fills as many full sequences as it can. If the remainder would leave more than
    `max_slack` tokens of its slot unused, it is split to fill a slot of the next class, and so on.
    A lower `max_slack` means less padding and more splits. Pieces left in incomplete sequences at
    the end of a task are concatenated into sequences of class 0.

    Returns one row per sequence: a unique but not consecutive `sequence_id`, its `size_class`,
    `n_tokens` excluding padding, the token `ids` as little-endian unsigned 32-bit integers, and its
    `pieces`, each with its `start` in the document and its `offset` in the sequence. Sequences are
    padded to `capacity` with `pad_id`, unless their token count is a power of two.

    A null or empty text encodes to just `end_id`. Every row is packed, including duplicates and
    rows with a null `doc_id`. Other columns are ignored.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive, and max_slack not negative")
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    packer = _Packer(capacity, max_slack, pad_id)
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    sequences = texts.mapInArrow(
        lambda batches: packer.pack(encoder.value.encode_documents(batches, end_id)),
        _SEQUENCES_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece with its location, token `ids` and their checksum."""
    ids = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    return sequences.select(
        "sequence_id", "size_class", "ids", inline("pieces")
    ).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        ids.alias("ids"),
    )


@dataclass(frozen=True)
class _Packer:
    """Packs batches of pieces (`doc_id`, `ids`, `start`, `doc_tokens`) into sequences."""

    capacity: int
    max_slack: int
    pad_id: int

    def pack(self, documents: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in documents:
            pieces = self._pieces(batch)
            if pending is not None:
                pieces = pa.concat_batches([pending, pieces])
            classes = self.capacity // pieces["ids"].value_lengths().to_numpy().astype(
                np.int64
            )
            order = np.argsort(classes, kind="stable")
            class_offsets = run_offsets(classes[order])
            classes = classes[order[class_offsets[:-1]]]
            sequence_counts = np.diff(class_offsets) // classes
            is_packed = spans_to_mask(
                class_offsets[:-1],
                class_offsets[:-1] + sequence_counts * classes,
                len(order),
            )
            classes = np.repeat(classes, sequence_counts)
            pending = pieces.take(order[~is_packed])
            yield self._sequences(
                pieces.take(order[is_packed]), lengths_to_offsets(classes), classes
            )
        if pending is not None:
            yield self._end_to_end(pending)

    def _pieces(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        _, offsets = from_lists(documents["ids"])
        lengths = np.diff(offsets)
        num_full, remainders = np.divmod(lengths, self.capacity)
        split_points = [
            np.repeat(offsets[:-1], num_full)
            + self.capacity * concat_ranges(np.ones_like(num_full), num_full)
        ]
        ends = offsets[1:][remainders > 0]
        remainders = remainders[remainders > 0]
        while len(remainders):
            classes = self.capacity // remainders
            needs_split = self.capacity // classes - remainders > self.max_slack
            ends = ends[needs_split]
            remainders = (remainders - self.capacity // (classes + 1))[needs_split]
            split_points.append(ends - remainders)
        documents = documents.append_column("start", pa.array(np.zeros_like(lengths)))
        return _split_pieces(
            documents.append_column("doc_tokens", pa.array(lengths)),
            np.concatenate(split_points),
        )

    def _end_to_end(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        ids, _ = from_lists(pieces["ids"])
        boundaries = np.append(np.arange(0, len(ids), self.capacity), len(ids))
        pieces = _split_pieces(pieces, boundaries)
        sequence_offsets = np.searchsorted(from_lists(pieces["ids"])[1], boundaries)
        return self._sequences(
            pieces, sequence_offsets, np.full(len(boundaries) - 1, _MIXED_CLASS)
        )

    def _sequences(
        self, pieces: pa.RecordBatch, sequence_offsets: np.ndarray, classes: np.ndarray
    ) -> pa.RecordBatch:
        ids, offsets = from_lists(pieces["ids"])
        sizes = np.diff(offsets[sequence_offsets])
        padded_offsets = lengths_to_offsets(
            np.where(sizes & (sizes - 1), self.capacity, sizes)
        )
        padded = np.full(padded_offsets[-1], self.pad_id, "<u4")
        padded[
            spans_to_mask(padded_offsets[:-1], padded_offsets[:-1] + sizes, len(padded))
        ] = ids
        piece_metadata = to_structs(
            doc_id=pieces["doc_id"],
            start=pieces["start"],
            length=np.diff(offsets),
            doc_tokens=pieces["doc_tokens"],
            offset=offsets[:-1]
            - np.repeat(offsets[sequence_offsets[:-1]], np.diff(sequence_offsets)),
        )
        return pa.record_batch(
            {
                "size_class": classes,
                "n_tokens": sizes,
                "ids": Texts(padded.view(np.uint8), 4 * padded_offsets).to_arrow(
                    pa.binary()
                ),
                "pieces": to_lists(piece_metadata, sequence_offsets),
            }
        )


def _split_pieces(pieces: pa.RecordBatch, split_points: np.ndarray) -> pa.RecordBatch:
    """Split pieces at the given positions in their concatenated token ids."""
    ids, offsets = from_lists(pieces["ids"])
    new_offsets = np.union1d(offsets, split_points)
    parents = find_row_indices(offsets, new_offsets[:-1])
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(parents),
            "ids": to_lists(ids, new_offsets),
            "start": pieces["start"].to_numpy()[parents]
            + new_offsets[:-1]
            - offsets[parents],
            "doc_tokens": pieces["doc_tokens"].take(parents),
        }
    )
