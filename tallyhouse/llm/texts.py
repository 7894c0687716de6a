"""A batch of texts stored as a single UTF-8 byte array for vectorized scans."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
    to_structs,
    find_true_runs,
    combine_chunks,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BATCH_BYTES = 1 << 19

SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Texts:
    """A batch of texts in which text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        values = combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Convert the texts to an Arrow string or binary array."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            data_type, len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    @cached_property
    def octets(self) -> np.ndarray:
        """The zero-padded little-endian uint64 at each byte offset, including the end offset."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def starts_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of whitespace-delimited words."""
        return find_true_runs(~self.is_space(), self.offsets)

    def by_text(self, starts: np.ndarray) -> np.ndarray:
        """Return offsets that group the sorted byte positions in `starts` by text."""
        return np.searchsorted(starts, self.offsets)

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each span as a little-endian integer."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full content of each span."""
        lengths = ends - starts
        hashes = (
            mix64(self.leading_bytes(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        for batch_slice in bounded_slices(lengths[long_spans], _HASH_BATCH_BYTES):
            batch = long_spans[batch_slice]
            extra_chunks = (lengths[batch] - 1) // 8
            chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            spans = np.repeat(batch, extra_chunks)
            values = self.leading_bytes(
                starts[spans] + chunk_offsets, lengths[spans] - chunk_offsets
            )
            hashes[batch] += np.add.reduceat(
                mix64(values ^ mix64(chunk_offsets)),
                lengths_to_offsets(extra_chunks)[:-1],
            )
        return mix64(hashes)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each span as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def without(self, remove_mask: np.ndarray) -> tuple["Texts", pa.ListArray]:
        """Drop the masked bytes; return the texts and their maximal removed spans (`SPANS_TYPE`)."""
        starts, ends = find_true_runs(remove_mask, self.offsets)
        span_offsets = self.by_text(starts)
        text_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        remaining = Texts(
            self.data[~remove_mask],
            self.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        return remaining, to_lists(
            to_structs(start=starts - text_starts, end=ends - text_starts), span_offsets
        )
