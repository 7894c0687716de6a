"""Cross-document passage deduplication using content-defined chunking."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import (
    Groups,
    spans_to_mask,
    find,
    mix64,
    concat_ranges,
    find_row_indices,
    sliding_extreme,
    find_true_runs,
    combine_chunks,
)
from tallyhouse.llm.tasks import (
    BLOCK_BYTES,
    pack_by_key,
    partition_into_blocks,
    iter_batch_slices,
    with_sender,
    flatten_list_columns,
)
from tallyhouse.llm.texts import SPANS_TYPE, Texts

_GEAR_BITS = 16
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_DIGEST_OWNERS_SCHEMA = (
    "bucket long, digests array<long>, owners array<long>, sender long"
)
_EDGES_SCHEMA = "digests array<long>, sides array<byte>"
# Bit flags for the sides on which a match may extend past a chunk.
_LEFT, _RIGHT = np.int8(1), np.int8(2)


def remove_repeated_passages(
    docs: DataFrame,
    min_passage_bytes: int = 150,
    min_chunk_bytes: int = 13,
    block_bytes: int = BLOCK_BYTES,
    min_passage_words: int = 51,
) -> DataFrame:
    """Remove passages from each `text` that also appear in a document with a smaller `doc_id`.

    Texts are split into chunks of about twice `min_chunk_bytes`. Boundaries depend only on nearby
    bytes, so a passage yields the same chunks wherever it appears. A chunk is a duplicate if its
    digest occurs in an earlier document. Each run of duplicates is extended to the full match and
    removed if it reaches `min_passage_bytes` or `min_passage_words`, so common phrases and short
    boilerplate are kept. A span of that length with no complete chunk gets its own digest. Removed
    spans align to word boundaries, or to character boundaries in text without spaces.

    Each block of documents shuffles a digest at most twice, regardless of its frequency, so a
    passage repeated throughout the corpus does not create a hot key.

    All rows and columns are preserved, and `removed_spans` (byte offsets into the original text) is
    added or replaced. Null text stays null. Passages are not deduplicated within a text or between
    rows with the same id. Null ids sort last.
    """
    columns = [name for name in docs.columns if name.lower() != "removed_spans"]
    aliases = {name: f"carried_{i}" for i, name in enumerate(columns) if name != "text"}
    passthrough_cols = (
        col(f"`{name.replace('`', '``')}`").alias(aliases[name]) for name in aliases
    )
    blocks_df, num_blocks = partition_into_blocks(docs, block_bytes, *passthrough_cols)

    def iter_chunk_batches(block: pa.Table) -> Iterator[_Chunks]:
        column = combine_chunks(block["text"])
        precedence = block["precedence"].to_numpy()
        for batch in iter_batch_slices(column):
            min_sizes = min_chunk_bytes, min_passage_bytes, min_passage_words
            yield _Chunks(Texts.of(column[batch]), precedence[batch], *min_sizes)

    def aggregate_digests(
        block: pa.Table, batches: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> pa.Table:
        digests, precedence = map(np.concatenate, zip(*batches, strict=True))
        groups = Groups(digests)
        earliest, latest = (
            groups.reduce(ufunc, precedence) for ufunc in (np.minimum, np.maximum)
        )
        # Emit a second entry so the bucket also reports duplicates within this block.
        digests = np.append(groups.keys, groups.keys[earliest < latest])
        owners = np.append(earliest, latest[earliest < latest])
        return with_sender(
            pack_by_key("bucket", digests % num_blocks, digests=digests, owners=owners),
            block,
        )

    def aggregate_chunk_digests(block: pa.Table) -> pa.Table:
        return aggregate_digests(
            block,
            (chunks.held(*chunks.pieces()) for chunks in iter_chunk_batches(block)),
        )

    def find_run_edges(block: pa.Table, matches: pa.Table) -> pa.Table:
        first_owners = _FirstOwners(matches)
        edge_batches = (
            chunks.edges(first_owners) for chunks in iter_chunk_batches(block)
        )
        digests, sides = _deduplicate_edges(
            *map(np.concatenate, zip(*edge_batches, strict=True))
        )
        return pack_by_key("bucket", digests % num_blocks, digests=digests, sides=sides)

    def aggregate_extension_digests(
        block: pa.Table, routed_edges: pa.Table
    ) -> pa.Table:
        edges = _deduplicate_edges(
            *flatten_list_columns(routed_edges, "digests", "sides")
        )
        return aggregate_digests(
            block, (chunks.held_around(*edges) for chunks in iter_chunk_batches(block))
        )

    def deduplicate_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        first_owners = _FirstOwners(matches)
        deduplicated, spans = zip(
            *(chunks.cut(first_owners) for chunks in iter_chunk_batches(block)),
            strict=True,
        )
        text = pa.concat_arrays([texts.to_arrow(pa.string()) for texts in deduplicated])
        text = pc.if_else(combine_chunks(block["text"].is_valid()), text, None)
        result = block.select(list(aliases.values())).add_column(0, "text", text)
        return result.append_column("removed_spans", pa.concat_arrays(spans))

    def cogroup_with_blocks(
        func: Callable, other_df: DataFrame, schema: DataType | str
    ) -> DataFrame:
        return (
            blocks_df.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def find_duplicate_digests(df: DataFrame) -> DataFrame:
        schema = "block long, digests array<long>, owners array<long>"
        return df.groupBy("bucket").applyInArrow(_find_first_owners, schema)

    digests_df = blocks_df.groupBy("block").applyInArrow(
        aggregate_chunk_digests, _DIGEST_OWNERS_SCHEMA
    )
    duplicates_df = find_duplicate_digests(digests_df)
    edges = cogroup_with_blocks(
        find_run_edges, duplicates_df, f"bucket long, {_EDGES_SCHEMA}"
    ).groupBy("bucket")
    digests_by_bucket = digests_df.groupBy("bucket")
    routed_edges_df = digests_by_bucket.cogroup(edges).applyInArrow(
        _route_edges_to_blocks, f"block long, {_EDGES_SCHEMA}"
    )
    extensions_df = find_duplicate_digests(
        cogroup_with_blocks(
            aggregate_extension_digests, routed_edges_df, _DIGEST_OWNERS_SCHEMA
        )
    )
    schema = blocks_df.drop("block", "precedence").schema.add(
        "removed_spans", DataType.fromDDL(SPANS_TYPE)
    )
    return (
        cogroup_with_blocks(
            deduplicate_block, duplicates_df.union(extensions_df), schema
        )
        .select(*(aliases.get(name, name) for name in columns), "removed_spans")
        .toDF(*columns, "removed_spans")
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `h = (h << 1) + gear[byte]` at each byte using window doubling."""
    hashes, window = _GEAR_TABLE[data], 1
    while window < _GEAR_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def chunk_offsets(texts: Texts, min_bytes: int) -> np.ndarray:
    """Return chunk boundaries, placed at text boundaries and local maxima of the gear hash.

    Local maxima keep boundaries `min_bytes` apart without depending on the previous boundary, so an
    insertion only moves nearby boundaries. Word starts take priority over positions inside a word.
    Tied maxima at word starts all count, so a repeated word does not form one long chunk.
    """
    if min_bytes < 2:
        raise ValueError("a chunk must have at least 2 bytes")
    size, radius = len(texts.data), min_bytes - 1
    padded = np.zeros(size + 2 * radius + 1, np.uint32)
    scores = padded[radius : radius + size + 1]
    scores[1:] = (
        gear_hashes(texts.data) | texts.is_space().astype(np.uint32) << _GEAR_BITS
    )
    scores[:-1] *= texts.starts_character()
    # Mask positions where the hash or its comparison window overlaps the previous text in the batch.
    warmup_ends = np.minimum(texts.offsets + max(_GEAR_BITS, radius), size + 1)
    scores[spans_to_mask(texts.offsets, warmup_ends, size + 1)] = 0
    window_max = sliding_extreme(np.maximum, padded, radius)
    starts_word = scores >> _GEAR_BITS
    is_boundary = (scores + starts_word > window_max[: size + 1]) & (
        scores >= window_max[radius + 1 :]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class _FirstOwners:
    """Lookup from each duplicate digest in a block to the earliest document containing it."""

    def __init__(self, matches: pa.Table):
        digests, owners = flatten_list_columns(matches, "digests", "owners")
        order = np.lexsort((owners, digests))
        self._digests = digests[order]
        self._owners = owners[order]

    def holds(self, digests: np.ndarray, precedence: np.ndarray) -> np.ndarray:
        """Return a mask of the digests that occur in a document earlier than their `precedence`."""
        found, positions = find(self._digests, digests)
        is_duplicate = np.zeros(len(digests), bool)
        is_duplicate[found] = self._owners[positions] < precedence[found]
        return is_duplicate


class _Chunks:
    """A batch of chunked texts. Spans are start and end offsets into the concatenated bytes."""

    def __init__(
        self,
        texts: Texts,
        precedence: np.ndarray,
        chunk_bytes: int,
        min_bytes: int,
        min_words: int,
    ):
        self._texts, self._precedence = texts, precedence
        self._chunk_bytes = chunk_bytes
        self._min_bytes = min_bytes
        self._min_words = min_words
        self._cuts = chunk_offsets(texts, chunk_bytes)
        self._word_starts, self._word_ends = texts.words()
        # Bytes of context before and after a position that determine whether it is a boundary.
        self._before = max(_GEAR_BITS, chunk_bytes) + chunk_bytes
        self._after = chunk_bytes

    def held(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's digest and the precedence of its text."""
        digests = self._texts.hashes(starts, ends).view(np.int64)
        return digests, self._precedence[find_row_indices(self._texts.offsets, starts)]

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans to hash. Texts that share a passage share at least one of these."""
        starts, ends = self._chunkless_passages()
        return np.append(self._cuts[:-1], starts), np.append(self._cuts[1:], ends)

    def edges(self, first_owners: _FirstOwners) -> tuple[np.ndarray, np.ndarray]:
        """Return the digests and side flags of chunks whose match may extend past their run."""
        *_, chunks, sides = self._runs(first_owners)
        return self._held_chunks[0][chunks], sides

    def held_around(
        self, digests: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `held` to the extensions of chunks matching `digests`, which must be sorted."""
        chunks, positions = find(digests, self._held_chunks[0])
        _, starts, ends = self._extensions(chunks, sides[positions])
        return self.held(starts, ends)

    def cut(self, first_owners: _FirstOwners) -> tuple[Texts, pa.ListArray]:
        """Remove duplicate passages and return the resulting texts and the removed spans."""
        starts, ends, *edges = self._runs(first_owners)
        chunks, candidate_starts, candidate_ends = self._extensions(*edges)
        is_match = first_owners.holds(*self.held(candidate_starts, candidate_ends))
        runs = find_row_indices(starts, self._cuts[chunks[is_match]])
        np.minimum.at(starts, runs, candidate_starts[is_match])
        np.maximum.at(ends, runs, candidate_ends[is_match])
        is_long = self._is_long(starts, ends)

        candidate_starts, candidate_ends = self._chunkless_passages()
        is_match = first_owners.holds(*self.held(candidate_starts, candidate_ends))
        starts = np.append(starts[is_long], candidate_starts[is_match])
        ends = np.append(ends[is_long], candidate_ends[is_match])
        return self._texts.without(spans_to_mask(starts, ends, len(self._texts.data)))

    @cached_property
    def _held_chunks(self) -> tuple[np.ndarray, np.ndarray]:
        return self.held(self._cuts[:-1], self._cuts[1:])

    def _is_long(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        word_counts = (
            np.searchsorted(self._word_starts, ends)
            - find_row_indices(self._word_ends, starts)
            - 1
        )
        return (ends - starts >= self._min_bytes) | (word_counts >= self._min_words)

    def _reach(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return how far each chunk's match can extend without an adjacent chunk also matching."""
        boundaries = self._cuts
        offsets = self._texts.offsets
        text_indices = find_row_indices(offsets, boundaries[chunks])
        return (
            np.maximum(
                boundaries.take(chunks - 1, mode="clip") - self._before,
                offsets[text_indices],
            ),
            np.minimum(
                boundaries.take(chunks + 2, mode="clip") + self._after,
                offsets[text_indices + 1],
            ),
        )

    def _runs(self, first_owners: _FirstOwners) -> tuple[np.ndarray, ...]:
        """Return the spans, edge chunks and side flags of duplicate runs that may be long enough."""
        is_duplicate = first_owners.holds(*self._held_chunks)
        first_chunks, stop_chunks = find_true_runs(
            is_duplicate, self._texts.by_text(self._cuts)
        )
        may_be_long = self._is_long(
            self._reach(first_chunks)[0], self._reach(stop_chunks - 1)[1]
        )
        first_chunks, sizes = (
            first_chunks[may_be_long],
            (stop_chunks - first_chunks)[may_be_long],
        )
        starts = self._cuts[first_chunks]
        ends = self._cuts[first_chunks + sizes]
        chunks = concat_ranges(first_chunks, sizes)
        min_starts, max_ends = self._reach(chunks)
        sides = _LEFT * (min_starts < starts.repeat(sizes)) | _RIGHT * (
            max_ends > ends.repeat(sizes)
        )
        return starts, ends, chunks[sides > 0], sides[sides > 0]

    def _extensions(
        self, chunks: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return chunk indices and spans, extended on one of `sides` to each boundary in range."""
        (valid_starts, valid_ends), (min_starts, max_ends) = (
            self._borders(),
            self._reach(chunks),
        )
        starts = self._cuts[chunks]
        ends = self._cuts[chunks + 1]
        left_indices, extended_starts = _find_positions_in_spans(
            valid_starts, np.where(sides & _LEFT, min_starts, starts), starts
        )
        right_indices, extended_ends = _find_positions_in_spans(
            valid_ends, ends + 1, np.where(sides & _RIGHT, max_ends, ends) + 1
        )
        return (
            chunks[np.append(left_indices, right_indices)],
            np.append(extended_starts, starts[right_indices]),
            np.append(ends[left_indices], extended_ends),
        )

    def _borders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the valid passage start and end offsets. Passages exclude leading whitespace."""
        texts = self._texts
        starts = self._word_starts
        ends = self._word_ends
        is_unspaced = ends - starts >= 2 * self._chunk_bytes
        can_start = spans_to_mask(
            starts[is_unspaced], ends[is_unspaced], len(texts.data) + 1
        )
        can_start[:-1] &= texts.starts_character()
        can_start[starts] = True
        can_end = can_start.copy()
        can_end[1:] |= texts.is_space()
        can_end[ends] = True
        return np.flatnonzero(can_start), np.flatnonzero(can_end)

    def _chunkless_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimal passages whose bytes alone do not determine a complete chunk.

        The candidates are the shortest passages that start or end at each word.
        """
        starts = self._word_starts
        ends = self._word_ends
        offsets = self._texts.offsets
        word_indices = np.arange(len(starts))
        last_word_offset = self._min_words - 1
        last_words = np.minimum(
            np.searchsorted(ends, starts + self._min_bytes),
            word_indices + last_word_offset,
        )
        # If no passage ends at a word, extend the last passage that ended before it.
        end_counts = np.bincount(last_words, minlength=len(word_indices))[
            : len(word_indices)
        ]
        skipped = np.flatnonzero(end_counts == 0)
        first_words = np.append(word_indices, end_counts.cumsum()[skipped] - 1)
        last_words = np.append(last_words, skipped)
        in_bounds = (first_words >= 0) & (last_words < len(word_indices))
        starts = starts[first_words[in_bounds]]
        ends = ends[last_words[in_bounds]]
        second_boundaries = np.searchsorted(self._cuts, starts + self._before) + 1
        is_chunkless = (
            self._cuts.take(second_boundaries, mode="clip") > ends - self._after
        )
        starts = starts[is_chunkless]
        ends = ends[is_chunkless]
        in_one_text = ends <= offsets[find_row_indices(offsets, starts) + 1]
        return starts[in_one_text], ends[in_one_text]


def _find_positions_in_spans(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each span's index with each of the sorted `positions` that it contains."""
    first_indices = np.searchsorted(positions, starts)
    counts = np.searchsorted(positions, ends) - first_indices
    return (
        np.repeat(np.arange(len(starts)), counts),
        positions[concat_ranges(first_indices, counts)],
    )


def _deduplicate_edges(
    digests: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct digests and their combined side flags."""
    groups = Groups(digests)
    return groups.keys, groups.reduce(np.bitwise_or, sides)


def _find_first_owners(bucket: pa.Table) -> pa.Table:
    """Return each block's duplicate digests and the earliest document containing each."""
    digests, owners, blocks = flatten_list_columns(
        bucket, "digests", "owners", "sender"
    )
    earliest = Groups(digests).least(owners)
    is_duplicate = earliest < owners
    return pack_by_key(
        "block",
        blocks[is_duplicate],
        digests=digests[is_duplicate],
        owners=earliest[is_duplicate],
    )


def _route_edges_to_blocks(bucket: pa.Table, edges: pa.Table) -> pa.Table:
    """Return each block's chunks that are at the edge of a duplicate run in any document."""
    digests, blocks = flatten_list_columns(bucket, "digests", "sender")
    edge_digests, sides = _deduplicate_edges(
        *flatten_list_columns(edges, "digests", "sides")
    )
    found, positions = find(edge_digests, digests)
    return pack_by_key(
        "block", blocks[found], digests=digests[found], sides=sides[positions]
    )
