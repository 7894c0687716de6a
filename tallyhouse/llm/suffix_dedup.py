"""Exact substring deduplication: remove long byte strings that appear in an earlier document.

No single task can index the whole corpus, and shuffling every byte window would multiply the data
volume. Instead, the index is sharded so that identical windows always land in the same shard:

1. Each window selects an *anchor*, a substring determined only by the window's content. Adjacent
   windows usually share one, so only about one short fingerprint per fifteen bytes is shuffled.
2. An anchor that occurs once cannot be part of a duplicate. Every other anchor is assigned a shard
   id (the `home` column) shared by all its occurrences. Nearby anchors get the same shard id where
   possible.
3. Each run of windows with the same shard id is sent to that shard as a text *segment*.
4. Each shard finds identical windows in its segments by interval expansion on their
   Burrows-Wheeler transform, and emits the spans to remove.

Fingerprints are only used for routing. Matching compares bytes, so a hash collision cannot change
the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    bounded_slices,
    spans_to_mask,
    find,
    mix64,
    concat_ranges,
    find_row_indices,
    row_sums,
    run_offsets,
    sliding_extreme,
    find_true_runs,
    combine_chunks,
    valid_window_mask,
)
from tallyhouse.llm.suffix_arrays import burrows_wheeler_transform, build_lcp_array
from tallyhouse.llm.tasks import (
    BLOCK_BYTES,
    pack_by_key,
    partition_into_blocks,
    estimate_row_bytes,
    with_sender,
    flatten_list_columns,
)
from tallyhouse.llm.texts import SPANS_TYPE, Texts

_SEED_BYTES = 7
_SCAN_BYTES = 1 << 15
_PLACE_BYTES = 1 << 12
_INDEX_BYTES = 1 << 17
_BY_CONTENT = -1
_LOW_32_BITS_MASK = (1 << 32) - 1

_ANCHORS_SCHEMA = (
    "bucket long, anchors array<int>, counts array<int>, places array<int>, sender long"
)
_SHARD_ASSIGNMENTS_SCHEMA = "block long, anchors array<long>, homes array<int>"
_SEGMENTS_SCHEMA = (
    "home int, start long, end long, precedence long, content binary, sender long"
)
_REMOVALS_SCHEMA = "block long, starts array<long>, ends array<long>"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and skew-handling settings. None of them affect the result.

    An anchor with up to `few` occurrences is co-located with its neighbours in one of the texts
    containing it. An anchor with up to `many` gets its own shard id. Above that, each window is
    routed by a hash of its content. In every case a shard id receives at most a few megabytes of
    distinct text, however often a passage is repeated.
    """

    block_bytes: int = BLOCK_BYTES
    few: int = 128
    many: int = 20_000


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Matches are found in the original input and never cross document boundaries. Returns `doc_id`,
    `n_bytes`, the maximal `removed_spans` as byte offsets, and the `kept` bytes, which are binary
    because a span may end in the middle of a character.

    Null text is treated as empty. There is one output row per input row. A text is not deduplicated
    against itself or against rows with the same id, and null ids sort last. Other columns are
    ignored. Texts of any length are processed in full.
    """
    if min_bytes <= _SEED_BYTES:
        raise ValueError(f"min_bytes must be over {_SEED_BYTES}")
    blocks_df, num_blocks = partition_into_blocks(
        docs, sharding.block_bytes, col("doc_id").cast("long")
    )
    finder = _DuplicateFinder(min_bytes, num_blocks, sharding)

    def cogroup_with_blocks(df: DataFrame):
        return blocks_df.groupBy("block").cogroup(df.groupBy("block"))

    anchors = blocks_df.groupBy("block").applyInArrow(
        lambda block: finder.tally(block), _ANCHORS_SCHEMA
    )
    assignments = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: finder.house(bucket), _SHARD_ASSIGNMENTS_SCHEMA
    )
    removals = (
        cogroup_with_blocks(assignments)
        .applyInArrow(
            lambda block, assignments: finder.stretches(block, assignments),
            _SEGMENTS_SCHEMA,
        )
        .groupBy(pmod(xxhash64("home"), lit(num_blocks)))
        .applyInArrow(lambda shard: finder.removals(shard), _REMOVALS_SCHEMA)
    )
    output_schema = (
        f"doc_id long, n_bytes long, removed_spans {SPANS_TYPE}, kept binary"
    )
    return cogroup_with_blocks(removals).applyInArrow(_apply_removals, output_schema)


def _sort_block(block: pa.Table) -> tuple[pa.Table, Texts]:
    """Sort the block deterministically so byte offsets are stable across passes and retries."""
    block = block.sort_by([("precedence", "ascending"), ("text", "ascending")])
    return block, Texts.of(block["text"])


def _hash_to_shard(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 33).astype(np.int32)


@dataclass(frozen=True)
class _DuplicateFinder:
    width: int
    buckets: int
    sharding: ShardingConfig

    def anchored_runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and anchor key of each run of windows sharing an anchor.

        Anchors are chosen by the mod-minimizer (Groot Koerkamp and Pibiri, 2024): the offset of the
        window's minimum seed, modulo the number of possible anchor offsets. The upper 32 bits of
        the key identify the bucket in which the anchor is counted.
        """
        num_offsets = (self.width + 1 - _SEED_BYTES) // 2
        anchor_positions = np.empty(len(texts.data), np.int32)
        for start in range(0, len(anchor_positions) - self.width + 1, _SCAN_BYTES):
            num_windows = min(
                _SCAN_BYTES, len(anchor_positions) - self.width + 1 - start
            )
            seeds = (
                texts.octets[start : start + num_windows + self.width - _SEED_BYTES]
                << 8
            )
            seed_keys = (seeds * GOLDEN_GAMMA) >> 32 << 32 | np.arange(
                len(seeds), dtype=np.uint64
            )
            min_positions = sliding_extreme(
                np.minimum, seed_keys, self.width + 1 - _SEED_BYTES
            ).astype(np.int32)
            quotients = (
                min_positions - np.arange(num_windows, dtype=np.int32)
            ) // num_offsets
            anchor_positions[start : start + num_windows] = (
                start + min_positions - quotients * num_offsets
            )
        anchor_positions[~valid_window_mask(texts.offsets, self.width)] = -1

        run_bounds = run_offsets(anchor_positions)
        is_valid = anchor_positions[run_bounds[:-1]] >= 0
        run_starts = run_bounds[:-1][is_valid]
        run_lengths = np.diff(run_bounds)[is_valid]
        anchor_starts = anchor_positions[run_starts].astype(np.int64)
        hashes = texts.hashes(
            anchor_starts, anchor_starts + self.width + 1 - num_offsets
        )
        keys = (hashes >> 32) % self.buckets << 32 | hashes & _LOW_32_BITS_MASK
        return run_starts, run_lengths, keys.astype(np.int64)

    def tally(self, block: pa.Table) -> pa.Table:
        """Count the block's distinct anchors and give each a location-based candidate shard id."""
        block, texts = _sort_block(block)
        run_starts, _, keys = self.anchored_runs(texts)
        candidate_shards = _hash_to_shard(
            mix64(block["block"][0].as_py() << 32 | run_starts // _PLACE_BYTES)
        )
        anchor_groups = Groups(keys)
        anchor_counts = pack_by_key(
            "bucket",
            anchor_groups.keys >> 32,
            anchors=anchor_groups.keys.astype(np.int32),
            counts=anchor_groups.sizes.astype(np.int32),
            places=anchor_groups.reduce(np.minimum, candidate_shards),
        )
        return with_sender(anchor_counts, block)

    def house(self, bucket: pa.Table) -> pa.Table:
        """Return per-block shard assignments for anchors occurring more than once in the corpus."""
        fingerprints, counts, candidate_shards, blocks = flatten_list_columns(
            bucket, "anchors", "counts", "places", "sender"
        )
        anchor_groups = Groups(fingerprints)
        totals = anchor_groups.spread(anchor_groups.reduce(np.add, counts))
        repeated = np.flatnonzero(totals > 1)
        totals = totals[repeated]
        candidate_shards = anchor_groups.least(candidate_shards)[repeated]
        keys = (
            bucket["bucket"][0].as_py() << 32
            | fingerprints[repeated].astype(np.int64) & _LOW_32_BITS_MASK
        )
        shard_ids = np.where(
            totals <= self.sharding.few, candidate_shards, _hash_to_shard(mix64(keys))
        )
        shard_ids[totals > self.sharding.many] = _BY_CONTENT
        return pack_by_key("block", blocks[repeated], anchors=keys, homes=shard_ids)

    def stretches(self, block: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract segments, each from the earliest document in the block that contains it.

        Later duplicates are removed regardless of what the shard finds, so they are shuffled as
        merged spans without content.
        """
        block, texts = _sort_block(block)
        starts, ends, shard_ids = self._housed_spans(
            texts, *flatten_list_columns(assignments, "anchors", "homes")
        )
        precedence = block["precedence"].to_numpy()[
            find_row_indices(texts.offsets, starts)
        ]
        content_chunks = (
            texts.excerpts(starts[batch_slice], ends[batch_slice]).to_arrow(pa.binary())
            for batch_slice in bounded_slices(ends - starts, _INDEX_BYTES)
        )
        content = combine_chunks(pa.chunked_array(content_chunks, pa.binary()))
        codes = content.dictionary_encode().indices.to_numpy()
        is_duplicate = Groups(codes).least(precedence) < precedence
        spans = {"home": shard_ids, "start": starts, "end": ends}
        segments = pa.table(
            spans | {"precedence": precedence, "content": content}
        ).filter(~is_duplicate)

        duplicate_mask = spans_to_mask(
            starts[is_duplicate], ends[is_duplicate], len(texts.data)
        )
        starts, ends = find_true_runs(duplicate_mask, texts.offsets)
        shard_ids = np.full(len(starts), block["block"][0].as_py(), np.int32)
        duplicate_spans = pa.table({"home": shard_ids, "start": starts, "end": ends})
        return with_sender(
            pa.concat_tables([segments, duplicate_spans], promote_options="default"),
            block,
        )

    def _housed_spans(
        self, texts: Texts, anchors: np.ndarray, shard_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and shard id of each maximal run of windows sharing a shard id."""
        run_starts, run_lengths, keys = self.anchored_runs(texts)
        order = np.argsort(anchors)
        run_indices, anchor_indices = find(anchors[order], keys)
        run_starts = run_starts[run_indices]
        run_lengths = run_lengths[run_indices]
        shard_ids = shard_ids[order[anchor_indices]]

        split_counts = np.where(shard_ids == _BY_CONTENT, run_lengths, 1)
        run_starts = concat_ranges(run_starts, split_counts)
        shard_ids = np.repeat(shard_ids, split_counts)
        last_windows = (
            run_starts + np.repeat(run_lengths // split_counts, split_counts) - 1
        )
        content_routed = np.flatnonzero(shard_ids == _BY_CONTENT)
        shard_ids[content_routed] = _hash_to_shard(
            texts.hashes(
                run_starts[content_routed], run_starts[content_routed] + self.width
            )
        )

        is_boundary = np.ones(len(shard_ids) + 1, bool)
        is_boundary[1:-1] = (shard_ids[1:] != shard_ids[:-1]) | (
            run_starts[1:] != last_windows[:-1] + 1
        )
        return (
            run_starts[is_boundary[:-1]],
            last_windows[is_boundary[1:]] + self.width,
            shard_ids[is_boundary[:-1]],
        )

    def removals(self, shard: pa.Table) -> pa.Table:
        """Find spans to remove, indexing identical segments once under their earliest document."""
        shard = shard.sort_by("home")
        blocks, starts, ends, precedence = (
            shard[name].to_numpy() for name in ("sender", "start", "end", "precedence")
        )
        content_rows = np.flatnonzero(shard["content"].is_valid().to_numpy())
        encoded = combine_chunks(shard["content"]).drop_null().dictionary_encode()
        codes = encoded.indices.to_numpy()
        segment_groups = Groups(codes)
        min_precedence = segment_groups.reduce(np.minimum, precedence[content_rows])
        shard_ids = segment_groups.reduce(
            np.minimum, shard["home"].to_numpy()[content_rows]
        )

        segments = Texts.of(encoded.dictionary)
        is_duplicate = np.zeros(len(segments.data), bool)
        shard_offsets = run_offsets(shard_ids)
        for batch_slice in bounded_slices(
            row_sums(estimate_row_bytes(encoded.dictionary), shard_offsets),
            _INDEX_BYTES,
        ):
            start = shard_offsets[batch_slice.start]
            stop = shard_offsets[batch_slice.stop]
            is_duplicate[segments.offsets[start] : segments.offsets[stop]] = (
                self._repeated_windows(
                    Texts.of(encoded.dictionary[start:stop]), min_precedence[start:stop]
                )
            )
        run_starts, run_ends = find_true_runs(is_duplicate, segments.offsets)
        span_offsets = segments.by_text(run_starts)

        is_earliest = precedence[content_rows] == min_precedence[codes]
        original_rows = content_rows[is_earliest]
        codes = codes[is_earliest]
        duplicate_rows = np.delete(np.arange(len(shard)), original_rows)
        span_counts = np.diff(span_offsets)[codes]
        span_indices = concat_ranges(span_offsets[codes], span_counts)
        shifts = np.repeat(starts[original_rows] - segments.offsets[codes], span_counts)
        return pack_by_key(
            "block",
            np.append(
                blocks[duplicate_rows], np.repeat(blocks[original_rows], span_counts)
            ),
            starts=np.append(starts[duplicate_rows], run_starts[span_indices] + shifts),
            ends=np.append(
                ends[duplicate_rows], run_ends[span_indices] + self.width - 1 + shifts
            ),
        )

    def _repeated_windows(self, segments: Texts, precedence: np.ndarray) -> np.ndarray:
        """Mark the start of each window that also occurs in a segment with smaller `precedence`."""
        suffixes, bwt = burrows_wheeler_transform(segments, self.width)
        group_starts = np.flatnonzero(build_lcp_array(bwt, self.width)[1:] < self.width)
        suffixes = suffixes[1:]
        is_valid = valid_window_mask(segments.offsets, self.width)
        window_precedence = np.repeat(precedence, np.diff(segments.offsets))
        window_precedence[~is_valid] = np.iinfo(np.int64).max
        min_precedence = np.empty_like(window_precedence)
        min_precedence[suffixes] = np.repeat(
            np.minimum.reduceat(window_precedence[suffixes], group_starts),
            np.diff(group_starts, append=len(suffixes)),
        )
        return is_valid & (min_precedence < window_precedence)


def _apply_removals(block: pa.Table, removals: pa.Table) -> pa.Table:
    block, texts = _sort_block(block)
    deduplicated, spans = texts.without(
        spans_to_mask(
            *flatten_list_columns(removals, "starts", "ends"), len(texts.data)
        )
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "removed_spans": spans,
            "kept": deduplicated.to_arrow(pa.binary()),
        }
    )
