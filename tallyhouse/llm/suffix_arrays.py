"""Bounded-depth suffix arrays, and LCP arrays built from the Burrows-Wheeler transform (BWT)."""

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, offsets_to_row_indices, run_offsets
from tallyhouse.llm.texts import Texts

_PACKED_BYTES = 7


def build_suffix_array(keys: np.ndarray, prefix_len: int, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first `depth` symbols, using prefix doubling.

    `keys` must order the suffixes by their first `prefix_len` symbols. Each round packs as many
    ranks as will fit into one sort key.
    """
    order = np.argsort(keys)
    rank_bits = max(len(keys), 1).bit_length()
    while prefix_len < depth:
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = offsets_to_row_indices(run_offsets(keys[order])) + 1
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        keys = ranks.copy()
        for offset in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        order = np.argsort(keys)
        prefix_len = ranks_per_key * prefix_len
    return order


def burrows_wheeler_transform(
    texts: Texts, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (including the empty suffix) and BWT of the concatenated texts.

    Each symbol is its byte value plus one, with 0 as the sentinel before the first byte. Backward
    search on the BWT is exact for strings of up to `depth` bytes.
    """
    prefix_lengths = np.minimum(
        np.arange(len(texts.data), -1, -1), _PACKED_BYTES
    ).astype(np.uint64)
    suffixes = build_suffix_array(
        texts.octets.byteswap() >> 8 << 8 | prefix_lengths, _PACKED_BYTES, depth
    )
    return suffixes, np.append(np.uint16(0), texts.data + np.uint16(1))[suffixes]


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with the previous suffix.

    Uses breadth-first interval expansion (Beller et al., 2013). Level `n` holds intervals of
    suffixes that share their first `n` symbols. Each interval is extended backwards by every symbol
    in its BWT range. If an extended interval ends at a boundary with no LCP value yet, that value
    is set to `n`, and only those intervals advance to the next level. Values are capped at
    `max_lcp`, which is the value of any boundary not reached by that level.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    symbol_offsets = run_offsets(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order[1:]], next_occurrence[order[:-1]] = order[:-1], order[1:]
    (
        prev_occurrence[order[symbol_offsets[:-1]]],
        next_occurrence[order[symbol_offsets[1:] - 1]],
    ) = (-1, size)

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # The extended intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
    return lcp[:-1]
