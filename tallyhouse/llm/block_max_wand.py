"""Block-max WAND retrieval of all entries that meet a score threshold (Ding and Suel, 2011).

Posting lists are split into blocks at the same entry ids, so the sum of a query's block maxima is
an upper bound for a whole range of entries. Queries are batched and vectorized as cursor arrays.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tallyhouse.llm.arrays import (
    bounded_slices,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)

_CURSOR_BATCH_SIZE = 1 << 16
# Tolerance so that floating-point summation order does not affect which entries match.
_EPSILON = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class InvertedIndex:
    """Posting lists that map integer `terms` to zero-based `entries` with positive `weights`."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 8,
    ):
        order = np.lexsort((entries, terms))
        term_offsets = run_offsets(terms[order])
        self._vocabulary = pd.Index(terms[order[term_offsets[:-1]]])
        self._entries = entries[order]
        self._weights = weights[order]
        self._range_count = int(entries.max()) // block_size + 1
        self._entry_count = self._range_count * block_size
        self._postings = (
            offsets_to_row_indices(term_offsets) * self._entry_count + self._entries
        )

        self._by_block = run_offsets(self._postings // block_size)
        self._block_maxima = np.maximum.reduceat(self._weights, self._by_block[:-1])
        self._block_ranges = self._entries[self._by_block[:-1]] // block_size
        self._first_blocks = np.searchsorted(self._by_block, term_offsets)
        self._block_counts = np.diff(self._first_blocks)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id in the vocabulary, or -1 if it is not indexed."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield (queries, entries, scores) batches for hits scoring at least `threshold`.

        `queries` and `term_ids` are parallel arrays. A score is the sum of the entry's weights for
        the query's distinct terms.
        """
        pairs = np.sort(queries * len(self._vocabulary) + term_ids)
        queries, term_ids = np.divmod(
            pairs[run_offsets(pairs)[:-1]], len(self._vocabulary)
        )
        query_offsets = run_offsets(queries)
        block_counts = self._block_counts[term_ids]
        threshold -= _EPSILON
        costs = row_sums(block_counts, query_offsets)
        for batch in bounded_slices(costs + self._range_count, _CURSOR_BATCH_SIZE):
            terms = slice(query_offsets[batch.start], query_offsets[batch.stop])
            blocks = concat_ranges(
                self._first_blocks[term_ids[terms]], block_counts[terms]
            )
            groups = np.repeat(
                np.arange(len(costs[batch])) * self._range_count, costs[batch]
            )
            groups += self._block_ranges[blocks]
            is_active = np.bincount(groups, self._block_maxima[blocks]) >= threshold
            if is_active.any():
                active = np.flatnonzero(is_active[groups])
                active_queries = queries[query_offsets[batch]][
                    groups[active] // self._range_count
                ]
                yield from self._wand(
                    groups[active], active_queries, blocks[active], threshold
                )

    def _wand(
        self,
        groups: np.ndarray,
        queries: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per block. Each group is a (query, entry range) pair.

        With a group's cursors sorted by entry, the pivot is the first entry at which the cumulative
        block maxima reach the threshold. No earlier entry can be a hit, so the cursors skip to the
        pivot, score it and advance. A group is finished when it has no pivot.
        """
        cursors = self._by_block[blocks]
        while len(cursors):
            order = np.argsort(groups * self._entry_count + self._entries[cursors])
            groups = groups[order]
            queries = queries[order]
            blocks = blocks[order]
            cursors = cursors[order]
            group_offsets = run_offsets(groups)
            bounds = np.append(0, np.cumsum(self._block_maxima[blocks]))
            pivot_indices = (
                np.searchsorted(bounds, bounds[group_offsets[:-1]] + threshold) - 1
            )
            has_pivot = pivot_indices < group_offsets[1:]
            sizes = np.diff(group_offsets)[has_pivot]
            pivots = np.repeat(self._entries[cursors[pivot_indices[has_pivot]]], sizes)
            active = concat_ranges(group_offsets[:-1][has_pivot], sizes)
            groups = groups[active]
            queries = queries[active]
            blocks = blocks[active]
            cursors = cursors[active]

            pivot_postings = self._postings[cursors] - self._entries[cursors] + pivots
            cursors = np.maximum(
                cursors, np.searchsorted(self._postings, pivot_postings)
            )
            is_on_pivot = self._postings.take(cursors, mode="clip") == pivot_postings
            starts = run_offsets(groups)[:-1]
            scores = np.add.reduceat(
                self._weights.take(cursors, mode="clip") * is_on_pivot, starts
            )
            is_hit = scores >= threshold
            yield queries[starts[is_hit]], pivots[starts[is_hit]], scores[is_hit]

            cursors += is_on_pivot
            active = np.flatnonzero(cursors < self._by_block[blocks + 1])
            groups = groups[active]
            queries = queries[active]
            blocks = blocks[active]
            cursors = cursors[active]
