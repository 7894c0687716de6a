"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from tallyhouse.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    run_offsets,
    valid_window_mask,
    window_hashes,
)
from tallyhouse.llm.texts import Texts

# The low bits of a sort key hold the shingle hash; the high bits hold the text's batch index.
_SHINGLE_BITS = 48
_MAX_TEXTS = 1 << 64 - _SHINGLE_BITS
_COLLISION_PROBABILITY = 1 / 256
_HASHES_PER_ROUND = 32


def build_shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct `size`-word shingles, and per-text offsets.

    A text with fewer than `size` words yields a single shingle. A text with no words yields none.
    """
    if len(texts) > _MAX_TEXTS:
        raise ValueError(f"a batch may hold {_MAX_TEXTS} texts")
    starts, ends = texts.words()
    word_hashes = texts.hashes(starts, ends)
    word_offsets = texts.by_text(starts)
    word_counts = np.diff(word_offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(size - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], pad_counts), 0)
    word_offsets[1:] += np.cumsum(pad_counts)

    shingles = mix64(window_hashes(word_hashes, size)) >> 64 - _SHINGLE_BITS
    keys = (
        offsets_to_row_indices(word_offsets).astype(np.uint64) << _SHINGLE_BITS
        | shingles
    )
    keys = np.sort(keys[valid_window_mask(word_offsets, size)])
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(
        keys >> _SHINGLE_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return keys & (1 << _SHINGLE_BITS) - 1, offsets


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return `num_hashes` one-byte MinHash values per shingle set, or zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | 1
    min_hashes = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
    )
    signatures = np.zeros((len(offsets) - 1, num_hashes), np.uint8)
    signatures[non_empty] = mix64(min_hashes).astype(np.uint8).T
    return signatures


def min_required_matches(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matches in `num_hashes` for which P(similarity >= threshold) >= tolerance.

    Under a uniform prior, `k` matches out of `n` give the match rate the posterior
    Beta(k + 1, n - k + 1). Its mass above `t` equals the probability of at most `k` successes in
    `n + 1` trials with success rate `t`.
    """
    rate = threshold + (1 - threshold) * _COLLISION_PROBABILITY
    trials = num_hashes + 1
    posteriors = accumulate(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(num_hashes)
    )
    return sum(posterior < tolerance for posterior in posteriors)


@dataclass(frozen=True)
class BayesianPruner:
    """Prunes dissimilar pairs early using BayesLSH-Lite (Satuluri and Parthasarathy, 2012)."""

    needed: tuple[int, ...]

    @classmethod
    def of(
        cls, num_hashes: int, threshold: float, tolerance: float
    ) -> "BayesianPruner":
        prefix_lengths = (
            *range(_HASHES_PER_ROUND, num_hashes, _HASHES_PER_ROUND),
            num_hashes,
        )
        return cls(
            tuple(min_required_matches(n, threshold, tolerance) for n in prefix_lengths)
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may still meet the threshold after all pruning rounds."""
        match_counts = np.zeros(len(left), np.int32)
        for i, min_matches in enumerate(self.needed):
            values = signatures[:, i * _HASHES_PER_ROUND : (i + 1) * _HASHES_PER_ROUND]
            match_counts += (values[left] == values[right]).sum(axis=1, dtype=np.uint8)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right
