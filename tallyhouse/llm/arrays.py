"""NumPy utilities for ragged arrays, stored as flat values and row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each of the flat `positions`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each row, or 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the maximal runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at row boundaries."""
    in_same_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=in_same_run[1:-1])
    in_same_run[offsets] = False
    return (
        np.flatnonzero(mask & ~in_same_run[:-1]),
        np.flatnonzero(mask & ~in_same_run[1:]) + 1,
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any span. Spans may overlap."""
    order = np.argsort(starts)
    max_end = np.maximum.accumulate(np.append(0, ends[order]))
    edges = np.column_stack(
        (max_end, np.maximum(np.append(starts[order], size), max_end))
    ).ravel()
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions whose window fits within a single row."""
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_valid = np.ones(offsets[-1], bool)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of the window starting at each position, zero-padded at the end."""
    rolling = hashes.copy()
    for step in range(1, window_size):
        rolling *= GOLDEN_GAMMA
        rolling[:-step] += hashes[step:]
    return rolling


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum in a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def find(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching `lookup_keys` and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, lookup_keys)
    matches = np.flatnonzero(positions < len(sorted_keys))
    matches = matches[sorted_keys[positions[matches]] == lookup_keys[matches]]
    return matches, positions[matches]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size up to `limit`. Oversized rows get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(find_row_indices(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


class Groups:
    """Rows grouped by key, with groups in ascending order of the distinct `keys`."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        offsets = run_offsets(sorted_keys)
        self._starts = offsets[:-1]
        self.keys = sorted_keys[self._starts]
        self.sizes = np.diff(offsets)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its rows."""
        per_row = np.empty(len(self._order), values.dtype)
        per_row[self._order] = np.repeat(values, self.sizes)
        return per_row

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return the group minimum for each row."""
        return self.spread(self.reduce(np.minimum, values))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list column."""
    lists = combine_chunks(column)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
