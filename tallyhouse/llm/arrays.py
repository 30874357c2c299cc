"""NumPy helpers for executor-side processing.

Variable-length lists are stored as a flat array plus an offsets array, ``bounds``: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``. This matches Arrow's list layout, which minimizes copying.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers. Each ``seed`` selects a different bijective hash function."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each row of ``signatures`` into equal LSH bands and hash each band with its index."""
    rows_per_band = signatures.shape[1] // n_bands
    keys = mix_hash(np.arange(n_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix_hash(keys ^ signatures[:, row::rows_per_band].astype(np.uint64))
    return keys


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: their cumulative sum, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    bounds = sizes_to_bounds(np.maximum(stops - starts, 0))
    range_idx = parent_indices(bounds)
    return range_idx, np.arange(bounds[-1]) + (starts - bounds[:-1])[range_idx]


def find_sorted_matches(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_values`` of every pair of equal values."""
    return expand_ranges(
        sorted_values.searchsorted(queries),
        sorted_values.searchsorted(queries, "right"),
    )


def sum_per_list(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(bounds) - 1, values.dtype)
    nonempty_idx = np.flatnonzero(np.diff(bounds))
    totals[nonempty_idx] = np.add.reduceat(values, bounds[nonempty_idx])
    return totals


def distinct_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return values[unique_idx], unique_idx.searchsorted(bounds)


def chunk_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices that group consecutive lists into chunks of at most ``max_values`` values.

    A list that exceeds the limit gets its own chunk.
    """
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            int(bounds.searchsorted(bounds[start] + max_values, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Wrap each list's raw bytes as Arrow binary, which Spark transfers faster than arrays."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class HashIndex:
    """Index of sorted, uniform 64-bit hashes, bucketed by their top bits to avoid binary search."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        prefix_bits = max(len(sorted_hashes).bit_length() + 1, 16)
        self.hashes = sorted_hashes
        self._shift = 64 - prefix_bits
        buckets = np.arange(2**prefix_bits + 1, dtype=np.uint64)
        self._bounds = (
            (sorted_hashes >> self._shift).searchsorted(buckets).astype(np.int32)
        )
        self._filled = np.diff(self._bounds) > 0

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``queries`` and ``self.hashes`` of every pair of equal hashes."""
        buckets = (queries >> self._shift).view(np.int64)
        candidate_idx = np.flatnonzero(self._filled[buckets])
        buckets = buckets[candidate_idx]
        range_idx, hash_idx = expand_ranges(
            self._bounds[buckets], self._bounds[buckets + 1]
        )
        query_idx = candidate_idx[range_idx]
        is_match = self.hashes[hash_idx] == queries[query_idx]
        return query_idx[is_match], hash_idx[is_match]
