"""NumPy helpers for ragged arrays: many short, variable-length runs stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def pad_with_zeros(data: np.ndarray, pad_width: int) -> np.ndarray:
    """Return a copy padded with trailing zeros so that fixed-width reads stay in bounds."""
    return np.concatenate([data, np.zeros(pad_width, data.dtype)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each run."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. Empty runs sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and for each one that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mark_sorted_duplicates(values: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of duplicated values in a sorted array."""
    equals_previous = ~mark_run_starts(values)
    return equals_previous | np.roll(equals_previous, -1)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by the total length."""
    return np.append(np.flatnonzero(mark_run_starts(values)), len(values))


def iter_run_batches(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, stop)`` run indices for batches of about ``batch_size`` elements, never splitting a run."""
    return pairwise(find_run_offsets(offsets[:-1] // batch_size).tolist())


def concat_and_reduce(
    arrays: Iterable[np.ndarray],
    reduce_fn: Callable[[np.ndarray], np.ndarray],
    dtype: np.dtype,
    buffer_limit: int,
) -> np.ndarray:
    """Concatenate record arrays, applying ``reduce_fn`` periodically and at the end so duplicates do not accumulate."""
    buffer, n_buffered = [np.empty(0, dtype)], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered > buffer_limit:
            buffer = [np.concatenate(buffer)]
            buffer = [reduce_fn(buffer.pop())]
            n_buffered = len(buffer[0])
            buffer_limit = max(buffer_limit, 2 * n_buffered)
    buffer = [np.concatenate(buffer)]
    return reduce_fn(buffer.pop())
