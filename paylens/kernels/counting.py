"""Order statistics over one block of rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def count_preceding_smaller(
    values: np.ndarray, weights: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """For each element, sum the weights of the preceding elements in its group that are strictly smaller.

    ``group_starts`` flags the first element of each group. Values are replaced by ranks and compared from the most
    significant bit down: a pair is counted at the first bit where it differs, which takes O(n log n) overall.
    """
    distinct, codes = np.unique(values, return_inverse=True)
    n_bits = max(len(distinct) - 1, 0).bit_length()
    codes = (np.cumsum(group_starts) << n_bits) | codes
    original_index = np.arange(len(codes))
    counts = np.zeros(len(codes), dtype=np.int64)
    for bit in reversed(range(n_bits)):
        is_bit_set = (codes & (1 << bit)) != 0
        unset_weights = weights * ~is_bit_set
        prefix_sum = np.cumsum(unset_weights) - unset_weights
        is_run_start = np.diff(codes >> (bit + 1), prepend=-1) != 0
        counts += (
            prefix_sum - np.maximum.accumulate(prefix_sum * is_run_start)
        ) * is_bit_set
        order = np.argsort(is_bit_set, kind="stable")
        codes = codes[order]
        weights = weights[order]
        counts = counts[order]
        original_index = original_index[order]
    result = np.empty_like(counts)
    result[original_index] = counts
    return result


def grouped_cumsum(weights: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return the inclusive cumulative sum within each group; ``group_starts`` flags each group's first element."""
    prefix_sum = np.cumsum(weights)
    return prefix_sum - np.maximum.accumulate((prefix_sum - weights) * group_starts)


def mark_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the first row of each group in a table sorted by ``keys``."""
    group_starts = np.arange(len(table)) == 0
    for name in keys:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        group_starts |= np.diff(codes, prepend=-1) != 0
    return group_starts
