"""Suffix mergesort with logarithmic-time comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search on polynomial prefix hashes, and the next byte
determines their order. Hashes may collide, so the result is verified against the bytes and recomputed if it is wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from paylens.llm.arrays import (
    GOLDEN,
    MIX_SECOND,
    mark_run_starts,
    pad_with_zeros,
    concat_ranges,
    find_run_offsets,
)

# Odd bases congruent to 3 or 5 modulo 8 have the longest period modulo 2 ** 64.
HASH_BASES = (GOLDEN, MIX_SECOND, 0xD1342543DE82EF95, 0x2545F4914F6CDD1D)


class Suffixes(NamedTuple):
    """Suffixes of ``data``, truncated to ``lengths`` and compared only within a group. ``groups`` must be ascending."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray


class SuffixArray(NamedTuple):
    """Distinct suffixes sorted by group and text (``order``), and each suffix's first occurrence (``leaders``)."""

    order: np.ndarray
    leaders: np.ndarray


class PrefixHashes:
    """The polynomial hash, modulo 2 ** 64, of every prefix of a text."""

    def __init__(self, data: np.ndarray, base: int):
        self.powers = np.full(len(data) + 1, base, np.uint64).cumprod()
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[:-1], out=self.prefixes[1:])

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of the suffixes at ``left`` and ``right``, capped at ``limit`` bytes."""
        left_scale = self.powers[right]
        right_scale = self.powers[left]

        def hash_difference(length: np.ndarray | int) -> np.ndarray:
            return (
                self.prefixes[left + length] * left_scale
                - self.prefixes[right + length] * right_scale
            )

        baseline = hash_difference(0)
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(hash_difference(candidate) == baseline, candidate, lcp)
        return lcp


def sort_suffixes(suffixes: Suffixes, bases: Sequence[int] = HASH_BASES) -> SuffixArray:
    """Sort the suffixes within each group. The result is exact: a hash collision only causes a retry with the next base."""
    suffixes = suffixes._replace(
        data=pad_with_zeros(suffixes.data, int(suffixes.lengths.max(initial=0)) + 1)
    )
    for base in bases:
        result = _mergesort(suffixes, PrefixHashes(suffixes.data, base))
        if _is_valid_suffix_array(suffixes, result):
            return result
    raise RuntimeError("The suffix hashes collided under every base")


def _mergesort(suffixes: Suffixes, hashes: PrefixHashes) -> SuffixArray:
    """Sort bottom-up, merging all pairs of adjacent runs at once and keeping only the first of any equal suffixes."""
    group_sizes = np.diff(find_run_offsets(suffixes.groups))
    run_ids = concat_ranges(0, group_sizes)
    last_run_ids = np.repeat(group_sizes - 1, group_sizes)
    suffix_ids = np.arange(len(run_ids))
    leaders = np.arange(len(run_ids))
    finished = []
    while True:
        needs_merge = last_run_ids > 0
        finished.append(suffix_ids[~needs_merge])
        suffix_ids = suffix_ids[needs_merge]
        run_ids = run_ids[needs_merge]
        last_run_ids = last_run_ids[needs_merge]
        if not len(suffix_ids):
            order = np.concatenate(finished)
            return SuffixArray(
                order[np.argsort(suffixes.groups[order], kind="stable")], leaders
            )

        is_run_start = mark_run_starts(run_ids) | mark_run_starts(
            suffixes.groups[suffix_ids]
        )
        run_starts = np.flatnonzero(is_run_start)
        right_indices = np.flatnonzero(run_ids & 1)
        right_runs = np.cumsum(is_run_start)[right_indices] - 1
        low = run_starts[right_runs - 1]
        high = run_starts[right_runs]
        active = np.arange(len(right_indices))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            right = suffix_ids[right_indices[active]]
            left = suffix_ids[middle]
            limit = np.minimum(suffixes.lengths[right], suffixes.lengths[left])
            lcp = hashes.common_extension(
                suffixes.starts[right], suffixes.starts[left], limit
            )
            sign = _compare_suffixes(suffixes, right, left, lcp)
            leaders[right] = np.where(sign == 0, left, right)
            low[active] = np.where(sign > 0, middle + 1, low[active])
            high[active] = np.where(sign < 0, middle, high[active])
            active = active[(sign != 0) & (low[active] < high[active])]

        sort_keys = 2 * np.arange(len(suffix_ids)) + 1
        sort_keys[right_indices] = 2 * low
        distinct = np.flatnonzero(leaders[suffix_ids] == suffix_ids)
        merged = distinct[np.argsort(sort_keys[distinct], kind="stable")]
        suffix_ids = suffix_ids[merged]
        run_ids = run_ids[merged] >> 1
        last_run_ids = last_run_ids[merged] >> 1
        leaders = leaders[leaders]


def _compare_suffixes(
    suffixes: Suffixes, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return negative, zero or positive if ``left`` sorts before, equal to or after ``right``, given their LCP length."""

    def next_byte(suffix_ids: np.ndarray) -> np.ndarray:
        byte_values = suffixes.data[suffixes.starts[suffix_ids] + lcp].astype(np.int16)
        return np.where(lcp < suffixes.lengths[suffix_ids], byte_values, -1)

    return next_byte(left) - next_byte(right)


def _is_valid_suffix_array(suffixes: Suffixes, result: SuffixArray) -> bool:
    """Check in one pass over the bytes that each group is strictly ascending and each duplicate equals its leader."""
    windows = sliding_window_view(
        suffixes.data, int(suffixes.lengths.max(initial=0)) + 1
    )

    def compare_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_mismatch = windows[suffixes.starts[left]] != windows[suffixes.starts[right]]
        is_mismatch[:, -1] = True
        limit = np.minimum(suffixes.lengths[left], suffixes.lengths[right])
        return _compare_suffixes(
            suffixes, left, right, np.minimum(is_mismatch.argmax(axis=1), limit)
        )

    successors = np.flatnonzero(~mark_run_starts(suffixes.groups[result.order]))
    duplicates = np.flatnonzero(result.leaders != np.arange(len(result.leaders)))
    is_sorted = (
        compare_bytes(result.order[successors - 1], result.order[successors]) < 0
    ).all()
    return is_sorted and not compare_bytes(duplicates, result.leaders[duplicates]).any()
