"""MinHash signatures over word shingles, LSH banding, and candidate pair verification."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from paylens.llm.arrays import (
    iter_run_batches,
    counts_to_offsets,
    mark_run_starts,
    concat_ranges,
    run_sums,
)
from paylens.llm.words import (
    flatten,
    lower_ascii,
    split_words,
    window_hashes,
    word_hashes,
)

SKETCH_SCHEMA = pa.schema(
    [("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]
)

_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes in one flat array, with offsets and a word count per text."""

    values: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    def overlaps(
        self, text: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between one non-empty set and each candidate set."""
        shingles = self[text]
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        candidate_shingles = self.values[concat_ranges(self.bounds[candidates], sizes)]
        intersection = run_sums(
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles,
            counts_to_offsets(sizes),
        )
        return intersection, len(shingles) + sizes - intersection


def build_shingle_sets(column: pa.Array, width: int) -> ShingleSets:
    """Build the set of shingles for each ASCII-lowercased text. Fewer than ``width`` words form a single shingle."""
    texts = lower_ascii(flatten(column))
    words = split_words(texts)
    hashes = word_hashes(texts, words)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    values = window_hashes(hashes, width)[concat_ranges(words.bounds[:-1], counts)]
    bounds = counts_to_offsets(counts)
    for short_idx in np.flatnonzero((0 < n_words) & (n_words < width)):
        values[bounds[short_idx]] = window_hashes(
            hashes[words.bounds[short_idx] : words.bounds[short_idx + 1]], width
        )[0]
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_distinct = mark_run_starts(values)
    is_distinct[bounds[:-1][counts > 0]] = True
    return ShingleSets(
        values[is_distinct], counts_to_offsets(is_distinct)[bounds], n_words
    )


class MinHash:
    """MinHash LSH scheme that matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    The signature of ``hashes`` values is split into the most selective bands that keep the false negative rate
    below ``miss_rate`` for a pair exactly at the threshold. The rate is far lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        hashes: int = 256,
        miss_rate: float = 1e-5,
        seed: int = 42,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word, and percent must lie between 1 and 100"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.hashes = hashes
        threshold = percent / 100
        valid_band_sizes = [
            rows
            for rows in range(1, hashes + 1)
            if (1 - threshold**rows) ** (hashes // rows) <= miss_rate / 2
        ]
        if not valid_band_sizes:
            raise ValueError(f"{hashes} hashes cannot reach a miss rate of {miss_rate}")
        self.rows = max(valid_band_sizes)
        self.bands = hashes // max(valid_band_sizes)
        binomial_pmf = (
            math.comb(hashes, k) * threshold**k * (1 - threshold) ** (hashes - k)
            for k in range(hashes + 1)
        )
        self.min_agreement = sum(
            cdf <= miss_rate / 10 for cdf in accumulate(binomial_pmf)
        )
        factors, self._offsets = np.random.default_rng(seed).integers(
            1 << 32, size=(2, hashes), dtype=np.uint32
        )
        self._factors = factors | 1

    def sketch(self, column: pa.Array, min_words: int = 1) -> dict:
        """Compute the :data:`SKETCH_SCHEMA` columns.

        Identical shingle sets have the same digest. Texts shorter than ``min_words`` get a null digest and signature.
        """
        shingle_sets = build_shingle_sets(column, self.shingle_words)
        eligible_indices = np.flatnonzero(shingle_sets.n_words >= max(min_words, 1))
        digests = [None] * len(column)
        signatures = [None] * len(column)
        for text_idx, signature in zip(
            eligible_indices.tolist(), self._signatures(shingle_sets, eligible_indices)
        ):
            digests[text_idx] = hashlib.sha256(shingle_sets[text_idx]).digest()[:16]
            signatures[text_idx] = signature.tobytes()
        return {
            "n_shingles": np.diff(shingle_sets.bounds),
            "digest": digests,
            "signature": signatures,
        }

    def band_keys(self, signature: Column) -> Column:
        """Return one LSH bucket key per band. Signatures that match on a whole band share that band's key."""
        band_bytes = 2 * self.rows
        starts = range(1, self.bands * band_bytes, band_bytes)
        return array(
            *(
                xxhash64(lit(start), substring(signature, start, band_bytes))
                for start in starts
            )
        )

    def link(
        self,
        labels: np.ndarray,
        signatures: np.ndarray,
        shingle_sets: ShingleSets,
        set_offset: int = 0,
    ) -> None:
        """Merge the clusters of similar texts in place, keeping the smallest label.

        Texts that already share a label are never compared. The best candidates are verified first, so adding a
        text to a cluster usually takes one exact comparison.
        """
        for text_idx in range(1, len(labels)):
            candidates = np.flatnonzero(labels[:text_idx] != labels[text_idx])
            candidates = candidates[
                self._plausible(signatures[candidates] == signatures[text_idx])
            ]
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                intersection, union = shingle_sets.overlaps(
                    set_offset + text_idx, set_offset + batch
                )
                for match_idx in batch[100 * intersection >= self.percent * union]:
                    min_label, max_label = sorted((labels[text_idx], labels[match_idx]))
                    labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != labels[text_idx]]

    def _plausible(self, hash_matches: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that share a band and meet ``min_agreement``, by descending agreement."""
        agreement = hash_matches.sum(axis=1)
        pairs = np.flatnonzero(agreement >= self.min_agreement)
        band_matches = hash_matches[pairs, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        pairs = pairs[band_matches.all(axis=2).any(axis=1)]
        return pairs[np.argsort(-agreement[pairs], kind="stable")]

    def _signatures(
        self, shingle_sets: ShingleSets, text_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the minimum of ``(factor * shingle + offset) % 2**32`` per hash function and keep its low 16 bits."""
        sizes = np.diff(shingle_sets.bounds)[text_indices]
        values = shingle_sets.values[
            concat_ranges(shingle_sets.bounds[text_indices], sizes)
        ].astype(np.uint32)
        bounds = counts_to_offsets(sizes)
        min_hashes = np.empty((self.hashes, len(text_indices)), np.uint32)
        for start, stop in iter_run_batches(bounds, _CACHED_SHINGLES):
            shingles = values[bounds[start] : bounds[stop]]
            set_starts = bounds[start:stop] - bounds[start]
            hashed = np.empty_like(shingles)
            for row, factor, offset in zip(min_hashes, self._factors, self._offsets):
                np.multiply(shingles, factor, out=hashed)
                hashed += offset
                np.minimum.reduceat(hashed, set_starts, out=row[start:stop])
        return min_hashes.T.astype("<u2", order="C")
