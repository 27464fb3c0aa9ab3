"""Encode full texts as token ids using a ``tokenizers`` file and a per-worker word cache."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paylens.llm.arrays import counts_to_offsets, concat_ranges, run_sums
from paylens.llm.words import (
    flatten,
    lower_ascii,
    extract_word_strings,
    split_words,
    word_hashes,
)

_SLOTS = 1 << 21
_STORED_IDS = 1 << 23
_PROBE_TEXT = "It's  A test,\tof CASE!! and\n\nspace; 12.5 times ($3), déjà-vu's end#. it's a TEST "
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b"!#$%&*,.:;?")] = True


class TextEncoder:
    """Encodes texts without adding special tokens. Reuse one instance per worker so its cache persists across tasks.

    A tokenizer that ignores case and whitespace, and splits words from punctuation, gives a word the same ids
    in any context. In that case only uncached words are tokenized, which is many times faster. Other tokenizers,
    and texts containing a special token or a combining mark, fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._tokenizer is None:
            self._load()
        column = column.fill_null("")
        if not self._by_word:
            return self._encode_whole(column)
        needs_fallback = pc.match_substring_regex(column, self._needs_context)
        ids, counts = self._encode_by_word(pc.if_else(needs_fallback, "", column))
        if needs_fallback.true_count:
            fallback_indices = pc.indices_nonzero(needs_fallback).to_numpy()
            fallback_ids, fallback_counts = self._encode_whole(
                column.take(fallback_indices)
            )
            ids = np.insert(
                ids,
                np.repeat(counts_to_offsets(counts)[fallback_indices], fallback_counts),
                fallback_ids,
            )
            counts[fallback_indices] = fallback_counts
        return ids, counts

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_patterns = [
            rf"(?i:\Q{token.content}\E)"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._needs_context = "|".join([r"[\x{0300}-\x{036F}]", *special_patterns])
        # Direct-mapped cache: each slot holds a word's hash and the offset and count of its token ids in the store.
        self._keys, self._places = np.zeros(_SLOTS, np.uint64), np.zeros(
            (_SLOTS, 2), np.int32
        )
        self._store, self._stored = np.empty(_STORED_IDS, np.uint32), 0
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def _encode_whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in column.to_numpy(False)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = lower_ascii(flatten(column))
        split_candidates = np.flatnonzero(texts.data[1:] - ord("!") < 32) + 1
        words = split_words(
            texts,
            cuts=split_candidates[
                _CLOSING[texts.data[split_candidates]]
                & (texts.data[split_candidates - 1] - ord("a") < 26)
            ],
        )
        hashes = word_hashes(texts, words)
        slots = (hashes & (_SLOTS - 1)).astype(np.int64)
        if self._stored > _STORED_IDS:
            self._keys[:], self._stored = 0, 0
        entries = self._places.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._keys[slots] != hashes)

        _, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        new_entries = self._remember(
            *self._encode_whole(extract_word_strings(texts, words, unique_misses))
        )
        entries[cache_misses] = new_entries[inverse]
        first_per_slot = np.unique(slots[unique_misses], return_index=True)[1]
        self._keys[slots[unique_misses[first_per_slot]]] = hashes[
            unique_misses[first_per_slot]
        ]
        self._places[slots[unique_misses[first_per_slot]]] = new_entries[first_per_slot]
        return self._store[concat_ranges(entries[:, 0], entries[:, 1])], run_sums(
            entries[:, 1], words.bounds
        )

    def _remember(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        start, self._stored = self._stored, self._stored + len(ids)
        if self._stored > len(self._store):
            self._store = np.resize(self._store, self._stored)
        self._store[start : self._stored] = ids
        return np.column_stack([start + counts_to_offsets(counts)[:-1], counts])
