"""Vectorized tokenization, shingling and span removal for text columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import (
    GOLDEN,
    counts_to_offsets,
    mark_run_starts,
    mix64,
    sliding_uint64_view,
    pad_with_zeros,
    concat_ranges,
    run_sums,
)

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class TextSpans(NamedTuple):
    """Byte ranges of words or lines. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def flatten(column: pa.Array) -> TextBuffer:
    """Flatten a string or binary column into a byte buffer, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_column(texts: TextBuffer) -> pa.Array:
    """Convert a text buffer to a binary column. The inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(texts.bounds), pa.py_buffer(texts.data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts.bounds) - 1, buffers
    ).cast(pa.binary())


def lower_ascii(texts: TextBuffer) -> TextBuffer:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return TextBuffer(
        texts.data + (texts.data - ord("A") < 26) * np.uint8(32), texts.bounds
    )


def split_words(texts: TextBuffer, cuts: np.ndarray | None = None) -> TextSpans:
    """Split texts into words on ASCII whitespace, and also before each byte offset in ``cuts``."""
    is_word_byte = np.zeros(len(texts.data) + 2, bool)
    is_word_byte[1:-1] = (texts.data != ord(" ")) & (texts.data - ord("\t") > 4)
    prev_is_word = is_word_byte[:-1]
    next_is_word = is_word_byte[1:]
    is_boundary = prev_is_word != next_is_word
    is_boundary[texts.bounds] = True
    if cuts is not None:
        is_boundary[cuts] = True
    starts = np.flatnonzero(is_boundary & next_is_word)
    return TextSpans(
        starts,
        np.flatnonzero(is_boundary & prev_is_word),
        np.searchsorted(starts, texts.bounds),
    )


def split_lines(texts: TextBuffer) -> TextSpans:
    """Split texts into lines, excluding the line feeds. An empty text has one empty line."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    newline_bounds = np.searchsorted(newlines, texts.bounds)
    starts = np.insert(newlines + 1, newline_bounds[:-1], texts.bounds[:-1])
    stops = np.insert(newlines, newline_bounds[1:], texts.bounds[1:])
    return TextSpans(starts, stops, newline_bounds + np.arange(len(newline_bounds)))


def word_hashes(texts: TextBuffer, words: TextSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
    chunks = sliding_uint64_view(pad_with_zeros(texts.data, 8))
    lengths = words.stops - words.starts
    hashes = (
        mix64(chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail_hashes = mix64(
        chunks[words.starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail_hashes + offset.astype(np.uint64) * GOLDEN),
        counts_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def extract_word_strings(
    texts: TextBuffer, words: TextSpans, indices: np.ndarray
) -> pa.Array:
    """Return the words selected by ``indices`` as a string column."""
    starts = words.starts[indices]
    lengths = words.stops[indices] - words.starts[indices]
    return to_column(
        TextBuffer(
            texts.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )
    ).view(pa.string())


def window_hashes(hashes: np.ndarray, width: int, base: int = GOLDEN) -> np.ndarray:
    """Compute a rolling hash of each ``width``-word window by doubling. Windows past the end of a text are invalid."""
    padded = pad_with_zeros(hashes, width - 1)
    windows, current_width = padded, 1
    for bit in bin(width)[3:]:
        windows = (
            windows[:-current_width] * pow(base, current_width, 1 << 64)
            + windows[current_width:]
        )
        current_width *= 2
        if bit == "1":
            windows = windows[:-1] * base + padded[current_width:]
            current_width += 1
    return mix64(windows)


def window_starts(words: TextSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of each window that fits within one text, and the window count per text."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), counts


def remove_spans(
    texts: TextBuffer, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove possibly overlapping byte ranges. Return each text's merged removed spans and its remaining bytes."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    is_run_start = mark_run_starts(text_idx)
    is_run_start[1:] |= starts[1:] > stops[:-1]
    starts = starts[is_run_start]
    stops = stops[np.roll(is_run_start, -1)]
    text_idx = text_idx[is_run_start]

    span_bounds = np.searchsorted(text_idx, np.arange(len(texts.bounds)))
    text_start = texts.bounds[text_idx]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - text_start), pa.array(stops - text_start)], ["start", "stop"]
    )
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    remaining_lengths = np.diff(texts.bounds) - run_sums(stops - starts, span_bounds)
    remaining = TextBuffer(texts.data[keep_mask], counts_to_offsets(remaining_lengths))
    return pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans), to_column(
        remaining
    )
