"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

Runs in a single pass with no shuffle. Each failing line is counted under the first rule type that it fails:

- *navigation*: a menu of short items between separators, or link text such as "back to top";
- *punctuation*: no sentence-ending punctuation, too many punctuation runs, or mostly uppercase text;
- *boilerplate*: a short notice about cookies, scripts or similar, or a duplicate of an earlier line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paylens.llm.arrays import (
    counts_to_offsets,
    mark_sorted_duplicates,
    mix64,
    counts_to_run_ids,
    run_sums,
)
from paylens.llm.corpus import (
    select_id_and_text,
    map_texts,
    restore_passthrough_columns,
    with_passthrough_columns,
)
from paylens.llm.words import (
    TextBuffer,
    TextSpans,
    flatten,
    split_lines,
    split_words,
    window_hashes,
    window_starts,
    word_hashes,
)

# Common website phrases. Copyright and licence lines are deliberately excluded because licence scans need them.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>=~]{2,}"
_SEPARATOR_PATTERN = r"\s[|>»›·•]\s"
_REPEAT_WINDOW = 8
_LINE_RULE_TYPES = ("navigation", "punctuation", "boilerplate")
_ASSESSMENT_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        *((f"n_{rule_type}_lines", pa.int64()) for rule_type in _LINE_RULE_TYPES),
        ("lost_share", pa.float64()),
        ("text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the document-level and line-level rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 35
    menu_item_words: int = 4
    link_words: int = 6
    notice_words: int = 30
    words_per_mark_run: int = 4
    shouted_words: int = 4
    max_capitals_percent: int = 50
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, a ``kept`` flag and the cleaned ``text`` for each row.

    Metrics on the input text: ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in eight-word windows
    that occur more than once); and ``base_failed`` (too few words or too much repetition). The output also includes
    failed line counts per rule type and ``lost_share``, the fraction of ``word_chars`` in failed lines.

    A document exactly at a threshold passes. Blank lines are preserved. Null or empty texts have no words and are
    rejected. Rows are assessed independently, including duplicates and rows with a null id.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        select_id_and_text(docs),
        lambda chunk: _assess_chunk(chunk["text"], rules),
        _ASSESSMENT_SCHEMA,
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, with failed lines removed."""
    assessed = map_texts(
        with_passthrough_columns(docs),
        lambda chunk: _assess_chunk(chunk["text"], rules),
        _ASSESSMENT_SCHEMA,
    )
    return restore_passthrough_columns(assessed.filter("kept"), docs, rewritten=True)


def _assess_chunk(column: pa.Array, rules: QualityRules) -> dict:
    texts = flatten(column)
    words = split_words(texts)
    lines = split_lines(texts)
    line_texts = (
        pc.split_pattern(column.fill_null(""), "\n").flatten().cast(pa.string())
    )
    line_offsets = np.append(lines.starts, len(texts.data))
    word_offsets = np.searchsorted(words.starts, line_offsets)
    n_continuation_bytes = np.diff(
        np.searchsorted(np.flatnonzero(texts.data >> 6 == 2), line_offsets)
    )
    words_per_line = np.diff(word_offsets)
    chars_per_line = (
        run_sums(words.stops - words.starts, word_offsets) - n_continuation_bytes
    )

    is_duplicate = _mark_duplicate_lines(line_texts, lines) & (words_per_line > 0)
    line_failed = np.zeros(len(line_texts), bool)
    metrics = {}
    for rule_type, rule_failed in zip(
        _LINE_RULE_TYPES,
        _find_line_failures(line_texts, words_per_line, is_duplicate, rules),
    ):
        newly_failed = rule_failed & ~line_failed & (words_per_line > 0)
        metrics[f"n_{rule_type}_lines"] = run_sums(newly_failed, lines.bounds)
        line_failed |= newly_failed

    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(texts, words)
    word_chars = run_sums(chars_per_line, lines.bounds)
    removed_chars = run_sums(chars_per_line * line_failed, lines.bounds)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
    )
    retained_lines = pa.ListArray.from_arrays(
        counts_to_offsets(~line_failed)[lines.bounds].astype(np.int32),
        line_texts.filter(~line_failed),
    )
    return metrics | {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.bounds)),
        "n_dup_lines": run_sums(is_duplicate, lines.bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_lost_percent * word_chars),
        "lost_share": removed_chars / np.maximum(word_chars, 1),
        "text": pc.binary_join(retained_lines, "\n"),
    }


def _find_line_failures(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: QualityRules
) -> list[np.ndarray]:
    """Return one mask of failing lines per rule type, in ``_LINE_RULE_TYPES`` order."""

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    def contains_pattern(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    def matches_phrase_rule(phrases: tuple[str, ...], max_words: int) -> np.ndarray:
        phrase_pattern = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
        return (
            contains_pattern(rf"(?i)\b({phrase_pattern})\b")
            & (n_words <= max_words)
            & bool(phrases)
        )

    n_separators = count_matches(_SEPARATOR_PATTERN)
    is_menu = (n_separators > 1) & (
        n_words - n_separators <= rules.menu_item_words * (n_separators + 1)
    )
    data, bounds = flatten(lines)
    n_uppercase = np.diff(np.searchsorted(np.flatnonzero(data - ord("A") < 26), bounds))
    exceeds_uppercase_ratio = 100 * n_uppercase > rules.max_capitals_percent * np.diff(
        bounds
    )
    fails_uppercase_rule = (
        exceeds_uppercase_ratio | pc.utf8_is_upper(lines).to_numpy(zero_copy_only=False)
    ) & (n_words >= rules.shouted_words)
    return [
        is_menu | matches_phrase_rule(rules.navigation_phrases, rules.link_words),
        ~contains_pattern(_SENTENCE_END_PATTERN)
        | (rules.words_per_mark_run * count_matches(_PUNCTUATION_RUN_PATTERN) > n_words)
        | fails_uppercase_rule,
        is_duplicate
        | matches_phrase_rule(rules.boilerplate_phrases, rules.notice_words),
    ]


def _mark_duplicate_lines(line_texts: pa.Array, lines: TextSpans) -> np.ndarray:
    keys = (
        counts_to_run_ids(np.diff(lines.bounds)) * len(line_texts)
        + line_texts.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(texts: TextBuffer, words: TextSpans) -> np.ndarray:
    starts, counts = window_starts(words, _REPEAT_WINDOW)
    keys = window_hashes(word_hashes(texts, words), _REPEAT_WINDOW)[starts]
    keys += np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)
    order = np.argsort(keys)
    duplicate_starts = starts[order[mark_sorted_duplicates(keys[order])]]
    in_duplicate_window = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        in_duplicate_window[duplicate_starts + offset] = True
    return run_sums(in_duplicate_window, words.bounds)
