"""Detection of licence notices anywhere in a text using patience alignment against templates.

The scan is a single pass with no shuffle. A match must contain its template's keyword, so only the windows around
keywords are aligned, and texts without a keyword are never tokenised.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, get, lit, transform

from paylens.llm.corpus import select_id_and_text, map_texts
from paylens.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from paylens.llm.patience import align_words

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_LICENSE_FIELDS = {
    "license": pa.string(),
    "terms": pa.string(),
    "coverage": pa.float64(),
}
_MATCH_TYPE = pa.struct({**_LICENSE_FIELDS, "start": pa.int64(), "stop": pa.int64()})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, all ``matches``, and the strictest match's ``license``, ``terms`` and ``coverage``.

    Coverage is the fraction of a template's words that align, ignoring case and punctuation. Each match includes the
    character range of its notice. Overlapping matches are resolved by most aligned words, then highest coverage,
    then template order. Ties in strictness go to the first match in the text. Texts with no match, including null
    and empty ones, get an empty list and null licence fields.
    Each input row produces one output row, including duplicates and rows with a null id.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    scanned = map_texts(
        select_id_and_text(docs),
        scanner.scan,
        pa.schema([("matches", pa.list_(_MATCH_TYPE))]),
    )
    strictness = transform(
        "matches", lambda match: array_position(lit(list(TERMS)), match["terms"])
    )
    strictest = get(
        "matches", (array_position(strictness, array_max(strictness)) - 1).cast("int")
    )
    return scanned.select(
        "doc_id", *(strictest[name].alias(name) for name in _LICENSE_FIELDS), "matches"
    )


def _normalize_word(word: str) -> str:
    """Lowercase a word and normalise variants, mapping "licence" to "license" and "2.0" to "2"."""
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _words(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self._templates = [
            (template, _words(template.text), _words(template.required))
            for template in templates
        ]
        for template, words, required in self._templates:
            if (
                not required
                or not set(required) <= set(words)
                or template.terms not in TERMS
            ):
                raise ValueError(
                    f"{template.license} needs known terms, and required words from its own text"
                )
        self._keys = {required[0] for _, _, required in self._templates}
        keyword_patterns = (
            re.escape(keyword).replace("licens", "licen[cs]")
            for keyword in sorted(self._keys)
        )
        self._any_key = f"(?i)(^|[^a-z])({'|'.join(keyword_patterns)})($|[^a-z])"

    def scan(self, chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"]
        matches = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._any_key)
        ).to_pylist():
            matches[row] = self._matches(texts[row].as_py())
        return {"matches": matches}

    def _matches(self, text: str) -> list[tuple]:
        words = _words(text)
        candidates = sorted(
            self._candidates(words),
            key=lambda candidate: (-len(candidate[1]), -candidate[2]),
        )
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if candidates else []
        )
        matched_indices, matches = set(), []
        for template, indices, coverage in candidates:
            if 2 * len(matched_indices.intersection(indices)) < len(indices):
                matched_indices.update(indices)
                matches.append(
                    (
                        template.license,
                        template.terms,
                        coverage,
                        spans[indices[0]][0],
                        spans[indices[-1]][1],
                    )
                )
        return sorted(matches, key=lambda match: match[3])

    def _candidates(
        self, words: list[str]
    ) -> Iterator[tuple[LicenseTemplate, list[int], float]]:
        """Align templates around each keyword hit, clipping the window at adjacent hits to keep the keyword unique."""
        keyword_positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in self._keys:
                keyword_positions[word].append(pos)
        for template, template_words, required in self._templates:
            positions = keyword_positions[required[0]]
            offset = template_words.index(required[0])
            margin = 2 + len(template_words) // 4
            for prev_pos, pos, next_pos in zip(
                [-1, *positions], positions, [*positions[1:], len(words)]
            ):
                start, stop = (
                    max(prev_pos + 1, pos - offset - margin),
                    pos - offset + len(template_words) + margin,
                )
                if template_words.count(required[0]) == 1:
                    stop = min(stop, next_pos)
                aligned = [
                    start + index
                    for index, _ in align_words(words[start:stop], template_words)
                ]
                coverage = len(aligned) / len(template_words)
                if coverage >= self._min_coverage and {
                    words[index] for index in aligned
                }.issuperset(required):
                    yield template, aligned, coverage
