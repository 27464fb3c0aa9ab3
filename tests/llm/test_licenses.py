"""Test patience alignment and license scanning, using notices embedded in synthetic texts."""

from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paylens.llm import queries
from paylens.llm.license_templates import TEMPLATES
from paylens.llm.licenses import scan_licenses
from paylens.llm.patience import align_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
)


@given(st.permutations("abcdefg"))
def test_unique_words_align_as_a_longest_common_subsequence(text):
    lcs_length = max(
        size
        for size in range(8)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(align_words(text, "abcdefg")) == lcs_length


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=12))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_words(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(
        previous[0] < current[0] and previous[1] < current[1]
        for previous, current in pairwise(pairs)
    )


def test_repeated_words_are_aligned_between_unique_anchors():
    assert (
        len(
            align_words(
                "one x the y two z the w three".split(), "one the two the three".split()
            )
        )
        == 5
    )


def test_identifies_each_license_template_embedded_in_text(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {template.text.upper()} {generate_text(0, 40)}",
        )
        for doc_id, template in enumerate(TEMPLATES)
    ]
    expected = Counter(
        (doc_id, template.license, 1.0) for doc_id, template in enumerate(TEMPLATES)
    )
    assert (
        collect_row_counts(
            scan_licenses(documents(spark, rows)), "doc_id", "license", "coverage"
        )
        == expected
    )


def test_scan_handles_edits_repeats_near_misses_and_edge_cases(spark):
    texts = {
        20: generate_text(1, 30_000) + " Released under the\n * terms of MIT licence",
        21: "Released under the MIT License. " * 3 + "All rights reserved.",
        22: "Distributed under the Apache License, version 2",
        23: "A license to fish, mit Erlaubnis. All seats are reserved. Licensed under the Apache License, Version 1.1",
    }
    rows = scan_licenses(documents(spark, [*EDGE_CASE_ROWS, *texts.items()])).collect()
    matched_docs = {row.doc_id: row for row in rows if row.matches}
    assert len(rows) == len(EDGE_CASE_ROWS) + 4 and set(matched_docs) == {20, 21, 22}
    (notice,) = matched_docs[20].matches
    assert (
        texts[20][notice.start : notice.stop]
        == "Released under the\n * terms of MIT licence"
    )
    assert [match.terms for match in matched_docs[21].matches] == ["permissive"] * 3 + [
        "proprietary"
    ]
    assert matched_docs[21].terms == "proprietary"
    assert (matched_docs[22].license, matched_docs[22].coverage) == (
        "Apache-2.0",
        pytest.approx(6 / 7),
    )


def test_sample_corpus_licenses_match_keyword_search(spark, data_dir):
    license_by_keyword = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "All rights reserved": "LicenseRef-Proprietary",
        "MIT License": "MIT",
    }
    rows = read_sample_rows(data_dir)
    expected = Counter(
        (
            doc_id,
            ",".join(
                name for keyword, name in license_by_keyword.items() if keyword in text
            ),
        )
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(queries.license_scan(spark, data_dir), "doc_id", "licenses")
        == expected
    )
