"""Test suffix sorting against the built-in sort, and substring deduplication against a full substring index."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.llm import queries
from paylens.llm.suffix_dedup import remove_duplicate_substrings
from paylens.llm.suffix_sort import HASH_BASES, Suffixes, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)


def brute_force_suffix_dedup(rows, width):
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for rank, text in sorted(ranked_texts, reverse=True):
        min_rank_by_substring.update(
            (text[start : start + width], rank)
            for start in range(len(text) - width + 1)
        )
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_substring[text[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, width=50, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), width, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force_suffix_dedup(rows, width))


def make_suffixes(text, depth, group_size):
    starts = np.arange(len(text))
    return Suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        np.minimum(len(text) - starts, depth),
        starts // group_size,
    )


@settings(deadline=None)
@given(
    st.text("ab\0", max_size=90).map(str.encode), st.integers(1, 12), st.integers(1, 90)
)
def test_suffixes_are_sorted_within_groups_and_duplicates_map_to_first_occurrence(
    text, depth, group_size
):
    keys = [
        (start // group_size, text[start : start + depth]) for start in range(len(text))
    ]
    result = sort_suffixes(make_suffixes(text, depth, group_size))
    assert [keys[start] for start in result.order] == sorted(set(keys))
    assert result.leaders.tolist() == [keys.index(key) for key in keys]


def test_sort_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is a plain sum, so "ab" and "ba" collide.
    suffixes = make_suffixes(b"abbaabab", 2, 8)
    with pytest.raises(RuntimeError):
        sort_suffixes(suffixes, bases=[1])
    assert sort_suffixes(suffixes, bases=[1, HASH_BASES[0]]).leaders.tolist() == [
        0,
        1,
        2,
        3,
        0,
        2,
        0,
        7,
    ]


def test_handles_edge_cases_and_matches_at_minimum_length(spark):
    line = "The quick brown fox jumps over the lazy dog, twice"
    boundary_rows = [
        (20, line),
        (21, f"<{line[:49]}>"),
        (22, f"<{line}>"),
        (23, line[:25]),
        (24, line[25:]),
        (25, line * 2),
    ]
    repetitive_rows = [
        (30, "a" * 70_000),
        (31, "a" * 70_000 + "b"),
        (32, generate_text(7, 20) * 3),
        (29, generate_text(7, 20)[10:90]),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + boundary_rows + repetitive_rows)


@pytest.mark.parametrize(("width", "hot_anchor"), [(50, 3), (9, 20), (130, 8_192)])
def test_hot_anchors_and_small_blocks_do_not_affect_results(spark, width, hot_anchor):
    rng = random.Random(width)
    base_text = generate_text(0, 120)
    rows = [
        (
            doc_id,
            apply_random_edits(base_text, doc_id, doc_id % 6)
            + generate_text(doc_id % 40, 12) * 2,
        )
        for doc_id in range(90)
    ]
    rows += [
        (100 + doc_id, "".join(rng.choices("aaaaaaab", k=400))) for doc_id in range(20)
    ]
    assert_matches_brute_force(
        spark, rows, width, block_bytes=6_000, hot_anchor=hot_anchor
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated_text),
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated_text in brute_force_suffix_dedup(
            read_sample_rows(data_dir), 50
        )
    )
    assert collect_row_counts(queries.suffix_dedup(spark, data_dir), "*") == expected
