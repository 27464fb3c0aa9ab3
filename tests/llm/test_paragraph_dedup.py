"""Test paragraph and passage deduplication against all-pairs paragraph comparison and a full word n-gram index."""

import re
from collections import Counter

from paylens.llm import queries
from paylens.llm.paragraph_dedup import deduplicate_paragraphs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    find_component_ids,
    generate_text,
    read_sample_rows,
    get_shingles,
    split_words,
)


def brute_force_paragraph_dedup(rows, width=50):
    valid_rows = sorted(
        (doc_id, text) for doc_id, text in rows if doc_id is not None and text
    )
    lines = [
        (doc_id, line)
        for doc_id, text in valid_rows
        for line in text.split("\n")
        if len(split_words(line)) >= width
    ]
    min_id_by_line = dict(
        zip(
            lines,
            find_component_ids(
                [(doc_id, get_shingles(line, 5)) for doc_id, line in lines]
            ),
        )
    )
    min_id_by_ngram, deduplicated_texts = {}, {}
    for doc_id, text in valid_rows:
        words = split_words(text)
        word_spans = [word.span() for word in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        duplicate_spans = [
            line.span()
            for line in re.finditer("[^\n]+", text)
            if min_id_by_line.get((doc_id, line[0]), doc_id) < doc_id
        ]
        for start in range(len(words) - width + 1):
            if (
                min_id_by_ngram.setdefault(
                    " ".join(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                duplicate_spans.append(
                    (word_spans[start][0], word_spans[start + width - 1][1])
                )
        chars = list(text)
        for start, stop in duplicate_spans:
            chars[start:stop] = [""] * (stop - start)
        deduplicated_texts[doc_id, text] = "".join(chars)
    return Counter(
        (doc_id, deduplicated_texts.get((doc_id, text), text)) for doc_id, text in rows
    )


def test_removes_only_near_duplicate_paragraphs_and_copied_passages(spark):
    paragraph = generate_text(10, 90)
    short_paragraph = generate_text(11, 49)
    words = paragraph.split()
    near_duplicate = " ".join([*words[:45], "changed", *words[46:]])
    rows = EDGE_CASE_ROWS + [
        (20, f"{paragraph}\n{short_paragraph}\n{paragraph}"),
        (21, f"Own start.\n{near_duplicate}\nAside.\n{short_paragraph}"),
        (22, f"Before {' '.join(words[5:30])}\n{' '.join(words[30:55])} after"),
        (23, apply_random_edits(paragraph, 0, 30)),
    ]
    actual = collect_row_counts(
        deduplicate_paragraphs(documents(spark, rows)),
        "doc_id",
        "text",
        "n_paragraphs_removed",
    )
    assert Counter(row[:2] for row in actual.elements()) == brute_force_paragraph_dedup(
        rows
    )
    assert {
        (21, f"Own start.\n\nAside.\n{short_paragraph}", 1),
        (22, "Before  after", 0),
    } <= set(actual)
    assert {(*rows[-4], 0), (*rows[-1], 0)} <= set(actual)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    actual = collect_row_counts(
        queries.paragraph_dedup(spark, data_dir), "doc_id", "text"
    )
    assert actual == brute_force_paragraph_dedup(read_sample_rows(data_dir))
