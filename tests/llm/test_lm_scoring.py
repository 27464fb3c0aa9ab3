"""Test lattice likelihoods against exhaustive segmentation, and the unigram model against direct word counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from paylens.llm import queries
from paylens.llm.lattice import END, Vocabulary
from paylens.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows, split_words

VOCABULARY = Vocabulary(
    {
        b" ": 5,
        b"a": 4,
        b"b": 3,
        b"ab": 6,
        b" a": 2,
        b"bab": 3,
        b" abab": 1,
        "é".encode(): 0.1,
    }
)


def enumerate_segmentations(word):
    if not word:
        return [()]
    prefixes = (
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if piece and word.startswith(piece)
    )
    return [
        (piece_id, *rest)
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def get_segmentation_probabilities(word, probabilities):
    return {
        path: math.prod(probabilities[list(path)])
        for path in enumerate_segmentations(f" {word}".encode())
    }


def expected_unigram_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "held_out": is_held_out(doc_id),
                "n_tokens": len(tokens),
                "n_known": sum(token in counts for token in tokens),
                "train_tokens": total,
                "base_score": sum(
                    math.log10(
                        (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
                    )
                    for token in tokens
                ),
            }
            for doc_id, tokens in tokenized_docs
        ]
    )


@pytest.mark.parametrize("max_broadcast", [1, 1_000])
def test_scores_sum_over_all_segmentations(spark, max_broadcast):
    rows = [
        (1, "abab AB ab ab\nab ab ababab"),
        (2, "bé ab ü"),
        (3, "babab ab zz"),
        (4, None),
    ]
    weights = VOCABULARY.probabilities * len(VOCABULARY.pieces)
    weights[END] += 2
    for word in split_words(f"{rows[0][1]} {rows[1][1]}"):
        path_probabilities = get_segmentation_probabilities(
            word, VOCABULARY.probabilities
        )
        for path, probability in path_probabilities.items():
            np.add.at(
                weights, list(path), probability / sum(path_probabilities.values())
            )
    actual = sorted(
        score_documents(
            documents(spark, rows),
            VOCABULARY,
            col("doc_id") > 2,
            max_broadcast=max_broadcast,
        ).collect()
    )
    for column, model in (
        ("score", weights / weights.sum()),
        ("vocabulary_score", VOCABULARY.probabilities),
    ):
        likelihoods = [
            model[END]
            * math.prod(
                sum(get_segmentation_probabilities(word, model).values())
                for word in split_words(text)
            )
            for _, text in rows
        ]
        assert [row[column] for row in actual] == pytest.approx(np.log10(likelihoods))


def test_scoring_handles_edge_cases_and_empty_training_set(spark):
    actual = score_documents(
        documents(spark, EDGE_CASE_ROWS), VOCABULARY, col("doc_id") > 6
    ).toArrow()
    expected = expected_unigram_scores(
        EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id > 6
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    assert np.isfinite(actual["score"].to_numpy()).all()
    (row,) = score_documents(
        documents(spark, [(1, "ab")]), VOCABULARY, lit(True)
    ).collect()
    assert (row.n_known, row.base_score, row.score) == (
        0,
        0,
        pytest.approx(row.vocabulary_score),
    )


def test_sample_corpus_matches_reference_and_training_improves_held_out_scores(
    spark, data_dir
):
    actual = queries.lattice_scores(spark, data_dir).toArrow()
    expected = expected_unigram_scores(
        read_sample_rows(data_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0,
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    held_out = actual.filter(actual["held_out"]).to_pandas()
    assert (held_out.score > held_out.vocabulary_score).mean() > 0.95
