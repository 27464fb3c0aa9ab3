"""Test line-level quality rules and document metrics. The low-quality lines are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from paylens.llm import queries, queries_sql
from paylens.llm.quality import assess_quality
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
    read_sample_rows,
)

LOW_QUALITY_LINES = {
    "Home | News | Contact us | Shop": "navigation",
    "Back to top.": "navigation",
    "a heading without an end": "punctuation",
    "win$$$ big### now!! really.": "punctuation",
    "THIS IS VERY LOUD INDEED.": "punctuation",
    "This site uses cookies to serve you.": "boilerplate",
}


def test_removes_low_quality_lines_then_rejects_documents_over_removal_threshold(spark):
    body = f"{generate_text(1, 60)}\n\n{generate_text(2, 60)} unfinished"
    footer = generate_text(3, 5)
    rows = [
        (doc_id, f"{line}\n{body}") for doc_id, line in enumerate(LOW_QUALITY_LINES)
    ]
    text_at_threshold = (
        " ".join(f"{letter}x." for letter in "abcdefghijklmnopqrst")
        + " ends.\n"
        + "y" * 35
    )
    rows += [
        (10, f"{footer}\n{body}\n{footer}"),
        (11, text_at_threshold),
        (12, text_at_threshold + "y"),
    ]
    actual = {
        row.doc_id: row for row in assess_quality(documents(spark, rows)).collect()
    }
    for doc_id, rule in enumerate(LOW_QUALITY_LINES.values()):
        assert (
            actual[doc_id].text,
            actual[doc_id].kept,
            actual[doc_id][f"n_{rule}_lines"],
        ) == (body, True, 1)
    assert (actual[10].text, actual[10].n_dup_lines) == (f"{footer}\n{body}", 1)
    assert (
        actual[11].lost_share,
        actual[11].kept,
        actual[12].base_failed,
        actual[12].kept,
    ) == (0.35, True, False, False)


def test_edge_case_metrics_match_sql(spark, tmp_path):
    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\nX",
        f"{generate_text(1, 9)} <y> {generate_text(1, 9)}",
    ]
    for name in queries.TABLE_SCHEMAS:
        pq.write_table(
            pa.table({"doc_id": range(len(texts)), "text": texts}),
            tmp_path / f"{name}.parquet",
        )
    expected = run_sql(queries_sql.QUALITY_METRICS_SQL, tmp_path)
    assert_same_rows(
        assess_quality(documents(spark, list(enumerate(texts)))).select(
            expected.column_names
        ),
        expected,
    )
    assert assess_quality(documents(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )


def test_sample_corpus_matches_sql_and_agrees_with_labels(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).toArrow()
    expected = run_sql(queries_sql.QUALITY_METRICS_SQL, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    labels = dict(read_sample_rows(data_dir, "labels", ("doc_id", "quality")))
    rows = [row for row in actual.to_pylist() if row["n_words"] >= 20]
    assert (
        np.mean(
            [
                row["kept"]
                for row in rows
                if labels.get(row["doc_id"]) == 1 and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row["kept"] for row in rows if labels.get(row["doc_id"]) == 0]) < 0.3
    )
