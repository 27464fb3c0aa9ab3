"""Test the pipeline stages on synthetic and edge-case rows, and every query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from paylens.llm import queries
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import expected_token_chunks

BENCHMARK_ITEM = " ".join(generate_text(3, 70).split()[10:40])
QUERIES = [
    queries.suffix_dedup,
    queries.shuffled_shards,
    queries.paragraph_dedup,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.license_scan,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.lattice_scores,
    queries.near_duplicates,
    corpus_pipeline.run,
]


def write_tables(spark, table_dir, **rows):
    for name, schema in queries.TABLE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(2).write.parquet(
            f"{table_dir}/{name}.parquet"
        )
    return str(table_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with a test case for each stage, and return its directory and the expected output documents."""
    clean_text = generate_text(20, 200)
    passage = generate_text(21, 60)
    cases = {
        1: (clean_text, clean_text),
        2: ("buy!! now!! " + generate_text(22, 40).upper(), None),
        3: (f"Home | Shop | Help\n{generate_text(23, 50)}", generate_text(23, 50)),
        4: (apply_random_edits(clean_text, 0, 2), None),
        5: (f"{generate_text(24, 80)} {passage}", f"{generate_text(24, 80)} {passage}"),
        6: (
            f"{generate_text(25, 40)} {passage} {generate_text(26, 40)}",
            f"{generate_text(25, 40)} {generate_text(26, 40)}",
        ),
        7: (f"{generate_text(27, 300)} {BENCHMARK_ITEM}", None),
    }
    rows = [
        (doc_id, text, "en", None, len(text)) for doc_id, (text, _) in cases.items()
    ]
    table_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        benchmark=[(0, BENCHMARK_ITEM)],
    )
    return table_dir, [
        (doc_id, expected_text)
        for doc_id, (_, expected_text) in cases.items()
        if expected_text
    ]


def test_packed_sequences_reflect_every_stage(spark, planted):
    table_dir, expected_rows = planted
    actual = collect_row_counts(
        corpus_pipeline.run(spark, table_dir),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    )
    assert actual == Counter(expected_token_chunks(expected_rows, 4_096))


@pytest.mark.parametrize(
    ("name", "dropped", "rewritten"),
    [
        ("quality_rules", [2, 3, 4, 9, 10, 14], {}),
        ("near_dedup", [1, 5], {}),
        ("substring_dedup", [5], {12: "\n" + generate_text(6, 60)}),
        ("decontamination", [7, 13], {}),
    ],
)
def test_stage_handles_edge_cases_and_preserves_all_columns(
    spark, planted, name, dropped, rewritten
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected_rows = [
        (doc_id, rewritten.get(index, text))
        for index, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
        if index not in dropped
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted[0])
    assert result_df.dtypes == docs_df.dtypes and set(CONFLICTING_COLUMNS) < set(
        result_df.columns
    )
    assert collect_row_counts(result_df, "*") == collect_row_counts(
        documents(spark, expected_rows), "*"
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(result_of, empty_dir, query):
    result = result_of(empty_dir)
    assert result.num_rows == 0 and result.column_names[0] in ("doc_id", "page_id")
