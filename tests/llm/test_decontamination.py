"""Test benchmark leak detection against exact containment for every item-document pair."""

import re
from collections import Counter

import pytest

from paylens.llm import decontamination, queries
from paylens.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)


def brute_force_contamination(rows, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    return Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in set(rows)
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    )


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_finds_leaks_near_threshold_across_item_sizes_without_python_udfs(
    spark, monkeypatch, max_broadcast
):
    items = [
        (size, generate_text(size, size))
        for size in (5, 9, 14, 20, 21, 36, 37, 54, 130, 300)
    ]
    rows = [
        (
            1_000 * size + start,
            f"{generate_text(start, 200)} {' '.join(text.upper().split()[start:])}, {generate_text(-1, 9)}",
        )
        for size, text in items
        for start in {0, (size - 4) // 5, (size - 4) // 5 + 1}
    ]
    rows += [
        (500 + seed, apply_random_edits(items[-2][1], seed, 4 + seed % 4))
        for seed in range(30)
    ] + EDGE_CASE_ROWS
    items += [
        items[0],
        (400, "One"),
        (401, None),
        (402, ""),
        (None, " ".join(generate_text(2, 30_000).split()[-12:])),
    ]
    staged_dfs = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    leaks_df = find_leaks(
        documents(spark, rows),
        make_benchmark(spark, items),
        max_broadcast=max_broadcast,
    )
    actual = collect_row_counts(leaks_df, "doc_id", "item_id", "containment")
    assert actual == brute_force_contamination(rows, items)
    assert {(14_002, 14, 0.8), (6, None, 1.0)} <= set(actual)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*staged_dfs, leaks_df)
    )
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plans)


def test_flag_contaminated_returns_every_row_and_breaks_ties_by_lowest_item_id(spark):
    items = [
        (item_id, " ".join(generate_text(3, 70).split()[item_id:30]))
        for item_id in (2, 1)
    ]
    actual = collect_row_counts(
        flag_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_benchmark(spark, items)
        ),
        "*",
    )
    verdicts = {True: (True, 2, 1.0, 1), False: (False, 0, 0.0, None)}
    assert actual == Counter(
        (doc_id, *verdicts[text == generate_text(3, 70)])
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = read_sample_rows(data_dir)
    leak_counts = Counter(
        doc_id
        for doc_id, *_ in brute_force_contamination(
            rows, read_sample_rows(data_dir, "benchmark", ("item_id", "text"))
        )
    )
    expected = Counter(
        (doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in rows
    )
    assert (
        leak_counts
        and collect_row_counts(
            queries.benchmark_leaks(spark, data_dir),
            "doc_id",
            "contaminated",
            "n_items",
        )
        == expected
    )
