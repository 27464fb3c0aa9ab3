"""Test the external shuffle for round-trip integrity, shard balance, determinism and uniformity."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from paylens.llm import queries
from paylens.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    read_sample_rows,
)


def expected_shard_positions(n_rows, n_shards):
    return Counter(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


def test_write_shards_round_trips_edge_case_rows_and_rejects_existing_path(
    spark, output
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    written_df = write_shards(docs_df, output, 4)
    assert collect_row_counts(written_df, "record.*") == collect_row_counts(
        docs_df, "*"
    )
    assert collect_row_counts(written_df, "shard", "slot") == expected_shard_positions(
        len(EDGE_CASE_ROWS), 4
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(docs_df, output, 4)


def test_shuffle_depends_only_on_seed_and_spreads_duplicates_across_shards(spark):
    docs_df = spark.range(3_000).select(
        col("id").alias("doc_id"), when(col("id") < 1_000, "copy").alias("text")
    )

    def get_shuffled_ids(df, seed):
        rows = sorted(
            collect_row_counts(
                shuffle_into_shards(df, 3, seed, bucket_bytes=30),
                "shard",
                "slot",
                "record.doc_id",
            )
        )
        assert Counter(row[:2] for row in rows) == expected_shard_positions(3_000, 3)
        return np.array([row[2] for row in rows])

    baseline_ids = get_shuffled_ids(docs_df, 1)
    assert (baseline_ids == get_shuffled_ids(docs_df.repartition(5), 1)).all()
    assert (
        abs(
            np.corrcoef([baseline_ids, get_shuffled_ids(docs_df, 2), np.arange(3_000)])[
                0, 1:
            ]
        ).max()
        < 0.07
    )
    assert all(
        280 < n_duplicates < 390
        for n_duplicates in (baseline_ids < 1_000).reshape(3, -1).sum(axis=1)
    )


def test_all_permutations_are_equally_likely():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6_000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1_100 for count in permutation_counts.values()
    )


def test_sample_corpus_shards_are_complete_and_balanced(spark, data_dir):
    rows = read_sample_rows(data_dir)
    shards_df = queries.shuffled_shards(spark, data_dir)
    expected = Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_row_counts(shards_df, "shard", "slot") == expected_shard_positions(
        len(rows), 8
    )
