"""Test MinHash duplicate groups and connected components against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import explode, greatest, lit, spark_partition_id

from paylens.llm import queries, similarity
from paylens.llm.components import connected_components
from paylens.llm.minhash import MinHash
from paylens.llm.near_dedup import find_near_duplicate_groups
from paylens.llm.skew import with_group_minimum
from paylens.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    find_component_ids,
    generate_text,
    read_sample_rows,
    get_shingles,
)


def brute_force_duplicate_groups(rows, width):
    sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    return Counter(
        (doc_id, len(shingles), component_id, component_id == doc_id)
        for (doc_id, shingles), component_id in zip(sets, find_component_ids(sets))
    )


def test_minhash_estimates_are_unbiased_with_binomial_variance():
    texts = [
        text
        for seed in range(400)
        for text in (
            generate_text(seed, 100),
            apply_random_edits(generate_text(seed, 100), seed, 5),
        )
    ]
    sets = [get_shingles(text, 2) for text in texts]
    jaccard = np.array(
        [
            len(left & right) / len(left | right)
            for left, right in zip(sets[::2], sets[1::2])
        ]
    )
    signatures = np.frombuffer(
        b"".join(MinHash(2).sketch(pa.array(texts))["signature"]), "<u2"
    ).reshape(800, 256)
    z_scores = ((signatures[::2] == signatures[1::2]).mean(axis=1) - jaccard) / np.sqrt(
        jaccard * (1 - jaccard) / 256
    )
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_handles_edge_cases_short_texts_and_similarity_at_threshold(spark):
    boundary_rows = [
        (20, "a b c d e"),
        (21, "A B  c d\ne f"),
        (22, "p q r s"),
        (23, "p q r s t"),
        (24, " ONE"),
        (25, "É"),
        (26, "é"),
    ]
    actual = collect_row_counts(
        find_near_duplicate_groups(
            documents(spark, EDGE_CASE_ROWS + boundary_rows), MinHash(2)
        ),
        "*",
    )
    assert actual == brute_force_duplicate_groups(EDGE_CASE_ROWS + boundary_rows, 2)
    assert {(21, 5, 20, False), (23, 4, 23, True), (24, 1, 8, False)} <= set(actual)


def test_large_group_near_threshold_preserves_edges_across_tiles(spark):
    base_text = generate_text(0, 150)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id, 1 + doc_id % 7))
        for doc_id in range(200)
    ]
    rows += [
        (1_000 + doc_id, apply_random_edits(text, -doc_id - 500, 2))
        for doc_id, text in rows[::3]
    ]
    actual = collect_row_counts(
        find_near_duplicate_groups(documents(spark, rows), tile_bytes=30_000), "*"
    )
    assert actual == brute_force_duplicate_groups(rows, 5)
    assert 20 < sum(is_kept for *_, is_kept in actual) < 200


def test_near_duplicate_group_scales_linearly_when_first_member_is_an_outlier(
    spark, monkeypatch
):
    base_text = generate_text(0, 300)
    exploded_row_counts = []
    original_link_tiles = similarity._link_tiles

    def link_tiles_spy(members_df, tiles, scheme):
        exploded_row_counts.append(members_df.select(explode(tiles)).count())
        return original_link_tiles(members_df, tiles, scheme)

    monkeypatch.setattr(similarity, "_link_tiles", link_tiles_spy)
    rows = [
        (0, apply_random_edits(base_text, 0, 8)),
        *(
            (doc_id, apply_random_edits(base_text, doc_id, 1))
            for doc_id in range(1, 1_000)
        ),
    ]
    actual = collect_row_counts(
        find_near_duplicate_groups(documents(spark, rows), tile_bytes=60_000),
        "component_id",
    )
    assert actual == {(0,): 1, (1,): 999} and sum(exploded_row_counts) < 15 * len(rows)


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 400)),
        (7, 7),
        (50, 50),
        (None, 3),
        (100, 900),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 100) for node in (*range(100, 400), 900)),
    ]
    assert collect_row_counts(
        connected_components(spark.createDataFrame(edges, "a long, b long")), "*"
    ) == Counter(expected)


def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9_000).select(greatest("id", lit(6_000)).alias("key"), "id")
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with temporary_settings(spark, shuffle_join_settings):
        partition_sizes = collect_row_counts(
            with_group_minimum(skewed_df, "key", "id", "least").filter("least = 0"),
            spark_partition_id(),
        )
    assert partition_sizes.total() == 6_001 and max(partition_sizes.values()) < 2_000


def test_sample_corpus_matches_brute_force(spark, data_dir):
    assert collect_row_counts(
        queries.near_duplicates(spark, data_dir), "*"
    ) == brute_force_duplicate_groups(read_sample_rows(data_dir), 2)
