"""Tests for splitting hot keys into blocks and for the chronological splits built on them."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, zeroifnull

from paylens.operators import percentile
from paylens.operators.blocks import (
    BLOCK_COLUMN,
    BlockBoundaries,
    with_running_aggregates,
)
from paylens.operators.chronology import rank_earliest, take_earliest, warmup_size
from paylens.operators.fraud import with_amount_percentile
from paylens.session import BLOCK_ROWS
from tests.builders import at, collect_column, payments
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share one hot key, a third have a null key, and the rest have unique keys."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, concat(lit("é"), "id")
    )
    return spark.range(6_000).select(
        "id", key.alias("key"), (F.hash("id") % 100).alias("value")
    )


def test_hot_keys_are_split_into_blocks_near_target_size(skewed, tune):
    tune(BLOCK_ROWS, 200)
    blocks = BlockBoundaries.plan(skewed, ["key"], ["id"])
    sizes = (
        blocks.assign(skewed)
        .groupBy("key", BLOCK_COLUMN, blocks.is_split().alias("is_split"))
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 300
    assert {row.key for row in sizes if row.is_split} == {"hot", None}


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, tune, keys):
    tune(BLOCK_ROWS, 150)
    value = col("value")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("sum"),
        F.max(value).over(preceding_window).alias("max"),
        F.sum(value).over(Window.partitionBy(*keys)).alias("total"),
    )
    blocks = BlockBoundaries.plan(skewed, keys, ["id"])
    assert_same_rows(
        with_running_aggregates(
            skewed, blocks, {"sum": value}, {"max": value}, {"total": value}
        ),
        expected,
    )


@pytest.mark.parametrize(
    "limit, expected",
    [(1, [40]), (3, [2, 3, 40]), (39, range(2, 41)), (0, range(1, 41))],
)
def test_row_limit_breaks_timestamp_ties_and_sorts_nulls_last(
    spark, tune, limit, expected
):
    tune(BLOCK_ROWS, 7)
    txns = payments(
        spark, [{}, *[{"transaction_time": at(5)}] * 38, {"transaction_time": at(0)}]
    )
    assert collect_column(take_earliest(txns, limit), "id") == list(expected)


def test_ranks_all_payments_without_limit(spark):
    txns = payments(
        spark, [{}, {"transaction_time": at(5)}, {"transaction_time": at(0)}]
    )
    assert collect_column(rank_earliest(txns, None), "position") == [3, 2, 1]


def test_warmup_size_is_one_fifth_with_minimum_of_fifty():
    assert [warmup_size(row_count) for row_count in (100, 254, 255, 5_000)] == [
        50,
        50,
        51,
        1_000,
    ]


def test_percentile_groups_respect_row_limit_when_max_blocks_is_reached(
    spark, tune, monkeypatch
):
    rows = [
        {
            "transaction_time": at(n // 3),
            "transaction_amount": n * 37 % 50,
            "merchant_id": "ab"[n % 5 == 0],
        }
        for n in range(900)
    ]
    txns = payments(spark, rows)
    original_whole_groups = percentile._whole_groups
    expected = with_amount_percentile(txns).toArrow()

    def iter_size_checked_groups(batches, group_cols):
        for table in original_whole_groups(batches, group_cols):
            if (
                table.filter(table["id"].is_valid())
                .select(group_cols)
                .to_pandas()
                .value_counts()
                .max()
                > 25
            ):
                raise MemoryError("more payments than allowed")
            yield table

    tune(BLOCK_ROWS, 25)
    monkeypatch.setattr("paylens.operators.blocks.MAX_BLOCKS", 8)
    monkeypatch.setattr(percentile, "_whole_groups", iter_size_checked_groups)
    assert_same_rows(with_amount_percentile(txns), expected)
