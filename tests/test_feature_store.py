"""Tests for the feature store tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, lit, timestamp_seconds

from paylens.operators.feature_views import PAN_VELOCITY, VIEWS
from paylens.plans.feature_store import FeatureStore
from paylens.queries import features_sql
from paylens.session import BLOCK_ROWS
from paylens.sources.catalog import read_payments
from paylens.sources.schemas import TRANSACTIONS
from tests.builders import at, collect_column, payments
from tests.compare import assert_same_rows, run_sql


def test_recomputing_a_day_overwrites_only_its_partition(spark, output):
    store = FeatureStore(spark, output)
    rows = [{"transaction_time": at(days=day)} for day in (0, 1)]
    store.write_merchant_days(payments(spark, rows, merchant_id="M"))
    other_partition_files = set(
        Path(output, "merchant_daily_stats", f"ds={at(days=1).date()}").iterdir()
    )
    stored_df = store.write_merchant_days(
        payments(spark, rows * 3, merchant_id="M"), days=[at().date()]
    )
    assert collect_column(stored_df, "txn_count", "ds") == [3, 1]
    assert all(path.exists() for path in other_partition_files)


def test_incremental_materialization_is_order_independent(spark, awkward_dir, output):
    store = FeatureStore(spark, output)
    txns = read_payments(spark, awkward_dir)
    early_cutoff = at(days=3).date()
    late_cutoff = at(days=121).date()
    for start, end in [
        (late_cutoff, None),
        (None, early_cutoff),
        (early_cutoff, late_cutoff),
        (None, early_cutoff),
    ]:
        store.materialize(txns, start, end)
    online_df = store.read_online(lit(at(300, days=122))).drop("received_at", "id")
    assert_same_rows(online_df, run_sql(features_sql.ONLINE_FEATURES, awkward_dir))


def test_push_with_rewrite_drops_superseded_rows(spark, output):
    store = FeatureStore(spark, output)
    for second, rewrite in [(20, False), (30, False), (10, False), (30, True)]:
        features_df = PAN_VELOCITY.compute(
            payments(spark, [{"transaction_time": at(second), "pan": "a"}])
        )
        store.push({PAN_VELOCITY: features_df}, rewrite)
        assert store.read_online(lit(at())).count() == 1
    stored_df = spark.read.parquet(f"{output}/online")
    assert stored_df.select(col("event_timestamp") == at(30)).collect() == [(True,)]


def test_snapshot_excludes_expired_and_future_rows(spark):
    events = [("a", 0), ("b", 1), ("b", 3_602), ("c", 3_602)]
    rows = [{"pan": pan, "transaction_time": at(second)} for pan, second in events]
    snapshot = PAN_VELOCITY.snapshot(payments(spark, rows), lit(at(3_601)))
    assert collect_column(snapshot, "id") == [2]


def test_incremental_materialization_preserves_existing_files_until_compaction(
    spark, output
):
    store = FeatureStore(spark, output)
    txns = payments(
        spark,
        [{"transaction_time": at(days=day)} for day in (0, 1)],
        merchant_id="M",
        pan="a",
    )
    store.materialize(txns, end=at(days=1).date())
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")}
    store.materialize(txns, start=at(days=1).date())
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    before_compaction = store.read_online(lit(at(days=1))).toArrow()
    store.compact()
    assert_same_rows(store.read_online(lit(at(days=1))), before_compaction)
    assert spark.read.parquet(f"{output}/online").count() == len(before_compaction) == 2


@pytest.mark.parametrize("view", VIEWS, ids=lambda view: view.name)
def test_partition_size_stays_bounded_for_large_history(spark, tune, view):
    tune(BLOCK_ROWS, 20_000)
    num_blocks = 4 * spark.sparkContext.defaultParallelism
    entity_key = format_string("%06d", col("id"))
    columns = {
        "transaction_time": timestamp_seconds("id"),
        "merchant_id": entity_key,
        "pan": entity_key,
    }
    features_df = view.compute(
        spark.range(5_000 * num_blocks).withColumns(columns).to(TRANSACTIONS)
    )
    partition_sizes = features_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 5_000 * num_blocks and max(partition_sizes) < 7_500
