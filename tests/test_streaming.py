"""Test streaming job state, model scoring and micro-batch replay after a restart."""

from datetime import datetime, timezone
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, spark_partition_id

from paylens.errors import NotFittedError
from paylens.operators import anomaly
from paylens.operators.anomaly import ForestModel
from paylens.operators.fraud import FEATURES, PERCENTILE, VELOCITY
from paylens.plans.fraud import DailyModels, build_daily_fraud_features
from paylens.queries import fraud, live, live_sql
from paylens.queries.fraud import SHORT_FEATURE_NAMES
from paylens.session import BLOCK_ROWS, temporary_settings
from paylens.sources.catalog import read_input, read_payments
from paylens.sources.insight_log import InsightLog
from paylens.sources.schemas import MESSAGES
from paylens.streaming import (
    benchmarks,
    features,
    feed,
    scoring,
    sinks,
    tables,
    tallies,
)
from paylens.streaming.features import StreamingFeatures
from paylens.streaming.feed import replay
from paylens.streaming.sinks import read_batches
from tests.builders import START, collect_column, make_df, make_message
from tests.compare import assert_same_rows, run_sql, to_pandas


@pytest.fixture
def stop_before_each_commit(monkeypatch):
    """Fail each micro-batch once after it writes all its output, forcing a replay on restart."""
    failed_batch_ids = set()
    original_drain = feed.drain

    def for_each_batch(stream_df, output, handler, mode="append"):
        def handle_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise OSError("stopped before the commit")

        return sinks.for_each_batch(stream_df, output, handle_then_fail, mode)

    def drain_with_restart(spark, job):
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            original_drain(spark, job)
        original_drain(spark, job)

    for module in (benchmarks, scoring, tables):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)
    monkeypatch.setattr(feed, "drain", drain_with_restart)


def deliver(spark, output: str, job, *batches: list[dict]) -> None:
    """Append each batch to the inbox unchanged and run the streaming job on it."""
    for batch in batches:
        make_df(spark, batch, MESSAGES).write.parquet(f"{output}/inbox", mode="append")
        feed.drain(spark, job(feed.read_feed(spark, f"{output}/inbox"), output))


def run_feature_batches(
    spark, output: str, streaming_features: StreamingFeatures, *batches: list[dict]
):
    deliver(
        spark,
        output,
        partial(scoring.emit_features, features=streaming_features),
        *batches,
    )
    return read_batches(spark, output, "features")


def count_state_rows(spark, output: str, *batch_ids: int) -> int:
    return spark.read.parquet(
        *(f"{output}/{features.STATE_TABLE}/batch={batch_id}" for batch_id in batch_ids)
    ).count()


@pytest.mark.parametrize(
    "query, sql",
    [
        (live.stream_lake_ingest, live_sql.LANDED_MESSAGES),
        (live.stream_daily_revenue, live_sql.LIVE_DAILY_REVENUE),
        (live.stream_velocity_view, live_sql.LATEST_CARD_VELOCITY),
        (live.stream_routing_stats, live_sql.LIVE_ROUTING_STATS),
        (live.stream_benchmark_alerts, live_sql.RUNNING_BENCHMARK_DEVIATIONS),
    ],
    ids=["lake", "revenue", "velocity view", "routes", "benchmarks"],
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, stop_before_each_commit, query, sql
):
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


def test_scoring_recovers_state_and_alerts_exactly_once(
    spark, awkward_dir, output, stop_before_each_commit
):
    messages_df = read_input(spark, awkward_dir, "txn_messages")
    replay(
        messages_df,
        f"{output}/inbox",
        lambda stream_df: scoring.score_feed(stream_df, output),
        min_batches=2,
    )
    scored_df = read_batches(spark, output, "scored")
    expected = run_sql(live_sql.LIVE_RULE_TRIGGERS, awkward_dir)
    columns = ["message_id", *SHORT_FEATURE_NAMES.values()]
    assert_same_rows(
        scored_df.withColumnsRenamed(SHORT_FEATURE_NAMES).select(*columns),
        expected.select(columns),
    )

    flagged_ids = sorted(to_pandas(expected).dropna()["message_id"])
    assert (
        collect_column(
            read_batches(spark, output, "alerts"), "message_id", "message_id"
        )
        == flagged_ids
    )
    assert (
        collect_column(
            InsightLog(spark, f"{output}/insight_log").read(), "source_id", "source_id"
        )
        == flagged_ids
    )
    assert (
        scored_df.count() + read_batches(spark, output, "quarantine").count()
        == messages_df.distinct().count()
    )


def test_velocity_counts_on_time_messages_by_event_time(spark, output):
    first_batch = [
        make_message(1, 100, paid=100),
        make_message(2, 101, paid=40),
        make_message(3, 102, paid=160),
    ]
    second_batch = [
        make_message(4, 3_700, paid=100),
        make_message(5, 3_701, paid=100),
        make_message(6, 3_702, paid=160),
    ]
    features_df = run_feature_batches(
        spark,
        output,
        StreamingFeatures(percentile=False),
        first_batch,
        first_batch[-1:] + second_batch,
    )
    assert collect_column(features_df, VELOCITY, "message_id") == [1, 1, 2, 3, 1, 4]


def test_extreme_arrival_timestamps_do_not_drop_messages(spark, output):
    offset_1900 = -126 * 31_557_600
    offset_9026 = 7_000 * 31_557_600
    batches = [
        [make_message(1, offset_1900)],
        [make_message(2, offset_1900), make_message(3, offset_9026)],
        [make_message(3, offset_9026)],
    ]
    offset_now = (datetime.now(timezone.utc) - START).total_seconds()
    features_df = run_feature_batches(
        spark, output, StreamingFeatures(), *batches, [make_message(4, offset_now)]
    )
    assert collect_column(features_df, VELOCITY, "message_id") == [1, 2, 1, 1]


def test_ingest_loses_no_messages_with_out_of_order_or_far_future_timestamps(
    spark, output
):
    hours = 3_600
    batches = [
        [make_message(1, 10 * hours), make_message(2, 7_000 * 31_557_600, paid=0)],
        [make_message(3, 7 * hours), make_message(4, 11 * hours)],
        [make_message(5, 12 * hours), make_message(1, 10 * hours)],
        [make_message(6, -500 * hours), make_message(7, 0) | {"payload": None}],
    ]
    deliver(spark, output, tables.land_feed, *batches)
    assert collect_column(
        spark.read.parquet(f"{output}/payments"), "message_id", "message_id"
    ) == [1, 2, 3, 4, 5, 6]
    assert collect_column(
        read_batches(spark, output, "quarantine"), "message_id", "message_id"
    ) == [7]


def test_expired_velocity_state_is_evicted(spark, output, monkeypatch):
    monkeypatch.setattr(tallies, "MERGE_EVERY", 2)
    large_batch = [make_message(n, n, pan=str(n % 50)) for n in range(300)]
    run_feature_batches(
        spark,
        output,
        StreamingFeatures(percentile=False),
        large_batch,
        [make_message(300, 86_400)],
    )
    assert (
        count_state_rows(spark, output, *tallies.get_covering_batches(2))
        < count_state_rows(spark, output, 0) / 100
    )


def test_skewed_merchant_spans_partitions_and_state_writes_are_incremental(
    spark, output, monkeypatch
):
    max_partition_shares = []
    original_rank = features.with_expanding_rank

    def rank_spy(*args):
        ranked_df = original_rank(*args)
        with temporary_settings(
            ranked_df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.enabled": False},
        ):
            partition_sizes = collect_column(
                ranked_df.groupBy(spark_partition_id()).count(), "count", "count"
            )
        max_partition_shares.append(partition_sizes[-1] / sum(partition_sizes))
        return ranked_df

    with monkeypatch.context() as patch:
        patch.setattr(features, "with_expanding_rank", rank_spy)
        run_feature_batches(
            spark,
            output,
            StreamingFeatures(),
            [make_message(n, 0, transaction_amount=n) for n in range(15_000)],
        )
    features_df = run_feature_batches(
        spark,
        output,
        StreamingFeatures(),
        [make_message(15_000, 0, transaction_amount=2_999.5)],
    )
    assert max_partition_shares[0] < 0.4 and count_state_rows(spark, output, 1) == 2
    assert collect_column(features_df, VELOCITY, "message_id") == list(range(1, 15_002))
    assert collect_column(features_df, PERCENTILE, "message_id")[-2:] == [
        14_999 / 15_000,
        3_000 / 15_001,
    ]


def test_batch_ranking_does_not_rescan_state_files(spark, output, monkeypatch):
    files_read = []
    original_rank = features.with_expanding_rank

    def rank_spy(*args):
        ranked_df = original_rank(*args)
        files_read.append(ranked_df.inputFiles())
        return ranked_df

    monkeypatch.setattr(features, "with_expanding_rank", rank_spy)
    features_df = run_feature_batches(
        spark,
        output,
        StreamingFeatures(),
        *([make_message(n, 0, transaction_amount=n)] for n in (1, 2)),
    )
    assert files_read == [[], []]
    assert collect_column(features_df, "seen", "message_id") == [1, 2]


def test_compaction_keeps_covering_batch_count_small():
    assert [tallies.get_covering_batches(batch_id) for batch_id in (0, 2, 16, 18)] == [
        [],
        [1, 0],
        [15],
        [17, 16, 15],
    ]
    assert tallies.get_covering_batches(4_096 + 256 + 1) == [4_352, 4_351, 4_095]


def test_bounded_percentile_is_accurate_with_small_state_for_any_input_order(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tallies, "MERGE_EVERY", 2)
    samples = np.random.default_rng(0).normal(size=1_800)
    orderings = [
        samples,
        np.sort(samples),
        -np.sort(samples),
        samples[np.argsort(-np.abs(samples))],
        samples.round(),
    ]
    amounts = np.column_stack(orderings)
    rows = [
        make_message(n, n, transaction_amount=amount, merchant_id=str(n % 5))
        for n, amount in enumerate(amounts.flat)
    ]
    features_df = run_feature_batches(
        spark,
        output,
        StreamingFeatures(velocity=False, rank_error=0.03),
        rows[:4_000],
        rows[4_000:6_000],
        rows[6_000:],
    )
    exact = [np.full(5, 0.5)] + [
        (amounts[:n] < amounts[n]).sum(axis=0) / (n + 1) for n in range(1, len(amounts))
    ]
    np.testing.assert_allclose(
        collect_column(features_df, PERCENTILE, "message_id"),
        np.ravel(exact),
        atol=0.03 * 2 / 3,
    )
    assert (
        count_state_rows(spark, output, *tallies.get_covering_batches(3))
        < amounts.size / 5
    )


def test_bounded_percentile_is_within_tolerance_on_sample_feed(spark, data_dir):
    estimate = to_pandas(live.stream_amount_percentile_bounded(spark, data_dir))
    joined = estimate.merge(
        to_pandas(run_sql(live_sql.LIVE_PERCENTILE, data_dir)), how="outer"
    )
    assert (joined["estimated_percentile"] - joined[PERCENTILE]).abs().le(0.01).all()


def test_stream_scoring_uses_model_trained_on_history(spark, awkward_dir):
    scored_df = live.stream_model_scoring(spark, awkward_dir)
    expected_sql = f"""SELECT * EXCLUDE (triggers, category), triggers <> '' AS rule_flagged
        FROM ({live_sql.LIVE_RULE_TRIGGERS})"""
    assert_same_rows(
        scored_df.drop("amount", "risk_score", "is_flagged"),
        run_sql(expected_sql, awkward_dir),
    )

    model = ForestModel.from_table(fraud.isolation_forest_fit(spark, awkward_dir))
    long_names = {short: name for name, short in SHORT_FEATURE_NAMES.items()}
    results = to_pandas(
        scored_df.withColumnsRenamed(long_names).withColumn("offline", model.risk())
    )
    assert results["risk_score"].equals(results["offline"])
    assert results["is_flagged"].equals(
        results["rule_flagged"] | (results["offline"] > 0.5)
    )


def test_loading_missing_model_raises_not_fitted_error(spark, output):
    with pytest.raises(NotFittedError):
        scoring.load_saved_model(spark, output)


def test_nightly_model_refresh_does_not_affect_features(spark, awkward_dir, output):
    model = scoring.NightlyModel(
        build_daily_fraud_features(read_payments(spark, awkward_dir)), output
    )
    messages_df = read_input(spark, awkward_dir, "txn_messages")
    replay(
        messages_df,
        f"{output}/inbox",
        lambda stream_df: scoring.score_feed(stream_df, output, model),
        min_batches=1,
    )
    single_batch_df = read_batches(spark, output, "scored")
    multi_batch_df = live.stream_model_refresh(spark, awkward_dir)
    assert_same_rows(
        single_batch_df.withColumnsRenamed(SHORT_FEATURE_NAMES).select(
            *multi_batch_df.columns
        ),
        multi_batch_df,
    )

    models_df = DailyModels(spark, output).table()
    train_sizes = collect_column(
        models_df.select("ds", "train_rows").distinct(), "train_rows", "ds"
    )
    assert len(train_sizes) > 2 and train_sizes[-1] > train_sizes[0]
    latest_date = models_df.agg(F.max("ds")).first()[0]
    latest_model = ForestModel.from_table(models_df.where(col("ds") == latest_date))
    score_matches = (col("risk_score") == latest_model.risk()).alias("agrees")
    results = to_pandas(
        single_batch_df.select("received_at", "model_date", score_matches)
    )
    assert results["model_date"].equals(results["received_at"].dt.date)
    assert results["agrees"].equals(results["model_date"] == latest_date)


def test_nightly_model_limits_group_size_to_about_half_of_block_rows(
    spark, output, tune, monkeypatch
):
    tune(BLOCK_ROWS, 2_000)
    max_group_sizes = []
    original_group_for_compute = anomaly.group_for_compute

    def group_for_compute_spy(df, *keys):
        if "part" in keys and "amount" in df.columns:
            max_group_sizes.append(
                df.groupBy(*keys).count().agg(F.max("count")).first()[0]
            )
        return original_group_for_compute(df, *keys)

    monkeypatch.setattr(anomaly, "group_for_compute", group_for_compute_spy)
    features_df = spark.range(4_000).withColumns(
        {name: F.hash("id", lit(name)) for name in FEATURES}
    )
    model = scoring.NightlyModel(
        features_df.withColumn("ds", date_sub(lit(START.date()), 1)), output
    )
    scored_df = model(
        features_df.withColumnRenamed("id", "message_id").withColumn(
            "received_at", lit(START)
        ),
        0,
    )
    assert scored_df.where(col("risk_score") > 0).count() == 4_000
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 1_200
