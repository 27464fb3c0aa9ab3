"""Streaming queries that replay all stored messages in batches, restarting the job after each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.streaming import DataStreamWriter

from paylens.functions.payments import fill_unknown, pan_prefix
from paylens.operators.alerts import alert_category
from paylens.operators.fraud import PERCENTILE, RULES, VELOCITY, fired
from paylens.plans.feature_store import FeatureStore
from paylens.plans.fraud import build_daily_fraud_features, train_fraud_model
from paylens.plans.routing import Router
from paylens.queries.fraud import SHORT_FEATURE_NAMES, read_templates
from paylens.session import scratch_folder
from paylens.sources.catalog import read_input, read_payments
from paylens.streaming import benchmarks, scoring, tables
from paylens.streaming.features import StreamingFeatures
from paylens.streaming.feed import is_late, replay
from paylens.streaming.sinks import read_batches

_SCORE_COLUMNS = (
    *SHORT_FEATURE_NAMES.values(),
    "amount",
    "rule_flagged",
    "risk_score",
    "is_flagged",
)


def _replay_messages(
    spark: SparkSession,
    data_dir: str,
    output: str,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    replay(read_input(spark, data_dir, "txn_messages"), f"{output}/inbox", job)


def _compute_stream_features(
    spark: SparkSession, data_dir: str, features: StreamingFeatures
) -> DataFrame:
    output = scratch_folder(spark, "live-features")
    _replay_messages(
        spark,
        data_dir,
        output,
        lambda stream: scoring.emit_features(stream, output, features),
    )
    return read_batches(spark, output, "features").withColumn(
        "merchant", fill_unknown("merchant_id")
    )


def _score_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    output = scratch_folder(spark, "live-scoring")
    _replay_messages(
        spark,
        data_dir,
        output,
        lambda stream: scoring.score_feed(stream, output, **options),
    )
    return read_batches(spark, output, "scored").withColumnsRenamed(SHORT_FEATURE_NAMES)


def stream_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's velocity by PAN prefix. Payments over an hour late are counted in isolation."""
    features = _compute_stream_features(
        spark, data_dir, StreamingFeatures(percentile=False)
    )
    return features.select(
        "message_id",
        pan_prefix().alias("pan_prefix"),
        is_late().alias("is_late"),
        VELOCITY,
    )


def stream_amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's exact amount percentile among its merchant's payments received so far."""
    return _compute_stream_features(
        spark, data_dir, StreamingFeatures(velocity=False)
    ).select("message_id", "merchant", "seen", PERCENTILE)


def stream_amount_percentile_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the amount percentile to within 0.01, keeping a few hundred amounts per merchant in state."""
    features = _compute_stream_features(
        spark, data_dir, StreamingFeatures(velocity=False, rank_error=0.01)
    )
    return features.select(
        "message_id", "merchant", "seen", col(PERCENTILE).alias("estimated_percentile")
    )


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming fraud job and return each payment's features, triggered rules and alert category."""
    return _score_stream(
        spark, data_dir, templates=read_templates(spark, data_dir)
    ).select(
        "message_id",
        *SHORT_FEATURE_NAMES.values(),
        concat_ws(",", *[when(fired(rule), rule) for rule in RULES]).alias("triggers"),
        when(col("is_flagged"), alert_category()).alias("category"),
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the fraud rules and an anomaly model trained offline on the payment history."""
    model_dir = scratch_folder(spark, "forest")
    train_fraud_model(read_payments(spark, data_dir), model_dir)
    return _score_stream(
        spark, data_dir, model=scoring.load_saved_model(spark, model_dir)
    ).select("message_id", *_SCORE_COLUMNS)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with a model retrained nightly and include the model date used for each payment."""
    model = scoring.NightlyModel(
        build_daily_fraud_features(read_payments(spark, data_dir)),
        scratch_folder(spark, "daily-forests"),
    )
    return _score_stream(spark, data_dir, model=model).select(
        "message_id", "model_date", *_SCORE_COLUMNS
    )


def stream_benchmark_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily merchant totals at each payment and flag those more than 20% above the benchmark."""
    output = scratch_folder(spark, "live-benchmarks")
    templates = read_templates(spark, data_dir)
    daily_means = benchmarks.write_benchmarks(read_payments(spark, data_dir), output)
    _replay_messages(
        spark,
        data_dir,
        output,
        lambda stream: benchmarks.monitor_benchmarks(
            stream, daily_means, output, templates
        ),
    )
    metric_columns = (
        "day_volume",
        "day_value",
        "vol_deviation",
        "val_deviation",
        "alert_type",
    )
    return read_batches(spark, output, "running_totals").select(
        "message_id", "merchant_id", "ds", *metric_columns
    )


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into the day-partitioned lake and report daily, quarantined, late and early counts."""
    output = scratch_folder(spark, "lake")
    _replay_messages(
        spark, data_dir, output, lambda stream: tables.land_feed(stream, output)
    )
    return tables.build_landing_report(spark, output)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into the daily revenue table, including late-arriving payments."""
    output = scratch_folder(spark, "live-revenue")
    _replay_messages(
        spark,
        data_dir,
        output,
        lambda stream: tables.track_daily_revenue(stream, output),
    )
    return tables.read_daily_revenue(spark, output)


def stream_velocity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest velocity in the online store and whether it is within TTL at the last arrival."""
    store = FeatureStore(spark, scratch_folder(spark, "features"))
    _replay_messages(
        spark,
        data_dir,
        store.folder,
        lambda stream: tables.track_card_velocity(stream, store),
    )
    last_received_at = (
        read_input(spark, data_dir, "txn_messages").agg(F.max("received_at")).scalar()
    )
    return store.read_online(last_received_at).select(
        col("entity").alias("cardholder"),
        col("id").alias("message_id"),
        col("event_timestamp").alias("transaction_time"),
        VELOCITY,
        "is_live",
    )


def stream_routing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical routing statistics updated with the outcomes of streamed payments."""
    router = Router(spark, scratch_folder(spark, "router"))
    router.train(read_payments(spark, data_dir))
    _replay_messages(
        spark,
        data_dir,
        router.folder,
        lambda stream: tables.track_routes(stream, router),
    )
    return router.stats()
