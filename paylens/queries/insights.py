"""Queries for published insights and the insight log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from paylens.functions.json_text import extract_text_field
from paylens.plans.fraud import get_flagged_payments
from paylens.plans.insights import (
    build_churn_log_entries,
    churn_insight,
    build_fraud_log_entries,
    import_archives,
    publish_insights,
)
from paylens.session import scratch_folder
from paylens.sources.catalog import input_path, read_input, read_payments
from paylens.sources.insight_log import InsightLog, build_review_view

# A fixed timestamp keeps results deterministic. Scheduled runs pass their own run time.
DEFAULT_RUN_TIME = datetime(2026, 4, 1, 0, 5, tzinfo=timezone.utc)


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish churn, geography, peak time, revenue per user and settlement insights as JSON and return them."""
    output = scratch_folder(spark, "insights")
    log = InsightLog(spark, f"{output}/insight_log")
    return publish_insights(read_payments(spark, data_dir), output, log, run_id=0)


def past_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight log's review page fields in append order, or no rows if the log does not exist."""
    return build_review_view(
        InsightLog(spark, input_path(data_dir, "insight_log")).read()
    )


def insight_log_append(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append a run's rule-flagged payments and churn alert and return the updated insight log."""
    txns = read_payments(spark, data_dir)
    log = InsightLog(spark, scratch_folder(spark, "insight-log"))
    log.adopt(read_input(spark, data_dir, "insight_log"))
    fraud_entries = build_fraud_log_entries(
        get_flagged_payments(txns), run_time=run_time
    )
    log.append(
        fraud_entries.unionByName(
            build_churn_log_entries(churn_insight(txns), run_id=0, run_time=run_time)
        )
    )
    reason = when(
        col("origin") == "fraud", extract_text_field("payload", "trigger_reason")
    )
    return log.read().select(
        "origin",
        "source_id",
        "insight_type",
        "payload",
        "logged_at",
        reason.alias("trigger_reason"),
    )


def import_insight_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all parseable log archives into the log table and return their entries."""
    output = scratch_folder(spark, "archives")
    log = InsightLog(spark, f"{output}/insight_log")
    import_archives(
        read_input(spark, data_dir, "insight_archives"), log, f"{output}/quarantine"
    )
    return log.read().select(
        col("source_id").alias("archive_id"),
        col("source_position").alias("position"),
        "insight_type",
        "logged_at",
        "payload",
        *[
            extract_text_field("payload", name).alias(name)
            for name in ("transaction_id", "title")
        ],
    )
