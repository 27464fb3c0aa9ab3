"""Queries for data profiling, drift detection, chronological splits and the nightly refresh."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from paylens.functions.payments import payment_day
from paylens.operators import chronology, drift, profiling
from paylens.plans.insights import (
    publish_profile,
    run_drift_check,
    run_drift_comparison,
)
from paylens.plans.nightly import NightlyRefresh
from paylens.session import scratch_folder
from paylens.sources.catalog import input_path, read_payments


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a profile of the payment history: size, time span and null counts per column."""
    return publish_profile(
        read_payments(spark, data_dir), scratch_folder(spark, "profile")
    )


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts with 50 logarithmic bins and a kernel density estimate."""
    return profiling.amount_histogram(read_payments(spark, data_dir))


def top_terminal_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminal owners by payment count, with their market share."""
    return profiling.get_top_values(read_payments(spark, data_dir))


def earliest_transactions(
    spark: SparkSession, data_dir: str, limit: int | None = 5_000
) -> DataFrame:
    """Return the earliest payments by event time, matching the rows selected by a job's row limit."""
    return chronology.rank_earliest(read_payments(spark, data_dir), limit)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's chronological position and its fraud warm-up and drift split assignments."""
    split = chronology.with_splits(read_payments(spark, data_dir))
    return split.select("id", "position", "fraud_split", "drift_split")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four monitored columns for drift between the earlier and later halves of the payment history."""
    return run_drift_check(
        spark, input_path(data_dir, "card_txns"), scratch_folder(spark, "drift")
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check streamed payments for drift against the payment history used to train the models."""
    history_path = input_path(data_dir, "card_txns")
    feed_path = input_path(data_dir, "txn_messages")
    return run_drift_comparison(
        spark, history_path, feed_path, scratch_folder(spark, "drift")
    )


def daily_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in amounts against the preceding seven days."""
    return drift.compute_daily_amount_drift(read_payments(spark, data_dir))


def daily_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in status, terminal owner and department against the preceding seven days."""
    return drift.compute_daily_category_drift(read_payments(spark, data_dir))


def owner_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month amount drift per terminal owner with the Kolmogorov-Smirnov statistic."""
    monthly_drift = drift.compute_monthly_amount_drift(
        read_payments(spark, data_dir), "terminal_owner"
    )
    return monthly_drift.select(
        "terminal_owner", "month", "ref_count", "cur_count", "ks"
    )


def owner_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each terminal owner for amount, status and department drift between the two halves of the history."""
    txns = read_payments(spark, data_dir)
    return drift.run_grouped_drift_tests(
        txns, ~chronology.is_among_first(txns, chronology.half_size), "terminal_owner"
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline for the latest payment date and return each task's output row count."""
    txns = read_payments(spark, data_dir)
    latest_date = txns.agg(F.max(payment_day())).first()[0]
    output = scratch_folder(spark, "nightly")
    # If no payment has a timestamp, there is no latest date. Tasks run on an empty snapshot with a null run_date.
    refresh = NightlyRefresh(
        txns, latest_date or date.today(), output, retry_delay=timedelta(seconds=1)
    )
    return refresh.run().withColumn("run_date", lit(latest_date).cast("date"))
