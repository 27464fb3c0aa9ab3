"""Fraud features, rules, models and alerts over the payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paylens.errors import NotFittedError
from paylens.operators import benchmarks, fraud
from paylens.operators.alerts import AlertTemplates
from paylens.operators.anomaly import NODE_SCHEMA
from paylens.operators.fraud import FEATURES, MISMATCH, PERCENTILE, VELOCITY
from paylens.operators.profiling import compute_risk_histogram
from paylens.plans.fraud import (
    publish_rule_alerts,
    retrain_daily,
    run_fraud_detection,
    score_after_warmup,
    train_fraud_model,
)
from paylens.plans.fraud_settings import backtest_settings
from paylens.session import checkpoint, scratch_folder
from paylens.sources.catalog import input_path, read_input, read_payments
from paylens.sources.storage import create_empty_df

SHORT_FEATURE_NAMES = {
    VELOCITY: "velocity",
    PERCENTILE: "amount_percentile",
    MISMATCH: "scheme_mismatch",
}


def read_templates(spark: SparkSession, data_dir: str) -> AlertTemplates:
    """Read the alert message templates from ``data_dir``."""
    return AlertTemplates.from_table(read_input(spark, data_dir, "alert_templates"))


def _score_with_rules(
    spark: SparkSession, data_dir: str, *keep: str, include_untimed: bool = False
) -> DataFrame:
    features_df = fraud.fraud_features(
        read_payments(spark, data_dir), ["status", *keep], include_untimed
    )
    return fraud.score_payments(features_df)


def card_prefix_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count the payments with the same card prefix in the trailing 60 seconds."""
    return fraud.with_prefix_velocity(read_payments(spark, data_dir)).select(
        "id", "pan_prefix", VELOCITY
    )


def merchant_amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, return the fraction of its merchant's payments so far with a smaller amount."""
    txns = read_payments(spark, data_dir).select(
        "id", "transaction_time", "merchant_id", "transaction_amount"
    )
    return fraud.with_amount_percentile(txns).select(
        "id", "merchant", "seen", PERCENTILE
    )


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four per-payment features used by the rules and the model."""
    features_df = fraud.fraud_features(
        read_payments(spark, data_dir), keep=(), include_untimed=True
    )
    return features_df.select("id", *FEATURES)


def fraud_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's risk score, flag and trigger reasons, using only the rules."""
    scored = _score_with_rules(spark, data_dir, include_untimed=True)
    return scored.select("id", "risk_score", "is_flagged", "trigger_reason")


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alert table, with a rendered message and a snapshot for each rule-flagged payment."""
    output_dir = scratch_folder(spark, "alerts")
    return publish_rule_alerts(
        read_payments(spark, data_dir), output_dir, read_templates(spark, data_dir)
    )


def fraud_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of payments evaluated, hits per rule and flagged amount."""
    return fraud.summarise_daily_flags(_score_with_rules(spark, data_dir))


def rule_chargeback_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each rule predicts chargebacks."""
    return fraud.compute_chargeback_overlap(
        _score_with_rules(spark, data_dir, "dispute_id")
    )


def card_velocity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards with more than three payments within 60 seconds."""
    return fraud.find_card_velocity_breaches(read_payments(spark, data_dir))


def merchant_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's median amount and the 95th percentile above which a payment is high-value."""
    return fraud.compute_amount_thresholds(read_payments(spark, data_dir))


def benchmark_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's daily, weekly and monthly activity with its history, flagging deviations above 20%."""
    return benchmarks.compute_benchmark_deviations(read_payments(spark, data_dir))


def deviation_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for payments whose merchant's last complete week deviated by more than 20% in volume or value."""
    alerts = benchmarks.build_deviation_alerts(
        read_payments(spark, data_dir), read_templates(spark, data_dir)
    )
    return alerts.withColumnRenamed("benchmark_start", "benchmark_week")


def fraud_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch fraud job: train on the earliest 20% of payments, then score the rest with the model and rules."""
    output_dir = scratch_folder(spark, "fraud")
    run = run_fraud_detection(
        spark,
        input_path(data_dir, "card_txns"),
        output_dir,
        read_templates(spark, data_dir),
    )
    feature_columns = [
        col(name).alias(short_name) for name, short_name in SHORT_FEATURE_NAMES.items()
    ]
    return run.scored.select(
        "id", "amount", *feature_columns, "rule_flagged", "risk_score", "is_flagged"
    )


def fraud_settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch job alerts and detected chargebacks for 24 combinations of window, thresholds and contamination."""
    return backtest_settings(spark, input_path(data_dir, "card_txns"))


def fraud_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the batch job's risk scores for flagged and unflagged payments."""
    _, scored = score_after_warmup(read_payments(spark, data_dir))
    return compute_risk_histogram(
        checkpoint(scored.select("risk_score", "is_flagged", "rule_flagged"))
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the isolation forest on the full history and return one row per stored node, or no rows without payments."""
    try:
        return train_fraud_model(
            read_payments(spark, data_dir), scratch_folder(spark, "forest")
        )
    except NotFittedError:
        return create_empty_df(spark, NODE_SCHEMA)


def fraud_daily_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's payments with a model trained on the preceding 90 days."""
    return retrain_daily(
        read_payments(spark, data_dir), scratch_folder(spark, "daily-forests")
    )
