"""Analyst reports and logging of fraud and churn insights."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from paylens.errors import InputError
from paylens.functions.json_text import to_json_text
from paylens.operators import kpis
from paylens.operators.customers import (
    compute_churn_labels,
    churn_rate,
    with_churn_alert,
)
from paylens.operators.drift import MONITORED_COLUMNS, compare_datasets, compare_halves
from paylens.operators.profiling import (
    amount_histogram,
    profile_columns,
    get_top_values,
)
from paylens.session import cached, run_concurrently
from paylens.sources.insight_log import (
    CHURN_ALERT,
    FRAUD_ANOMALY,
    InsightLog,
    parse_archive_entries,
    build_log_entries,
    get_invalid_archives,
)
from paylens.sources.messages import parse_messages, get_valid_messages
from paylens.sources.schemas import MESSAGES
from paylens.sources.storage import append_missing, publish, publish_json
from paylens.sources.transactions import (
    conform_to_schema,
    load_transactions,
    read_payment_files,
)


def churn_insight(txns: DataFrame) -> DataFrame:
    """Return a single row with the card churn rate and its alert."""
    return with_churn_alert(churn_rate(compute_churn_labels(txns)))


def build_churn_log_entries(
    insight: DataFrame, run_id: int, run_time: datetime | None = None
) -> DataFrame:
    """Build the log entry for a :func:`churn_insight` that has an alert. Each ``run_id`` is logged once."""
    alerts = insight.dropna(subset=["alert"])
    return build_log_entries(
        alerts, "churn", lit(run_id), CHURN_ALERT, col("alert"), run_time
    )


def build_fraud_log_entries(
    scored: DataFrame,
    source: str = "fraud",
    key_column: str = "id",
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a log entry for each flagged payment, containing its fields, features and scoring result."""
    payload = to_json_text(
        *[name for name in scored.columns if name not in ("fired", "rule_flagged")]
    )
    return build_log_entries(
        scored.filter("is_flagged"),
        source,
        col(key_column),
        FRAUD_ANOMALY,
        payload,
        run_time,
    )


def import_archives(archives: DataFrame, log: InsightLog, quarantine_path: str) -> None:
    """Idempotently import archived log files into ``log``. Invalid files are written to ``quarantine_path``."""
    append_missing(get_invalid_archives(archives), quarantine_path, ["archive_id"])
    log.append(parse_archive_entries(archives))


def publish_insights(
    txns: DataFrame, output_dir: str, log: InsightLog, run_id: int
) -> DataFrame:
    """Write churn, geography, peak times, revenue per user and settlement as JSON, each in its own directory.

    Any churn alert is also appended to ``log``, once per ``run_id``. Returns the metrics read back from the output,
    one row per insight, item and metric.
    """

    def make_report_task(
        name: str, analysis: Callable[[DataFrame], DataFrame]
    ) -> Callable[[], DataFrame]:
        return lambda: publish_json(analysis(txns), output_dir, name).withColumn(
            "insight", lit(name)
        )

    churn, geography, peak_times, arpu, settlement = run_concurrently(
        txns.sparkSession,
        make_report_task("churn", churn_insight),
        make_report_task("geography", kpis.terminal_geography),
        make_report_task("peak_times", kpis.peak_times),
        make_report_task("arpu", kpis.revenue_per_user),
        make_report_task("settlement", kpis.settlement),
    )
    log.append(build_churn_log_entries(churn, run_id))
    metric_dfs = [
        _unpivot_metrics(churn, {"churn_rate": "direction"}),
        _unpivot_metrics(
            geography,
            {"volume": None, "value": None, "deviation_pct": None},
            item="terminal_id",
        ),
        _unpivot_metrics(peak_times, {"txn_count": None}, item="hour"),
        _unpivot_metrics(arpu, {"arpu": None}),
        _unpivot_metrics(
            settlement,
            {"settled_count": None, "unsettled_count": None, "accuracy": "status"},
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def _unpivot_metrics(
    df: DataFrame, labels: dict[str, str | None], item: str | None = None
) -> DataFrame:
    """Unpivot to one row per input row and metric; ``labels`` maps each metric to its label column, if any."""

    def to_struct(metric: str, label_column: str | None) -> Column:
        label = col(label_column) if label_column else lit(None).cast("string")
        return struct(
            lit(metric).alias("metric"),
            col(metric).cast("double").alias("metric_value"),
            label.alias("label"),
        )

    item_expr = col(item).cast("string") if item else lit("all")
    return df.select(
        "insight",
        item_expr.alias("item"),
        inline(array(*map(to_struct, labels, labels.values()))),
    )


def publish_profile(txns: DataFrame, output_dir: str) -> DataFrame:
    """Write a snapshot's ``profile``, ``amount_histogram`` and ``top_owners`` tables, and return the profile."""
    return run_concurrently(
        txns.sparkSession,
        lambda: publish(profile_columns(txns), output_dir, "profile"),
        lambda: publish(amount_histogram(txns), output_dir, "amount_histogram"),
        lambda: publish(get_top_values(txns), output_dir, "top_owners"),
    )[0]


def publish_drift(report: DataFrame, output_dir: str) -> DataFrame:
    """Write a drift report's ``columns`` and ``summary`` as JSON, and return the per-column results."""
    column_drift = publish_json(report, output_dir, "columns")
    summary = column_drift.groupBy("drifted_columns", "drift_share").agg(
        count("*").alias("checked_columns")
    )
    publish_json(summary, output_dir, "summary")
    return column_drift


def load_monitored_columns(spark: SparkSession, path: str) -> DataFrame:
    """Load the monitored columns from a payment file, or from the valid messages in a live feed table.

    Raises ``InputError`` if a column is missing, because it would otherwise appear to have no drift.
    """
    df = read_payment_files(spark, path)
    if set(MESSAGES.names) <= set(df.columns):
        df = get_valid_messages(parse_messages(df.select(*MESSAGES.names)))
        df = df.select("message_id", *MONITORED_COLUMNS).distinct()
    if missing := [name for name in MONITORED_COLUMNS if name not in df.columns]:
        raise InputError(f"{path} lacks the monitored columns {missing}")
    return conform_to_schema(df.select(*MONITORED_COLUMNS), required=()).select(
        *MONITORED_COLUMNS
    )


def run_drift_check(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Compare the later half of a payment file with the earlier half, and write the report to ``output_dir``."""
    return publish_drift(
        compare_halves(load_transactions(spark, input_path)), output_dir
    )


def run_drift_comparison(
    spark: SparkSession, baseline_path: str, current_path: str, output_dir: str
) -> DataFrame:
    """Compare two inputs, each a payment file or a message table, and write the report to ``output_dir``."""
    baseline = load_monitored_columns(spark, baseline_path)
    current = load_monitored_columns(spark, current_path)
    with cached(current):
        return publish_drift(compare_datasets(baseline, current), output_dir)
