"""Intraday streaming alerts for merchants that exceed their average daily transaction volume or value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from paylens.functions.numbers import MONEY_EPSILON, total
from paylens.functions.payments import amount_or_zero, payment_day
from paylens.operators.alerts import AlertTemplates, build_alerts
from paylens.operators.blocks import BlockBoundaries, with_running_aggregates
from paylens.operators.fraud import FraudRules
from paylens.session import cached, run_concurrently
from paylens.sources.messages import get_rejected_messages, get_valid_messages
from paylens.sources.storage import publish
from paylens.streaming.feed import deduplicate_messages
from paylens.streaming.sinks import for_each_batch, write_batch
from paylens.streaming.tallies import update_aggregate_state

_DAY_KEYS = ["merchant_id", "ds"]
_METRICS = ("volume", "value")
# Prevents floating-point error from triggering an alert when a deviation is exactly at the limit.
_TOLERANCE = 1e-9


def write_benchmarks(transactions: DataFrame, output: str) -> DataFrame:
    """Write ``benchmarks``: each merchant's average daily transaction count and value over its active days."""
    grouped = transactions.dropna(subset=["merchant_id", "transaction_time"]).groupBy(
        "merchant_id", payment_day()
    )
    daily_totals = grouped.agg(
        count("*").alias("volume"), total("transaction_amount").alias("value")
    )
    averages = daily_totals.groupBy("merchant_id").agg(
        *(avg(metric).alias(f"usual_{metric}") for metric in _METRICS)
    )
    return publish(averages, output, "benchmarks")


def monitor_benchmarks(
    stream: DataFrame,
    benchmarks: DataFrame,
    output: str,
    templates: AlertTemplates = AlertTemplates(),
    limit: float = FraudRules.deviation,
) -> DataStreamWriter:
    """Return a stream writer that maintains ``running_totals``, ``alerts`` and ``quarantine`` in ``output``.

    Each payment with a merchant ID gets the running totals for its transaction date, however late it arrives.
    Because the day is incomplete, only positive deviations trigger alerts, with volume taking precedence over value.
    Metrics without a positive benchmark never trigger an alert.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            payments = get_valid_messages(batch).dropna(subset=["merchant_id"])
            totals = _with_deviations(payments, benchmarks, output, batch_id)
            high_volume, high_value = (
                col(name) - limit > _TOLERANCE
                for name in ("vol_deviation", "val_deviation")
            )
            classified = totals.withColumn(
                "alert_type", when(high_volume, "VOLUME").when(high_value, "VALUE")
            )
            alert_type = col("alert_type")
            flagged = write_batch(
                classified, output, "running_totals", batch_id
            ).withColumn("is_flagged", alert_type.isNotNull())
            alerts = build_alerts(
                flagged, templates, "message_id", alert_type, "GENERAL"
            )
            run_concurrently(
                batch.sparkSession,
                lambda: write_batch(
                    get_rejected_messages(batch), output, "quarantine", batch_id
                ),
                lambda: write_batch(alerts, output, "alerts", batch_id),
            )

    return for_each_batch(deduplicate_messages(stream), output, process_batch)


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAY_KEYS).agg(
        *(F.sum(metric).alias(metric) for metric in _METRICS)
    )


def _with_deviations(
    payments: DataFrame, benchmarks: DataFrame, output: str, batch_id: int
) -> DataFrame:
    """Add daily running totals and their relative deviations from the benchmarks to each payment.

    Prior totals and benchmarks are unioned in as one seed row per merchant and day to avoid join skew from hot keys.
    """
    metric_cols = {"volume": lit(1).cast("long"), "value": amount_or_zero()}
    rows = payments.withColumns(
        {"ds": payment_day(), "arrival": unix_micros("received_at"), **metric_cols}
    )
    increments = rows.select(*_DAY_KEYS, *_METRICS)
    state = update_aggregate_state(
        increments,
        lambda df, _: _aggregate_daily_totals(df),
        output,
        "day_totals",
        batch_id,
    )
    prior_totals = _aggregate_daily_totals(
        rows.select(*_DAY_KEYS).distinct().join(state, _DAY_KEYS, "left")
    )
    seed_rows = prior_totals.join(benchmarks, "merchant_id", "left")

    running_aggregates = with_running_aggregates(
        rows.unionByName(seed_rows, allowMissingColumns=True),
        BlockBoundaries.plan(rows, _DAY_KEYS, ["arrival", "message_id"]),
        sums={f"earlier_{metric}": col(metric) for metric in _METRICS},
        maxima={f"benchmark_{metric}": col(f"usual_{metric}") for metric in _METRICS},
    )

    def compute_deviation(metric: str) -> Column:
        benchmark = col(f"benchmark_{metric}")
        return when(
            benchmark > MONEY_EPSILON, (col(f"day_{metric}") - benchmark) / benchmark
        ).otherwise(0.0)

    running_total_cols = {
        f"day_{metric}": col(f"earlier_{metric}") + col(metric) for metric in _METRICS
    }
    deviations = (
        compute_deviation("volume").alias("vol_deviation"),
        compute_deviation("value").alias("val_deviation"),
    )
    running_totals = running_aggregates.dropna(subset=["message_id"]).withColumns(
        running_total_cols
    )
    return running_totals.select(
        *payments.columns, "ds", *running_total_cols, *deviations
    )
