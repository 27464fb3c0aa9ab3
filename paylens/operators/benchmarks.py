"""Benchmark each merchant's volume and value per period against its own history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lead, when

from paylens.functions.numbers import relative_change, total
from paylens.functions.times import PERIODS, explode_periods, period_start, utc_day
from paylens.operators.alerts import AlertTemplates, alert_category
from paylens.operators.fraud import (
    VALUE_DEVIATION,
    VOLUME_DEVIATION,
    FraudRules,
    format_deviation_reason,
    concat_reasons,
)
from paylens.session import scratch_table

# Prevents floating-point error from flagging a deviation exactly equal to the limit.
_TOLERANCE = 1e-9


def compute_benchmark_deviations(
    txns: DataFrame,
    periods: Sequence[str] = PERIODS,
    limit: float = FraudRules.deviation,
) -> DataFrame:
    """Compute volume and value per merchant and active period, and their deviation from the mean of prior periods."""
    period_totals = (
        txns.dropna(subset=["merchant_id", "transaction_time"])
        .select(
            "merchant_id",
            "transaction_amount",
            explode_periods(utc_day("transaction_time"), periods),
        )
        .groupBy("merchant_id", "period", "period_start")
        .agg(count("*").alias("volume"), total("transaction_amount").alias("value"))
    )
    history_window = Window.partitionBy("merchant_id", "period").orderBy("period_start")
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    return period_totals.withColumns(
        {
            "earlier_periods": count("*").over(preceding_window),
            "vol_deviation": relative_change(
                col("volume"), avg("volume").over(preceding_window)
            ),
            "val_deviation": relative_change(
                col("value"), avg("value").over(preceding_window)
            ),
        }
    ).withColumns(
        {
            "volume_anomaly": F.abs("vol_deviation") > limit + _TOLERANCE,
            "value_anomaly": F.abs("val_deviation") > limit + _TOLERANCE,
        }
    )


def with_deviations(
    txns: DataFrame, period: str = "weekly", limit: float = FraudRules.deviation
) -> DataFrame:
    """Add the deviations of the merchant's last closed period to each payment, named as the fraud rules expect.

    The current period is excluded because it would leak data from later payments into earlier ones.
    """
    history_window = Window.partitionBy("merchant_id", "period").orderBy("period_start")
    closed_periods = compute_benchmark_deviations(txns, [period], limit).select(
        "merchant_id",
        lead("period_start").over(history_window).alias("_period"),
        col("period_start").alias("benchmark_start"),
        col("vol_deviation").alias(VOLUME_DEVIATION),
        col("val_deviation").alias(VALUE_DEVIATION),
        "volume_anomaly",
        "value_anomaly",
        concat_reasons(
            when(
                col("volume_anomaly"),
                format_deviation_reason("Volume", col("vol_deviation")),
            ),
            when(
                col("value_anomaly"),
                format_deviation_reason("Value", col("val_deviation")),
            ),
        ).alias("deviation_reason"),
    )
    payments = txns.withColumn(
        "_period", period_start(utc_day("transaction_time"), period)
    )
    # Materializing this side gives it a known size and its own shuffle, so Spark can split skewed merchant partitions.
    return payments.join(
        scratch_table(closed_periods), ["merchant_id", "_period"], "left"
    ).drop("_period")


def build_deviation_alerts(
    txns: DataFrame, templates: AlertTemplates = AlertTemplates(), **options
) -> DataFrame:
    """Build an alert with a reason, alert type and prompt for each payment that :func:`with_deviations` flags."""
    alert_type = when(col("volume_anomaly"), "VOLUME").otherwise("VALUE")
    return (
        with_deviations(txns, **options)
        .filter(col("volume_anomaly") | col("value_anomaly"))
        .select(
            "id",
            "benchmark_start",
            col(VOLUME_DEVIATION).alias("vol_deviation"),
            col(VALUE_DEVIATION).alias("val_deviation"),
            col("deviation_reason").alias("trigger_reason"),
            alert_type.alias("alert_type"),
            alert_category().alias("category"),
            templates.lookup(alert_type, alert_category())["prompt"].alias("prompt"),
        )
    )
