"""Business and operational KPIs: revenue per user, settlement, chargebacks, terminal activity and peak hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from paylens.functions.numbers import safe_divide, total
from paylens.functions.payments import (
    is_disputed,
    is_success,
    has_event_time,
    payment_day,
)
from paylens.functions.times import (
    PERIODS,
    explode_following_days,
    explode_periods,
    utc_day,
    utc_hour,
    utc_month,
)

HEALTHY_SETTLEMENT_THRESHOLD = 0.95

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def settlement_status(accuracy: Column) -> Column:
    """Map a settlement rate to a health status label."""
    return when(
        accuracy < HEALTHY_SETTLEMENT_THRESHOLD, "Reduced Settlement Accuracy"
    ).otherwise("Healthy")


def _settlement_rate() -> Column:
    return safe_divide(count("settlement_date"), count("*"))


def _dispute_rate() -> Column:
    return safe_divide(count("dispute_id"), count("*"))


def _disputed_value() -> Column:
    return total(when(is_disputed(), col("transaction_amount")))


def _build_revenue_agg_exprs() -> list[Column]:
    revenue = total("transaction_amount")
    card_count = count_distinct("pan")
    return [
        revenue.alias("revenue"),
        card_count.alias("cards"),
        safe_divide(revenue, card_count).alias("arpu"),
    ]


def _build_operations_agg_exprs() -> list[Column]:
    return [
        _settlement_rate().alias("settlement_accuracy"),
        settlement_status(_settlement_rate()).alias("settlement_status"),
        _dispute_rate().alias("chargeback_rate"),
        _disputed_value().alias("chargeback_value"),
    ]


def revenue_per_user(txns: DataFrame) -> DataFrame:
    """Return one row with total revenue (including payments with no card), exact distinct card count and ARPU."""
    return txns.agg(*_build_revenue_agg_exprs())


def settlement(txns: DataFrame) -> DataFrame:
    """Return one row with settled and unsettled counts, the settlement rate and its health status."""
    return txns.agg(
        count("settlement_date").alias("settled_count"),
        count_if(col("settlement_date").isNull()).alias("unsettled_count"),
        _settlement_rate().alias("accuracy"),
        settlement_status(_settlement_rate()).alias("status"),
    )


def summarise_chargebacks(txns: DataFrame) -> DataFrame:
    """Return one row with the count, value and rate of disputed payments."""
    return txns.agg(
        count("dispute_id").alias("volume"),
        _disputed_value().alias("value"),
        _dispute_rate().alias("rate"),
    )


def compute_period_kpis(txns: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Compute ARPU, settlement and chargeback KPIs per day, week and month in a single scan."""
    return (
        txns.filter(has_event_time())
        .select("*", explode_periods(utc_day("transaction_time"), periods))
        .groupBy("period", "period_start")
        .agg(
            count("*").alias("txn_count"),
            *_build_revenue_agg_exprs(),
            *_build_operations_agg_exprs(),
        )
    )


def build_acquirer_scorecard(txns: DataFrame) -> DataFrame:
    """Compute traffic share, success rate, average MSC, settlement and chargeback KPIs per acquirer and month."""
    has_status = col("status").isNotNull()
    metrics_df = (
        txns.dropna(subset=["acquirer_institution_id", "transaction_time"])
        .groupBy(
            "acquirer_institution_id", utc_month("transaction_time").alias("month")
        )
        .agg(
            count("*").alias("txn_count"),
            try_divide(count_if(is_success()), count("status")).alias("success_rate"),
            zeroifnull(avg(when(has_status, col("msc")))).alias("avg_msc"),
            *_build_operations_agg_exprs(),
        )
    )
    share = col("txn_count") / F.sum("txn_count").over(Window.partitionBy("month"))
    return metrics_df.select(
        *metrics_df.columns[:3], share.alias("traffic_share"), *metrics_df.columns[3:]
    )


def terminal_geography(txns: DataFrame) -> DataFrame:
    """Aggregate volume and value per terminal; ``deviation_pct`` is the fractional deviation from mean volume."""
    terminals_df = (
        txns.dropna(subset=["terminal_id"])
        .groupBy("terminal_id")
        .agg(count("*").alias("volume"), total("transaction_amount").alias("value"))
    )
    mean_volume = terminals_df.agg(avg("volume")).scalar()
    return terminals_df.withColumn(
        "deviation_pct", (col("volume") - mean_volume) / mean_volume
    )


def peak_times(txns: DataFrame) -> DataFrame:
    """Count payments per UTC hour of day across all dates."""
    by_hour = txns.filter(has_event_time()).groupBy(
        utc_hour("transaction_time").alias("hour")
    )
    return by_hour.agg(count("*").alias("txn_count"))


def compute_rolling_arpu(
    txns: DataFrame, key: str = "department", days: int = 30
) -> DataFrame:
    """Compute exact revenue, approximate distinct cards and ARPU over the trailing ``days``, per key and active day.

    Daily HLL sketches are built once and merged for each window, which avoids rescanning payments.
    """
    # Hash the PAN because the HLL sketch ignores empty strings.
    pan_hash = when(col("pan").isNotNull(), xxhash64("pan"))
    return (
        txns.dropna(subset=[key, "transaction_time"])
        .groupBy(key, payment_day().alias("day"))
        .agg(
            total("transaction_amount").alias("revenue"),
            hll_sketch_agg(pan_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("ds", explode_following_days("day", 0, days - 1))
        .groupBy(key, "ds")
        .agg(
            F.sum("revenue").alias("revenue"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cards"),
            F.max("day").alias("last_active"),
        )
        .filter(col("last_active") == col("ds"))
        .select(
            key, "ds", "revenue", "cards", safe_divide("revenue", "cards").alias("arpu")
        )
    )
