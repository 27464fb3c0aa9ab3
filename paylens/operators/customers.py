"""Card and merchant lifecycle analytics: onboarding, churn, cross-selling and card replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from paylens.functions.json_text import to_json_text
from paylens.functions.numbers import safe_divide, format_signed_percent, total
from paylens.functions.payments import has_event_time, max_event_time
from paylens.functions.times import (
    SECONDS_PER_DAY,
    elapsed_days,
    add_seconds,
    utc_month,
)

IDLE_DAYS = 30
CHURN_BENCHMARK = 0.05
BUSY_CARD_PAYMENTS = 10
ANY_MONTH = 0

_CHURN_TEMPLATES = {
    "increase": {
        "prompt": "More cardholders are going idle than the benchmark allows",
        "title": "Increase in Customer Churn Rate",
        "description": "The share of cards without a recent payment is above the benchmark.",
        "recommendation": "Contact the idle cardholders and give them a reason to come back.",
    },
    "decrease": {
        "prompt": "Fewer cardholders are going idle than expected",
        "title": "Decrease in Customer Churn Rate",
        "description": "The share of cards without a recent payment is below the benchmark.",
        "recommendation": "Find out which retention measures worked, and keep them.",
    },
}


def _has_churned(
    last_time: Column | str, as_of: Column | str, idle_days: int
) -> Column:
    return (elapsed_days(last_time, as_of) > idle_days).eqNullSafe(True)


def _churn_direction(benchmark: float) -> Column:
    rate = col("churn_rate")
    return when(rate > benchmark, "increase").when(rate < benchmark, "decrease")


def _is_cross_sell_lead(min_payments: int) -> Column:
    """Return the aggregate predicate for a lead. Comparing min and max scheme avoids a distinct count's shuffle."""
    return (count("*") > min_payments) & (
        F.min("scheme") == F.max("scheme")
    ).eqNullSafe(True)


def compute_churn_labels(txns: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Return each card's last payment time, whole days idle and churn flag as of the table's latest payment."""
    as_of = max_event_time(txns)
    cards = (
        txns.dropna(subset=["pan"])
        .groupBy("pan")
        .agg(F.max("transaction_time").alias("last_time"))
    )
    return cards.withColumns(
        {
            "days_since_last": elapsed_days("last_time", as_of),
            "is_churned": _has_churned("last_time", as_of, idle_days),
        }
    )


def churn_rate(labels: DataFrame) -> DataFrame:
    """Return a single row with the card count, churned count and churn rate."""
    counts = labels.agg(
        count("*").alias("cards"), count_if("is_churned").alias("churned")
    )
    return counts.withColumn("churn_rate", safe_divide("churned", "cards"))


def with_churn_alert(rates: DataFrame, benchmark: float = CHURN_BENCHMARK) -> DataFrame:
    """Compare ``churn_rate`` with the benchmark; ``title`` and the JSON ``alert`` are null if they are equal."""
    change = (col("churn_rate") - benchmark) / benchmark if benchmark > 0 else lit(0.0)
    direction = col("direction")

    def get_text(field: str) -> Column:
        return coalesce(
            *[
                when(direction == key, template[field])
                for key, template in _CHURN_TEMPLATES.items()
            ]
        ).alias(field)

    snapshot = struct(
        format_signed_percent(col("change")).alias("change"), "churned", "cards"
    ).alias("data_snapshot")
    alert = to_json_text(
        get_text("prompt"),
        get_text("title"),
        get_text("description"),
        snapshot,
        get_text("recommendation"),
    )
    return rates.withColumns(
        {"change": change, "direction": _churn_direction(benchmark)}
    ).select("*", get_text("title"), when(direction.isNotNull(), alert).alias("alert"))


def compute_monthly_churn(
    txns: DataFrame, idle_days: int = IDLE_DAYS, benchmark: float = CHURN_BENCHMARK
) -> DataFrame:
    """Compute the churn rate as of the last payment of each month.

    To avoid a cross join of cards and months, each card emits activation, churn and reactivation deltas.
    Running sums over the small set of calendar months turn those deltas into totals.
    """
    timestamped_txns = txns.filter(has_event_time()).select(
        "pan", "transaction_time", utc_month("transaction_time").alias("month")
    )
    months = timestamped_txns.groupBy("month").agg(
        F.max("transaction_time").alias("as_of")
    )

    card_window = Window.partitionBy("pan").orderBy("month")
    card_months = (
        timestamped_txns.dropna(subset=["pan"])
        .groupBy("pan", "month")
        .agg(
            add_seconds(
                F.max("transaction_time"), (idle_days + 1) * SECONDS_PER_DAY
            ).alias("lapses_at")
        )
        .select(
            when(lag("month").over(card_window).isNull(), col("month")).alias("joins"),
            lead("month").over(card_window).alias("returns"),
            utc_month("lapses_at").alias("month"),
            "lapses_at",
        )
    )
    churn_month = when(col("as_of") >= col("lapses_at"), col("month")).otherwise(
        add_months("month", 1)
    )
    is_churned = col("returns").isNull() | (churn_month < col("returns"))

    def build_delta(month: Column, cards: int, churned: int) -> Column:
        return struct(
            month.alias("month"),
            lit(cards).alias("cards"),
            lit(churned).alias("churned"),
        )

    events = array(
        build_delta(col("joins"), cards=1, churned=0),
        build_delta(when(is_churned, churn_month), cards=0, churned=1),
        build_delta(when(is_churned, col("returns")), cards=0, churned=-1),
    )
    # Safe to broadcast at any scale: there is only one row per calendar month.
    deltas = (
        card_months.join(broadcast(months), "month", "left")
        .select(inline(events))
        .dropna(subset=["month"])
    )
    cumulative_window = Window.orderBy("month")
    return (
        deltas.unionByName(months, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.max("as_of").alias("as_of"),
            F.sum("cards").alias("cards"),
            F.sum("churned").alias("churned"),
        )
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(cumulative_window))
                for name in ("cards", "churned")
            }
        )
        .dropna(subset=["as_of"])
        .withColumn("churn_rate", safe_divide("churned", "cards"))
        .withColumn("direction", _churn_direction(benchmark))
    )


def find_cross_sell_leads(
    txns: DataFrame, min_payments: int = BUSY_CARD_PAYMENTS
) -> DataFrame:
    """Return cards with more than ``min_payments`` payments and exactly one distinct non-null scheme."""
    return (
        txns.dropna(subset=["pan"])
        .groupBy("pan")
        .agg(
            count("*").alias("volume"),
            F.min("scheme").alias("only_scheme"),
            _is_cross_sell_lead(min_payments).alias("is_lead"),
        )
        .filter("is_lead")
        .select("pan", "volume", col("only_scheme").alias("scheme"))
    )


def find_card_replacements(
    txns: DataFrame, target_month: int | None = None
) -> DataFrame:
    """Return each card's latest due date, optionally considering only dates in ``target_month`` of any year."""
    due_df = txns.dropna(subset=["pan", "due_date"])
    if target_month:
        due_df = due_df.filter(F.month(utc_month("due_date")) == target_month)
    return due_df.groupBy("pan").agg(F.max("due_date").alias("due_date"))


def build_replacement_calendar(txns: DataFrame) -> DataFrame:
    """Compute :func:`find_card_replacements` results for ``ANY_MONTH`` and all twelve months in a single scan."""
    target_months = explode(array(lit(ANY_MONTH), F.month(utc_month("due_date"))))
    due_df = txns.dropna(subset=["pan", "due_date"]).withColumn(
        "target_month", target_months
    )
    return due_df.groupBy("target_month", "pan").agg(
        F.max("due_date").alias("due_date")
    )


def build_outreach_list(
    txns: DataFrame, idle_days: int = IDLE_DAYS, min_payments: int = BUSY_CARD_PAYMENTS
) -> DataFrame:
    """Return cards that have churned, are cross-sell leads, or are due for replacement next month."""
    as_of = max_event_time(txns)
    return (
        txns.dropna(subset=["pan"])
        .groupBy("pan")
        .agg(
            count("*").alias("frequency"),
            total("transaction_amount").alias("monetary"),
            F.max("due_date").alias("due_date"),
            F.max("transaction_time").alias("last_time"),
            _is_cross_sell_lead(min_payments).alias("cross_sell"),
        )
        .select(
            "pan",
            "frequency",
            "monetary",
            "due_date",
            _has_churned("last_time", as_of, idle_days).alias("is_churned"),
            "cross_sell",
            (utc_month("due_date") == add_months(utc_month(as_of), 1))
            .eqNullSafe(True)
            .alias("replacement_due"),
        )
        .filter(col("is_churned") | col("cross_sell") | col("replacement_due"))
    )


def compute_onboarding_cohorts(
    txns: DataFrame, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Compute merchant count, churn and revenue per cohort, defined by the month of first payment."""
    merchants = (
        txns.dropna(subset=["merchant_id", "transaction_time"])
        .groupBy("merchant_id")
        .agg(
            utc_month(F.min("transaction_time")).alias("month"),
            F.max("transaction_time").alias("last_time"),
            total("transaction_amount").alias("takings"),
        )
        .withColumn(
            "is_churned", _has_churned("last_time", max_event_time(txns), idle_days)
        )
    )
    return merchants.groupBy("month").agg(
        count("*").alias("merchant_count"),
        count_if("is_churned").alias("churned"),
        (count_if("is_churned") / count("*")).alias("churn_rate"),
        total("takings").alias("revenue"),
        total(when(col("is_churned"), col("takings"))).alias("churned_revenue"),
    )


def count_new_merchants_by_month(txns: DataFrame) -> DataFrame:
    """Count new merchants per month."""
    return compute_onboarding_cohorts(txns).select("month", "merchant_count")
