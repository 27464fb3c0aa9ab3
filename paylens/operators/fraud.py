"""Fraud features, rule-based scoring and summaries of flagged payments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from paylens.functions.numbers import (
    format_plain_decimal,
    safe_divide,
    format_signed_percent,
    total,
)
from paylens.functions.payments import (
    PAN_PREFIX_LENGTH,
    amount_or_zero,
    is_disputed,
    is_success,
    has_event_time,
    fill_unknown,
    pan_prefix,
    payment_day,
    scheme_mismatch,
)
from paylens.operators.anomaly import RISK_CUTOFF
from paylens.operators.chronology import sample_events
from paylens.operators.percentile import with_expanding_percentile
from paylens.operators.quantiles import nearest_rank, rank_values, value_at
from paylens.operators.velocity import WINDOW_SECONDS, with_trailing_count

VELOCITY = "derived_velocity_60s"
PERCENTILE = "derived_amount_percentile"
MISMATCH = "derived_scheme_mismatch"
FEATURES = (VELOCITY, PERCENTILE, MISMATCH, "amount")

VOLUME_DEVIATION = "derived_vol_deviation"
VALUE_DEVIATION = "derived_val_deviation"

RULES = ("velocity", "volume", "value", "failed_foreign")


def append_untimed_payments(features_df: DataFrame, txns: DataFrame) -> DataFrame:
    """Append payments with no event time. They have no history, so their history-based features are null."""
    untimed_df = txns.filter(~has_event_time()).select(
        *[name for name in txns.columns if name in features_df.columns]
    )
    return features_df.unionByName(untimed_df, allowMissingColumns=True)


def with_prefix_velocity(
    txns: DataFrame, prefix_length: int = PAN_PREFIX_LENGTH
) -> DataFrame:
    """Add ``pan_prefix`` and its payment count over the trailing minute."""
    keyed_df = txns.withColumn("pan_prefix", pan_prefix(prefix_length))
    return append_untimed_payments(
        with_trailing_count(keyed_df.filter(has_event_time()), "pan_prefix", VELOCITY),
        keyed_df,
    )


def with_amount_percentile(txns: DataFrame) -> DataFrame:
    """Add ``merchant``, its running payment count (``seen``) and the amount's expanding percentile rank."""
    keyed_df = txns.withColumns(
        {"merchant": fill_unknown("merchant_id"), "amount": amount_or_zero()}
    )
    return append_untimed_payments(
        with_expanding_percentile(
            keyed_df.filter(has_event_time()), "merchant", "amount", PERCENTILE
        ),
        keyed_df,
    )


def fraud_features(
    txns: DataFrame,
    keep: Sequence[str] | None = None,
    include_untimed: bool = False,
    prefix_length: int = PAN_PREFIX_LENGTH,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return each payment's ``id``, event time and four ``FEATURES``, with no leakage from later payments.

    ``keep`` lists the passthrough columns (default: all). They are shuffled twice, so request only those you need.
    Payments with no event time never affect other rows and are dropped unless ``include_untimed`` is set.
    """
    passthrough_cols = list(
        dict.fromkeys(
            ["id", "transaction_time", *(txns.columns if keep is None else keep)]
        )
    )
    keyed_df = txns.select(
        *passthrough_cols,
        pan_prefix(prefix_length).alias("_prefix"),
        fill_unknown("merchant_id").alias("_merchant"),
        scheme_mismatch().alias(MISMATCH),
        amount_or_zero().alias("amount"),
    )
    timed_df = keyed_df.filter(has_event_time())
    sample = sample_events(timed_df, "_prefix", "_merchant", "amount")
    ranked_df = with_expanding_percentile(
        timed_df, "_merchant", "amount", PERCENTILE, sample
    )
    features_df = with_trailing_count(
        ranked_df, "_prefix", VELOCITY, window_seconds, sample
    )
    return (
        append_untimed_payments(features_df, keyed_df)
        if include_untimed
        else features_df
    ).select(*passthrough_cols, *FEATURES)


@dataclass(frozen=True)
class FraudRules:
    """Fraud rule thresholds and the velocity lookback window shared by the rules and the model."""

    velocity: int = 3
    deviation: float = 0.2
    percentile: float = 0.95
    window_seconds: int = WINDOW_SECONDS

    def conditions(self) -> dict[str, Column]:
        """Return each rule's trigger condition, in the order reasons are reported."""
        is_high_value = col(PERCENTILE) > self.percentile
        return {
            "velocity": col(VELOCITY) > self.velocity,
            "volume": F.abs(VOLUME_DEVIATION) > self.deviation,
            "value": F.abs(VALUE_DEVIATION) > self.deviation,
            "failed_foreign": ~is_success() & is_high_value & (col(MISMATCH) == 1),
        }


def fired(rule: str) -> Column:
    """Return whether ``rule`` fired for a scored payment."""
    return col("fired")[rule]


def format_deviation_reason(metric_name: str, deviation: Column) -> Column:
    """Format a trigger reason such as ``Volume Anomaly (+25.0%)``."""
    return concat(
        lit(f"{metric_name} Anomaly ("), format_signed_percent(deviation), lit(")")
    )


def concat_reasons(*reasons: Column) -> Column:
    """Concatenate the non-null reasons, returning an empty string if there are none."""
    return concat_ws(" | ", *reasons)


def score_payments(
    features_df: DataFrame, risk: Column | None = None, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Score payments with the rules and an optional model. Requires ``status`` and the ``FEATURES`` columns.

    Adds ``fired`` (a flag per rule), ``rule_flagged``, ``risk_score`` (the model's ``risk``, or 0 without
    one; unaffected by rules), ``is_flagged`` and ``trigger_reason`` (model reason first, then rule reasons).
    The deviation rules read optional upstream columns and do not fire if those are missing.
    """
    missing_cols = [
        name
        for name in (VOLUME_DEVIATION, VALUE_DEVIATION)
        if name not in features_df.columns
    ]
    flags = [
        condition.eqNullSafe(True).alias(rule)
        for rule, condition in rules.conditions().items()
    ]
    rule_reasons = {
        "velocity": format_string(
            f"Velocity Breach (%d txns/{rules.window_seconds}s)", VELOCITY
        ),
        "volume": format_deviation_reason("Volume", col(VOLUME_DEVIATION)),
        "value": format_deviation_reason("Value", col(VALUE_DEVIATION)),
        "failed_foreign": format_string(
            "Failed high-value foreign mismatch (amount=%s)",
            format_plain_decimal(col("amount")),
        ),
    }
    rule_flagged = greatest(*map(fired, RULES))
    model_flagged = col("risk_score") > RISK_CUTOFF
    reason = concat_reasons(
        when(model_flagged, format_string("ML Anomaly (Score: %.2f)", "risk_score")),
        *[when(fired(rule), rule_reasons[rule]) for rule in RULES],
    )
    return (
        features_df.withColumns({name: lit(0.0) for name in missing_cols})
        .withColumns(
            {"fired": struct(*flags), "risk_score": lit(0.0) if risk is None else risk}
        )
        .withColumns(
            {
                "rule_flagged": rule_flagged,
                "is_flagged": rule_flagged | model_flagged,
                "trigger_reason": reason,
            }
        )
        .drop(*missing_cols)
    )


def summarise_daily_flags(scored_df: DataFrame) -> DataFrame:
    """Aggregate evaluated and flagged counts, rule hits, flagged value and flag rate per day."""
    return scored_df.groupBy(payment_day()).agg(
        count("*").alias("evaluated"),
        count_if(fired("velocity")).alias("velocity_hits"),
        count_if(fired("failed_foreign")).alias("failed_foreign_hits"),
        count_if("is_flagged").alias("flagged"),
        total(when(col("is_flagged"), col("amount"))).alias("flagged_value"),
        (count_if("is_flagged") / count("*")).alias("flag_rate"),
    )


def compute_chargeback_overlap(
    scored_df: DataFrame, rules: Sequence[str] = ("velocity", "failed_foreign")
) -> DataFrame:
    """Compute precision (``hit_rate``) and recall (``coverage``) against disputes, per rule and for any rule."""
    flags = {rule: fired(rule) for rule in rules} | {"any": col("rule_flagged")}
    rule_counts = [
        struct(
            lit(rule).alias("rule"),
            count_if(flag).alias("flagged"),
            count_if(flag & is_disputed()).alias("disputed"),
        )
        for rule, flag in flags.items()
    ]
    return (
        scored_df.agg(
            array(*rule_counts).alias("tallies"), count("dispute_id").alias("disputes")
        )
        .select(inline("tallies"), "disputes")
        .withColumns(
            {
                "hit_rate": safe_divide("disputed", "flagged"),
                "coverage": safe_divide("disputed", "disputes"),
            }
        )
        .drop("disputes")
    )


def find_card_velocity_breaches(
    txns: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Find cards (by full PAN, not prefix) over the velocity limit, with breach count, peak velocity and times."""
    payments_df = txns.select("id", "transaction_time", "pan").dropna()
    breached_at = when(rules.conditions()["velocity"], col("transaction_time"))
    return (
        with_trailing_count(payments_df, "pan", VELOCITY, rules.window_seconds)
        .groupBy("pan")
        .agg(
            count("*").alias("txn_count"),
            count(breached_at).alias("breach_count"),
            F.max(VELOCITY).alias("peak_velocity"),
            F.min(breached_at).alias("first_breach"),
            F.max(breached_at).alias("last_breach"),
        )
        .filter(col("breach_count") > 0)
    )


def compute_amount_thresholds(
    txns: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Compute each merchant's median amount, high-value threshold and count of payments above that threshold.

    Both quantiles are observed amounts. Prices have low cardinality, so exact ranks cost no more than a sketch.
    """
    amounts_df = txns.select(
        fill_unknown("merchant_id").alias("merchant"), amount_or_zero().alias("value")
    )
    threshold_index = nearest_rank(rules.percentile)
    return (
        rank_values(amounts_df, ["merchant"])
        .groupBy("merchant")
        .agg(
            F.sum("copies").alias("txn_count"),
            value_at(nearest_rank(0.5)).alias("p50"),
            value_at(threshold_index).alias("p95"),
            F.sum(
                when(col("below") > threshold_index, col("copies")).otherwise(0)
            ).alias("above_p95"),
        )
    )
