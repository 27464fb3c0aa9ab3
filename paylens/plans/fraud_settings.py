"""Backtest the batch fraud job over a grid of settings to compare alert volume and disputes detected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from paylens.functions.payments import is_disputed, has_event_time, pan_prefix
from paylens.operators.anomaly import RISK_CUTOFF, IsolationForest
from paylens.operators.chronology import sample_events, is_among_first, warmup_size
from paylens.operators.fraud import VELOCITY, FraudRules, fraud_features
from paylens.operators.velocity import with_trailing_count
from paylens.plans.fraud import FRAUD_FOREST
from paylens.session import run_concurrently, scratch_table
from paylens.sources.transactions import load_transactions


@dataclass(frozen=True)
class SettingsGrid:
    """The values to try for each setting; every combination is evaluated."""

    window_seconds: Sequence[int] = (30, 60, 300)
    velocity_limit: Sequence[int] = (3, 5)
    percentile_pct: Sequence[float] = (95, 99)
    contamination_pct: Sequence[float] = (1, 5)


def backtest_settings(
    spark: SparkSession,
    input_path: str,
    grid: SettingsGrid = SettingsGrid(),
    seed: int = FRAUD_FOREST.seed,
) -> DataFrame:
    """Count payments scored after the warm-up, flags by cause and flagged disputes, with one row per combination.

    The percentile is computed once, and a forest is trained and applied once per window. Limits and contamination
    rates only add aggregates to that pass. ``warmup_outliers`` counts the training rows that the model would flag.
    """
    txns = load_transactions(spark, input_path).filter(has_event_time())
    enriched = txns.withColumns({"prefix": pan_prefix(), "is_disputed": is_disputed()})
    features = scratch_table(
        fraud_features(enriched, keep=["status", "prefix", "is_disputed"]).drop(
            VELOCITY
        )
    )
    is_warmup = is_among_first(features, warmup_size)
    sample = sample_events(features, "prefix")

    def evaluate_window(seconds: int) -> DataFrame:
        window_features = scratch_table(
            with_trailing_count(features, "prefix", VELOCITY, seconds, sample)
        )
        counts = _count_flags(
            window_features, is_warmup, grid, replace(FRAUD_FOREST, seed=seed)
        )
        return counts.select(lit(seconds).alias("window_seconds"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(evaluate_window, seconds) for seconds in grid.window_seconds),
        ),
    )


def _count_flags(
    features: DataFrame, is_warmup: Column, grid: SettingsGrid, forest: IsolationForest
) -> DataFrame:
    score = lit(0.0)
    thresholds = [0.0] * len(grid.contamination_pct)
    if not features.isEmpty():
        models = forest.fit_each(
            features.filter(is_warmup),
            [percent / 100 for percent in grid.contamination_pct],
        )
        score = models[0].anomaly_score()
        thresholds = [model.threshold for model in models]

    def build_flag_counts(
        limit: int, percentile: float, contamination: float, threshold: float
    ) -> Column:
        conditions = FraudRules(
            velocity=limit, percentile=percentile / 100
        ).conditions()
        is_rule_flagged = conditions["velocity"] | conditions["failed_foreign"]
        is_model_flagged = col("score") - threshold + RISK_CUTOFF > RISK_CUTOFF
        settings = {
            "velocity_limit": limit,
            "percentile_pct": percentile,
            "contamination_pct": contamination,
        }
        flags = {
            "evaluated": lit(True),
            "velocity_hits": conditions["velocity"],
            "failed_foreign_hits": conditions["failed_foreign"],
            "rule_flagged": is_rule_flagged,
            "model_flagged": is_model_flagged,
            "flagged": is_rule_flagged | is_model_flagged,
            "flagged_disputed": (is_rule_flagged | is_model_flagged)
            & col("is_disputed"),
        }
        return struct(
            *(lit(value).alias(name) for name, value in settings.items()),
            *(
                count_if(~col("is_warmup") & flag).alias(name)
                for name, flag in flags.items()
            ),
            count_if(col("is_warmup") & is_model_flagged).alias("warmup_outliers"),
        )

    combinations = product(
        grid.velocity_limit,
        grid.percentile_pct,
        zip(grid.contamination_pct, thresholds),
    )
    flag_counts = array(
        *(
            build_flag_counts(limit, percentile, *model_params)
            for limit, percentile, model_params in combinations
        )
    )
    scored = features.withColumns({"score": score, "is_warmup": is_warmup})
    return scored.agg(flag_counts.alias("tallies")).select(inline("tallies"))
