"""Batch fraud jobs: warm-up scoring, offline training and daily retraining."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from paylens.functions.payments import payment_day
from paylens.operators.alerts import SNAPSHOT_COLUMNS, AlertTemplates, build_alerts
from paylens.operators.anomaly import (
    DAILY_NODE_SCHEMA,
    ForestModel,
    IsolationForest,
    score_daily,
    find_trainable_days,
)
from paylens.operators.chronology import is_among_first, take_earliest, warmup_size
from paylens.operators.fraud import FEATURES, FraudRules, fraud_features, score_payments
from paylens.operators.velocity import WINDOW_SECONDS
from paylens.session import scratch_table
from paylens.sources.storage import (
    append,
    append_missing,
    publish,
    publish_json,
    read_table,
)
from paylens.sources.transactions import load_transactions

logger = logging.getLogger(__name__)

FRAUD_FOREST = IsolationForest(FEATURES)


class FraudRun(NamedTuple):
    """Output tables and summary counts from :func:`run_fraud_detection`."""

    scored: DataFrame
    alerts: DataFrame
    evaluated: int
    alerts_raised: int


def score_after_warmup(
    txns: DataFrame,
    forest: IsolationForest = FRAUD_FOREST,
    passthrough_cols: Sequence[str] = (),
    warmup_size_fn: Callable[[int], int] = warmup_size,
    rules: FraudRules = FraudRules(),
) -> tuple[ForestModel | None, DataFrame]:
    """Train on the earliest payments and score the rest. The model is None if there are no payments.

    ``warmup_size_fn`` maps the total payment count to the training set size. Features are computed before the
    split, so the features of scored payments include the warm-up history.
    """
    features = scratch_table(
        fraud_features(
            txns,
            keep=["status", *passthrough_cols],
            window_seconds=rules.window_seconds,
        )
    )
    if features.isEmpty():
        return None, score_payments(features)
    is_warmup = is_among_first(features, warmup_size_fn)
    model = forest.fit(features.filter(is_warmup))
    return model, score_payments(features.filter(~is_warmup), model.risk(), rules)


def run_fraud_detection(
    spark: SparkSession,
    input_path: str,
    output: str,
    templates: AlertTemplates = AlertTemplates(),
    seed: int = FRAUD_FOREST.seed,
    limit: int | None = None,
    rules: FraudRules = FraudRules(),
    contamination: float = FRAUD_FOREST.contamination,
) -> FraudRun:
    """Score a payment file, or its earliest ``limit`` rows.

    Writes the ``forest``, the ``scored`` payments, their ``alerts`` and a ``summary`` to ``output``.
    """
    txns = take_earliest(load_transactions(spark, input_path), limit)
    forest = replace(FRAUD_FOREST, seed=seed, contamination=contamination)
    model, scored = score_after_warmup(txns, forest, SNAPSHOT_COLUMNS, rules=rules)
    if model:
        model.save(spark, output)
    scored = publish(scored, output, "scored")
    alerts = publish(
        build_alerts(scored, templates, category="GENERAL"), output, "alerts"
    )
    summary = scored.agg(
        count("*").alias("evaluated"), count_if("is_flagged").alias("alerts_raised")
    )
    run = FraudRun(scored, alerts, *publish_json(summary, output, "summary").first())
    logger.info(
        "Evaluated %d payments and raised %d alerts", run.evaluated, run.alerts_raised
    )
    return run


def get_flagged_payments(txns: DataFrame) -> DataFrame:
    """Return rule-flagged payments with their original columns, features and flag reasons.

    Only a few columns are shuffled to compute features; the rest are joined back for flagged rows only.
    """
    scored = score_payments(fraud_features(txns, keep=["status"]))
    return txns.join(
        scored.filter("is_flagged").drop("transaction_time", "status"), "id"
    )


def publish_rule_alerts(
    txns: DataFrame, output: str, templates: AlertTemplates = AlertTemplates()
) -> DataFrame:
    """Append missing alerts for rule-flagged payments to ``alerts`` in ``output``, and return the full table."""
    alerts = build_alerts(get_flagged_payments(txns), templates)
    append_missing(alerts, f"{output}/alerts", ["id"])
    return read_table(txns.sparkSession, f"{output}/alerts", alerts.schema)


def train_fraud_model(
    txns: DataFrame,
    output: str,
    forest: IsolationForest = FRAUD_FOREST,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Train on the full history, save the model to ``output``, and return its node table."""
    features = fraud_features(txns, keep=(), window_seconds=window_seconds).drop(
        "transaction_time"
    )
    return forest.fit(scratch_table(features)).save(txns.sparkSession, output)


def build_daily_fraud_features(
    txns: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build the training and scoring input for :class:`DailyModels`: ``id``, ``ds`` and the features.

    The result is partitioned by day to allow partition pruning on ``ds``.
    """
    features = fraud_features(txns, keep=(), window_seconds=window_seconds)
    return scratch_table(
        features.select("id", payment_day(), *FEATURES), partition_by=["ds"]
    )


@dataclass(frozen=True)
class DailyModels:
    """One anomaly model per day, trained on the preceding 90 days and stored in a date-partitioned table."""

    spark: SparkSession
    folder: str
    forest: IsolationForest = FRAUD_FOREST

    def table(self) -> DataFrame:
        """Read the tree nodes of all stored models."""
        return read_table(self.spark, f"{self.folder}/daily_forests", DAILY_NODE_SCHEMA)

    def untrained(self, days: DataFrame) -> DataFrame:
        """Return the ``days`` that have no model yet."""
        roots = self.table().filter((col("tree") == 0) & (col("node") == 1))
        return days.join(roots, "ds", "anti")

    def train(self, features: DataFrame, days: DataFrame) -> None:
        """Train and save the missing models for ``days``. Each is a single file, so it is never partially written."""
        models = self.forest.fit_daily(features, scratch_table(self.untrained(days)))
        append(models, f"{self.folder}/daily_forests", ["ds"], is_laid_out=True)

    def score(self, features: DataFrame, days: DataFrame) -> DataFrame:
        """Score each row with its day's model. ``days`` provides the row count (``day_rows``) for each ``ds``."""
        return score_daily(features, self.table(), days, self.forest.features)


def retrain_daily(
    txns: DataFrame, output: str, forest: IsolationForest = FRAUD_FOREST
) -> DataFrame:
    """Train a model per day and score that day's payments with it. Reruns reuse the models already in ``output``."""
    features = build_daily_fraud_features(txns)
    models = DailyModels(txns.sparkSession, output, forest)
    days = scratch_table(find_trainable_days(features).filter(col("day_rows") > 0))
    models.train(features, days)
    return models.score(features, days)
