"""Live fraud scoring: features, rules, an optional anomaly model, alerts and the insight log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from paylens.files import reserve_table_path
from paylens.functions.times import utc_day
from paylens.operators.alerts import AlertTemplates, build_alerts
from paylens.operators.anomaly import (
    TRAINING_DAYS,
    ForestModel,
    IsolationForest,
    find_trainable_days,
)
from paylens.operators.fraud import FEATURES, FraudRules, score_payments
from paylens.plans.fraud import FRAUD_FOREST, DailyModels
from paylens.plans.insights import build_fraud_log_entries
from paylens.session import cached, checkpoint, run_concurrently
from paylens.sources.insight_log import InsightLog
from paylens.sources.messages import get_rejected_messages, get_valid_messages
from paylens.sources.storage import read_table, replace_partitions
from paylens.streaming.features import StreamingFeatures
from paylens.streaming.feed import deduplicate_messages
from paylens.streaming.sinks import for_each_batch, write_batch

# Takes a batch of messages with features and its batch ID, and adds `risk_score`.
RiskModel = Callable[[DataFrame, int], DataFrame]


def rules_only(features_df: DataFrame, batch_id: int) -> DataFrame:
    """Set every risk score to 0, for scoring without a model."""
    return features_df.withColumn("risk_score", lit(0.0))


def load_saved_model(spark: SparkSession, model_dir: str) -> RiskModel:
    """Load an offline-trained isolation forest from ``model_dir``. Fails fast if it does not exist."""
    risk_score = ForestModel.load(spark, model_dir).risk()
    return lambda features_df, batch_id: features_df.withColumn(
        "risk_score", risk_score
    )


@dataclass(frozen=True)
class NightlyModel:
    """One isolation forest per arrival day, trained when the day's first message arrives.

    Training uses the previous 90 days of ``history`` (see ``build_daily_fraud_features``) and of the feed itself.
    Both are partitioned by day, so all other days are pruned.
    Models are swapped outside the streaming state, so feature state is unaffected. Adds ``model_date``;
    on a day with insufficient history it is null and the risk score is 0.
    """

    history: DataFrame
    folder: str
    forest: IsolationForest = FRAUD_FOREST

    def __call__(self, features_df: DataFrame, batch_id: int) -> DataFrame:
        spark = features_df.sparkSession
        features_df = checkpoint(features_df)
        models = DailyModels(spark, self.folder, self.forest)
        path = reserve_table_path(spark, self.folder, "live_features")
        batch_features = features_df.select(
            col("message_id").alias("id"), utc_day("received_at").alias("ds"), *FEATURES
        )
        replace_partitions(
            batch_features.withColumn("batch", lit(batch_id)), path, ["ds", "batch"]
        )
        daily_counts = batch_features.groupBy("ds").agg(count("*").alias("day_rows"))
        if new_days := [
            row[0]
            for row in models.untrained(daily_counts).select(unix_date("ds")).collect()
        ]:
            day = unix_date("ds")
            training_days = {
                new_day - offset
                for new_day in new_days
                for offset in range(1, TRAINING_DAYS + 1)
            }
            # Rehash message IDs: they may collide with historical IDs, and the training sample is drawn by ID.
            live_features = read_table(spark, path, batch_features.schema).withColumn(
                "id", xxhash64("id", lit("live"))
            )
            training_df = live_features.unionByName(self.history).filter(
                day.isin(training_days)
            )
            models.train(
                training_df, find_trainable_days(training_df).filter(day.isin(new_days))
            )
        risk_scores = models.score(batch_features, daily_counts).select(
            col("id").alias("message_id"), col("ds").alias("model_date"), "risk_score"
        )
        return features_df.join(risk_scores, "message_id", "left").fillna(
            {"risk_score": 0.0}
        )


def score_feed(
    feed: DataFrame,
    output: str,
    model: RiskModel = rules_only,
    templates: AlertTemplates = AlertTemplates(),
    rules: FraudRules = FraudRules(),
    features: StreamingFeatures = StreamingFeatures(),
) -> DataStreamWriter:
    """Score incoming payments and write ``scored``, ``alerts``, ``insight_log`` and ``quarantine`` to ``output``.

    The velocity window comes from ``rules``; the model should have been trained with the same window.
    """
    features = replace(features, window_seconds=rules.window_seconds)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages:
            features_df = features.add_to(
                get_valid_messages(messages), output, batch_id
            )
            scored = score_payments(
                model(features_df, batch_id), col("risk_score"), rules
            )
            scored = write_batch(scored, output, "scored", batch_id)
            log = InsightLog(batch_df.sparkSession, f"{output}/insight_log")
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_batch(
                    get_rejected_messages(messages), output, "quarantine", batch_id
                ),
                lambda: write_batch(
                    build_alerts(scored, templates, key="message_id"),
                    output,
                    "alerts",
                    batch_id,
                ),
                lambda: log.append_batch(
                    build_fraud_log_entries(scored, "live", "message_id"), batch_id
                ),
            )

    return for_each_batch(deduplicate_messages(feed), output, process_batch)


def emit_features(
    feed: DataFrame, output: str, features: StreamingFeatures = StreamingFeatures()
) -> DataStreamWriter:
    """Write the tracked features of each valid message to the ``features`` table."""
    output_cols = [
        "message_id",
        "received_at",
        "transaction_time",
        "pan",
        "merchant_id",
        "seen",
        *FEATURES,
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(
                features.add_to(batch_df, output, batch_id).select(*output_cols),
                output,
                "features",
                batch_id,
            )

    return for_each_batch(
        get_valid_messages(deduplicate_messages(feed)), output, process_batch
    )
