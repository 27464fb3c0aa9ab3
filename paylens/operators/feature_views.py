"""Timestamped merchant and card features with point-in-time correct lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, lit, struct

from paylens.functions.numbers import total
from paylens.functions.payments import pan_prefix, payment_day
from paylens.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    day_start,
    micros_between,
    add_seconds,
)
from paylens.operators.asof import asof_join
from paylens.operators.blocks import spread
from paylens.operators.fraud import VELOCITY
from paylens.operators.velocity import WINDOW_SECONDS, with_trailing_count


def merchant_health(txns: DataFrame) -> DataFrame:
    """Compute daily features per merchant, timestamped at the following midnight to prevent data leakage."""
    payments = txns.dropna(subset=["merchant_id", "transaction_time"]).select(
        col("merchant_id").alias("merchant"),
        payment_day(),
        "amount_due_merchant",
        "dispute_id",
        "is_bespoke",
    )
    return (
        spread(payments, txns.count(), "merchant", "ds")
        .groupBy("merchant", "ds")
        .agg(
            total("amount_due_merchant").alias("total_amount_due"),
            count("*").alias("txn_count"),
            (count("dispute_id") / count("*")).alias("dispute_rate"),
            avg(col("is_bespoke").cast("int")).alias("is_bespoke_rate"),
        )
        .withColumn("event_timestamp", day_start(date_add("ds", 1)))
        .select("merchant", "ds", "event_timestamp", *MERCHANT_HEALTH.features)
    )


def card_velocity(txns: DataFrame) -> DataFrame:
    """Compute the PAN prefix velocity as of each payment that has a card and a timestamp."""
    payments = (
        txns.select("id", "transaction_time", "pan")
        .dropna()
        .withColumn("prefix", pan_prefix())
    )
    return with_trailing_count(payments, "prefix", VELOCITY).select(
        col("pan").alias("cardholder"),
        col("transaction_time").alias("event_timestamp"),
        "id",
        col(VELOCITY).cast("double"),
    )


@dataclass(frozen=True)
class FeatureView:
    """Features of one entity type, which ``compute`` derives from payments and which expire after a TTL.

    ``tie_break`` lists the columns that break ties between an entity's rows with the same timestamp.
    ``lookback_seconds`` is how much payment history before the start of a day is needed to compute its rows.
    """

    name: str
    entity: str
    features: tuple[str, ...]
    ttl_seconds: int
    compute: Callable[[DataFrame], DataFrame]
    tie_break: tuple[str, ...] = ()
    lookback_seconds: int = 0

    def compute_since(self, txns: DataFrame, start_date: date | None) -> DataFrame:
        """Compute feature rows from ``start_date`` onwards, or for all payments if it is ``None``."""
        if start_date is None:
            return self.compute(txns)
        start_time = day_start(lit(start_date))
        recent_txns = txns.filter(
            col("transaction_time") >= add_seconds(start_time, -self.lookback_seconds)
        )
        return self.compute(recent_txns).filter(col("event_timestamp") >= start_time)

    def lookup(self, entity_df: DataFrame, feature_df: DataFrame) -> DataFrame:
        """Join each entity row to its features as of its ``event_timestamp``."""
        return asof_join(
            entity_df,
            feature_df,
            self.entity,
            self.features,
            self.ttl_seconds,
            self.tie_break,
        )

    def is_live(self, as_of: Column) -> Column:
        """Return whether a row is still within its TTL at ``as_of``."""
        return (
            micros_between("event_timestamp", as_of)
            <= self.ttl_seconds * MICROS_PER_SECOND
        )

    def snapshot(self, txns: DataFrame, as_of: Column) -> DataFrame:
        """Return each entity's latest unexpired row, as an online store would have served it at ``as_of``."""
        # An unexpired row aggregates at most the day before its timestamp, so older payments can be skipped.
        history_seconds = self.ttl_seconds + SECONDS_PER_DAY + self.lookback_seconds
        recent_txns = txns.filter(
            col("transaction_time") >= add_seconds(as_of, -history_seconds)
        )
        unexpired_df = self.compute(recent_txns).filter(
            (col("event_timestamp") <= as_of) & self.is_live(as_of)
        )
        version = struct("event_timestamp", *self.tie_break, *self.features)
        return (
            unexpired_df.groupBy(self.entity)
            .agg(F.max(version).alias("newest"))
            .select(self.entity, "newest.*")
        )


MERCHANT_HEALTH = FeatureView(
    name="merchant_health",
    entity="merchant",
    features=("total_amount_due", "txn_count", "dispute_rate", "is_bespoke_rate"),
    ttl_seconds=86_400,
    compute=merchant_health,
)

PAN_VELOCITY = FeatureView(
    name="pan_velocity",
    entity="cardholder",
    features=(VELOCITY,),
    ttl_seconds=3_600,
    compute=card_velocity,
    tie_break=("id",),
    lookback_seconds=WINDOW_SECONDS,
)

VIEWS = (MERCHANT_HEALTH, PAN_VELOCITY)
