"""Feature store queries and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit

from paylens.functions.payments import max_event_time, payment_day
from paylens.functions.times import day_start, add_seconds
from paylens.operators.feature_views import MERCHANT_HEALTH, PAN_VELOCITY, FeatureView
from paylens.plans.feature_store import FeatureStore
from paylens.session import scratch_folder
from paylens.sources.catalog import read_input, read_payments


def merchant_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the merchant health table, partitioned by day."""
    store = FeatureStore(spark, scratch_folder(spark, "features"))
    return store.write_merchant_days(read_payments(spark, data_dir))


def _look_up_features(
    spark: SparkSession, data_dir: str, view: FeatureView
) -> DataFrame:
    lookups = read_input(spark, data_dir, "feature_lookups").select(
        "lookup_id", view.entity, "event_timestamp"
    )
    return view.lookup(lookups.distinct(), view.compute(read_payments(spark, data_dir)))


def merchant_health_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant health features as of each lookup timestamp, with a one-day TTL."""
    return _look_up_features(spark, data_dir, MERCHANT_HEALTH)


def card_velocity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the velocity at the card's latest payment as of each lookup timestamp, with a one-hour TTL."""
    return _look_up_features(spark, data_dir, PAN_VELOCITY)


def _next_nightly_run_time(day: Column) -> Column:
    return add_seconds(day_start(date_add(day, 1)), 5 * 60)


def feature_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online table after a backfill and a nightly load of the last day, flagging rows unexpired at 00:05."""
    txns = read_payments(spark, data_dir)
    store = FeatureStore(spark, scratch_folder(spark, "features"))
    last_day = txns.agg(F.max(payment_day())).first()[0]
    store.materialize(txns, end=last_day)
    store.materialize(txns, start=last_day)
    return store.read_online(_next_nightly_run_time(lit(last_day))).drop(
        "received_at", "id"
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest unexpired merchant health features as of the last payment."""
    txns = read_payments(spark, data_dir)
    return MERCHANT_HEALTH.snapshot(txns, max_event_time(txns))
