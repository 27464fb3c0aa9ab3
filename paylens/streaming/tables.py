"""Tables maintained from the live feed: the data lake, daily revenue, card velocity and the routing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from paylens.files import reserve_table_path
from paylens.functions.numbers import total
from paylens.functions.payments import payment_day
from paylens.functions.times import day_start
from paylens.operators.daily_series import build_daily_agg_exprs, aggregate_daily_totals
from paylens.operators.feature_views import PAN_VELOCITY
from paylens.operators.fraud import VELOCITY
from paylens.operators.routing import aggregate_route_totals
from paylens.plans.feature_store import FeatureStore
from paylens.plans.ingest import with_transaction_day
from paylens.plans.routing import Router
from paylens.session import cached
from paylens.sources.messages import is_valid, get_rejected_messages, get_valid_messages
from paylens.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MESSAGE_PAYLOAD,
    TIME,
    build_schema,
)
from paylens.sources.storage import read_table, replace_partitions
from paylens.streaming.features import StreamingFeatures
from paylens.streaming.feed import is_late, deduplicate_messages
from paylens.streaming.sinks import for_each_batch, read_batches, write_batch

_LAKE_SCHEMA = StructType(
    [
        *build_schema(message_id=LONG, received_at=TIME, transaction_day=DATE),
        *MESSAGE_PAYLOAD,
    ]
)
_DAILY_REVENUE_SCHEMA = build_schema(
    ds=DATE,
    y=DOUBLE,
    total_msc=DOUBLE,
    txn_count=LONG,
    unique_terminals=LONG,
    education_txn_count=LONG,
    foreign_card_count=LONG,
)


def land_feed(feed: DataFrame, output: str) -> DataStreamWriter:
    """Deduplicate the feed and write valid messages to ``payments`` and rejected ones to ``quarantine``.

    Payments are partitioned by transaction day, however late they arrive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(get_rejected_messages(batch_df), output, "quarantine", batch_id)
            payments = with_transaction_day(get_valid_messages(batch_df)).withColumn(
                "batch", lit(batch_id)
            )
            replace_partitions(
                payments,
                reserve_table_path(batch_df.sparkSession, output, "payments"),
                ["transaction_day", "batch"],
            )

    return for_each_batch(deduplicate_messages(feed), output, process_batch)


def build_landing_report(spark: SparkSession, output: str) -> DataFrame:
    """Summarise the output of :func:`land_feed`: daily totals, late and early arrivals, and the quarantine count."""
    payments = read_table(spark, f"{output}/payments", _LAKE_SCHEMA)
    daily_summary = payments.groupBy(
        col("transaction_day").cast("string").alias("bucket")
    ).agg(
        count("*").alias("messages"),
        total("transaction_amount").alias("total_amount"),
        count_if(is_late()).alias("late_messages"),
        count_if(col("received_at") < col("transaction_time")).alias("early_messages"),
    )
    rejected = read_batches(spark, output, "quarantine").groupBy(
        lit("quarantine").alias("bucket")
    )
    return daily_summary.unionByName(
        rejected.agg(count("*").alias("messages")), allowMissingColumns=True
    )


def track_daily_revenue(feed: DataFrame, output: str) -> DataStreamWriter:
    """Maintain the ``daily_revenue`` table, updating past days when late payments arrive.

    Streaming does not support distinct counts, so each terminal's first payment of a day adds a marker row. The cost
    of a batch depends only on its size. Because lateness is unbounded, one key per terminal and day stays in state.
    """
    payments = get_valid_messages(deduplicate_messages(feed))
    terminal_markers = (
        payments.select(
            day_start(payment_day()).alias("transaction_time"),
            col("terminal_id").alias("first_seen"),
        )
        .dropna()
        .dropDuplicates()
    )
    terminal_count = count("first_seen")
    agg_exprs = build_daily_agg_exprs() | {
        "txn_count": count("*") - terminal_count,
        "unique_terminals": terminal_count,
    }
    daily_totals = aggregate_daily_totals(
        payments.unionByName(terminal_markers, allowMissingColumns=True), agg_exprs
    )

    def process_batch(updated_days: DataFrame, batch_id: int) -> None:
        replace_partitions(
            updated_days,
            reserve_table_path(updated_days.sparkSession, output, "daily_revenue"),
            ["ds"],
        )

    return for_each_batch(daily_totals, output, process_batch, "update")


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`track_daily_revenue`."""
    return read_table(spark, f"{output}/daily_revenue", _DAILY_REVENUE_SCHEMA)


def track_card_velocity(
    feed: DataFrame, store: FeatureStore, compaction_interval: int = 50
) -> DataStreamWriter:
    """Push each card's latest velocity to the online store, using valid, on-time messages that have a PAN.

    The cost of a batch depends only on its size, except that superseded rows are also removed every
    ``compaction_interval`` batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            velocity_df = (
                StreamingFeatures(percentile=False)
                .add_to(batch_df, store.folder, batch_id)
                .select(
                    col("pan").alias(PAN_VELOCITY.entity),
                    col("transaction_time").alias("event_timestamp"),
                    "received_at",
                    col("message_id").alias("id"),
                    col(VELOCITY).cast("double"),
                )
            )
            store.push(
                {PAN_VELOCITY: velocity_df},
                rewrite=(batch_id + 1) % compaction_interval == 0,
            )

    eligible_messages = deduplicate_messages(feed).filter(
        is_valid() & col("pan").isNotNull() & ~is_late()
    )
    return for_each_batch(eligible_messages, store.folder, process_batch)


def track_routes(feed: DataFrame, router: Router) -> DataStreamWriter:
    """Update the router with live payment outcomes. The streaming state is one row of totals per route."""
    route_totals = aggregate_route_totals(
        get_valid_messages(deduplicate_messages(feed))
    )
    return for_each_batch(
        route_totals,
        router.folder,
        lambda batch_df, batch_id: router.update_live(batch_df),
        "update",
    )
