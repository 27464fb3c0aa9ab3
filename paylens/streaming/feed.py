"""The live feed: rows of ``(message_id, received_at, payload)`` in arrival order.

Any streaming source with these columns is supported. This module provides a file source and replay of a stored table.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, floor, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from paylens.functions.times import MICROS_PER_SECOND, micros_between
from paylens.operators.blocks import with_position
from paylens.session import (
    BLOCK_ROWS,
    SHUFFLE_PARTITIONS,
    scratch_table,
    temporary_settings,
)
from paylens.sources.messages import parse_messages
from paylens.sources.schemas import MESSAGES

LATE_THRESHOLD_SECONDS = 3_600
MAX_BATCH_BYTES = 256 * 2**20

# How long duplicates are still detected after a message is first read.
DEDUP_RETENTION = "7 days"


def read_feed(
    spark: SparkSession,
    input_dir: str,
    max_bytes_per_batch: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, oldest first. A backlog is processed in size-limited batches."""
    options = {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    return spark.readStream.schema(MESSAGES).options(**options).parquet(input_dir)


def deduplicate_messages(
    feed: DataFrame, retention: str = DEDUP_RETENTION
) -> DataFrame:
    """Deduplicate messages by ``message_id`` and parse them.

    IDs expire by processing time rather than event time, so no message can fall behind the watermark, regardless
    of delivery order or the timestamps in the data.
    """
    watermarked = feed.withColumn("_read_at", current_timestamp()).withWatermark(
        "_read_at", retention
    )
    return parse_messages(
        watermarked.dropDuplicatesWithinWatermark(["message_id"]).drop("_read_at")
    )


def is_late() -> Column:
    """Return whether a message arrived more than an hour after its transaction time."""
    return (
        micros_between("transaction_time", "received_at")
        > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND
    )


def drain(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming job on all available data, then stop. The next run resumes from its checkpoint."""
    # Skip the trailing no-data micro-batch; expired state can be evicted on the next run.
    with temporary_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    ):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    messages: DataFrame,
    input_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    min_batches: int = 3,
    batch_rows: int = 5_000_000,
) -> None:
    """Replay stored messages through a streaming job in arrival order.

    Messages are partitioned once into slices of at most ``batch_rows`` rows, which are appended to ``input_dir``
    one at a time. The job is stopped after each slice and resumed for the next.
    """
    spark = messages.sparkSession
    row_count = messages.count()
    slice_rows = max(1, min(batch_rows, math.ceil(row_count / min_batches)))
    numbered = with_position(
        messages.withColumn("arrival", unix_micros("received_at")),
        ["arrival", "message_id"],
    )
    sliced = numbered.select(
        *MESSAGES.names, floor((col("position") - 1) / slice_rows).alias("slice")
    )
    slices = scratch_table(sliced, partition_by=["slice"])

    # Streaming state cannot be repartitioned at runtime, so size it up front from the known row count.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / BLOCK_ROWS.of(spark)),
    )
    shuffle_conf = {
        SHUFFLE_PARTITIONS.key: min(SHUFFLE_PARTITIONS.of(spark), num_partitions)
    }
    writer = None
    for slice_id in range(max(1, math.ceil(row_count / slice_rows))):
        slices.filter(col("slice") == slice_id).drop("slice").write.parquet(
            input_dir, mode="append"
        )
        with temporary_settings(spark, shuffle_conf):
            # Files within a slice are unordered, so they must be read as one batch.
            writer = writer or build_writer(
                read_feed(spark, input_dir, max_bytes_per_batch=None)
            )
            drain(spark, writer)
