"""Idempotent micro-batch writes: replaying a batch after a restart creates no duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paylens.session import temporary_settings
from paylens.sources.storage import publish


def for_each_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer checkpointed in ``output``. The caller sets a trigger and starts it."""

    def run_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution. Re-enable it, since the handler runs plain batch queries.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}
        ):
            process_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(run_with_aqe)
    )


def write_batch(df: DataFrame, output: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch to its own partition of the table ``name`` and return it as read back from storage."""
    return publish(df, output, name, f"batch={batch_id}")


def read_batches(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read all batches that :func:`write_batch` wrote to the table ``name``."""
    return spark.read.parquet(f"{output}/{name}").drop("batch")
