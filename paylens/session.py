"""Spark session setup, tuning settings and shared scratch storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

from paylens.files import create_temp_dir

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MAX_FETCH_TASKS = 30_000
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat the same plans. These settings let them reuse compiled code and workers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


class TuningSetting(NamedTuple):
    """An integer Spark setting that controls how work is partitioned without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = TuningSetting("spark.sql.shuffle.partitions", 200)
BLOCK_ROWS = TuningSetting("spark.paylens.blockRows", 1_000_000)
CELL_POINTS = TuningSetting("spark.paylens.cellPoints", 1_024)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("paylens").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Override session settings and restore their previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is configured, local mode falls back to a temporary directory and other modes raise.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="paylens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` like :func:`checkpoint`, but as Parquet, for column pruning and accurate size statistics.

    Iterative jobs need accurate statistics: a checkpoint retains its size estimate, which each later join multiplies.
    The ``partition_by`` columns come last in the result.
    """
    spark = df.sparkSession
    path = create_temp_dir(spark, get_shared_dir(spark))
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across several writes and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner estimates ``df`` to be empty or within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max(
        threshold, 0
    )


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample as an Arrow table, capping the task count because each task result adds overhead."""
    return sample.coalesce(_MAX_FETCH_TASKS).toArrow()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks in one do not leave the cluster idle.

    Wait for all steps to finish, then raise the first failure, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def group_for_compute(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group a small dataset for compute-intensive work, such as fitting one model per group.

    An explicit partition count stops adaptive query execution from coalescing the small partitions into one task.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, SHUFFLE_PARTITIONS.of(spark)
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)
