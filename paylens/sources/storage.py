"""Write helpers for plain Parquet tables that make interrupted jobs safe to rerun.

Each table is expected to have one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from paylens.files import reserve_table_path, exists, touch
from paylens.functions.json_text import JSON_OUTPUT_OPTIONS
from paylens.session import checkpoint, is_broadcastable


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table using ``schema``, or return an empty DataFrame if the table does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], is_laid_out: bool = False
) -> DataFrameWriter:
    """Build a partitioned writer. Rebalancing avoids small files while splitting skewed partitions across tasks."""
    if partition_by and not is_laid_out:
        rows = rows.hint("rebalance", *partition_by)
    return rows.write.partitionBy(*partition_by)


def _overwrite(writer: DataFrameWriter, path: str, overwrite_mode: str) -> None:
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, mode="overwrite"
    )


def publish(
    rows: DataFrame, output_dir: str, name: str, partition: str | None = None
) -> DataFrame:
    """Overwrite table ``name`` in ``output_dir``, or one ``partition`` of it, and read back the written data."""
    path = reserve_table_path(rows.sparkSession, output_dir, name) + (
        f"/{partition}" if partition else ""
    )
    rows.write.parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def publish_json(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite report ``name`` in ``output_dir`` with JSON records and read back the written data."""
    path = reserve_table_path(rows.sparkSession, output_dir, name)
    rows.write.options(**JSON_OUTPUT_OPTIONS).json(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).json(path)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], is_laid_out: bool = False
) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    Set ``is_laid_out`` to skip the shuffle when the rows are already clustered by the partition columns.
    """
    if not partition_by:
        raise ValueError(
            "Name the partition columns; without them the whole table would be replaced"
        )
    _overwrite(_build_writer(rows, partition_by, is_laid_out), path, "dynamic")


def append(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    is_laid_out: bool = False,
) -> None:
    """Append rows to a table without modifying its existing files."""
    # Use a random attempt ID: Hadoop commits everything in the attempt directory, including files from a killed run.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    _build_writer(rows, partition_by, is_laid_out).options(**attempt_options).parquet(
        path, mode="append"
    )


def key_range_stats(keys: Sequence[str], condition: Column | None = None) -> Column:
    """Aggregate the row count (``size``) and key bounds (``low``, ``high``), optionally filtered by ``condition``."""
    condition = lit(True) if condition is None else condition
    low, high = (
        struct(*[agg(when(condition, col(key))).alias(key) for key in keys])
        for agg in (F.min, F.max)
    )
    return struct(
        count_if(condition).alias("size"), low.alias("low"), high.alias("high")
    )


def append_missing(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    extent: Row | None = None,
) -> None:
    """Append rows whose ``keys`` are not already in the table, so a retry adds only what a failed run missed.

    One key should increase over time. Filtering on the key ranges lets Parquet statistics skip the rest of a large
    table, and the anti join is skipped entirely when no existing rows fall within those ranges.
    If the rows come from immutable files, pass their :func:`key_range_stats` as ``extent`` to save a copy and a scan.
    """
    if exists(rows.sparkSession, path):
        if extent is None:
            observation = Observation()
            rows = checkpoint(
                rows.observe(observation, key_range_stats(keys).alias("extent"))
            )
            extent = observation.get["extent"]
        if not extent.size:
            return
        is_in_key_range = reduce(
            and_, [col(key).between(extent.low[key], extent.high[key]) for key in keys]
        )
        existing = read_table(rows.sparkSession, path, rows.schema).filter(
            is_in_key_range
        )
        if existing.count():
            rows = rows.join(existing, list(keys), "anti")
    append(rows, path, partition_by)


@dataclass(frozen=True)
class VersionedTable:
    """A table that exposes the latest row per key: the one with the highest ``version`` columns, nulls lowest.

    ``partition`` must be derived from the keys, non-null and of bounded cardinality. A ``sticky`` column
    retains its maximum value across all versions of a row. Upserts are idempotent.
    Each partition is hashed by key into ``stripes`` buckets so that several tasks can write a large partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    version: tuple[str, ...]
    partition: str
    sticky: tuple[str, ...] = ()
    stripes: int = 64

    def create(self, rows: DataFrame) -> None:
        """Run the initial load unless it has already completed. ``rows`` must have unique keys."""
        if not exists(self.spark, f"{self.path}/_SUCCESS"):
            # An interrupted attempt may have already written some of the rows.
            missing = rows.select(*self.schema.names).join(
                self.read_files(), list(self.keys), "anti"
            )
            rebalanced = (
                self._striped(missing)
                .hint("rebalance", self.partition, "_stripe")
                .drop("_stripe")
            )
            append(rebalanced, self.path, [self.partition], is_laid_out=True)

    def upsert(self, changes: DataFrame, rewrite: bool = True) -> None:
        """Merge ``changes`` into the table.

        With ``rewrite`` (copy-on-write), affected partitions are merged and fully staged before they replace
        the existing ones, and the next call completes an interrupted replacement. Without it (merge-on-read),
        the changes are only appended. The cost then depends only on their size, which suits frequent small
        batches: :meth:`read` filters out superseded rows, and the next rewrite removes them.
        """
        changes = self._newest(changes.select(*self.schema.names))
        self.finish_rewrite()
        if not (rewrite and exists(self.spark, self.path)):
            append(changes, self.path, [self.partition])
            return
        changes = checkpoint(changes)
        if affected_partitions := [
            row[0] for row in changes.select(self.partition).distinct().collect()
        ]:
            rows = (
                self.read_files()
                .filter(col(self.partition).isin(affected_partitions))
                .unionByName(changes)
            )
            # A single shuffle both co-locates each key's versions and distributes the rows for writing.
            repartitioned = self._striped(rows).repartition(self.partition, "_stripe")
            merged = self._newest(repartitioned, self.partition, "_stripe").drop(
                "_stripe"
            )
            _overwrite(merged.write.partitionBy(self.partition), self._staged, "static")
            self.finish_rewrite()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.read_files())

    def read_with(self, changes: DataFrame) -> DataFrame:
        """Return the table merged with ``changes``, without writing. Assumes all previous upserts were rewrites.

        Rows with other keys are unchanged. A small key set is broadcast to avoid shuffling the table. With a larger
        one, both joins would shuffle the table, so it is instead unioned with the changes and shuffled once.
        """
        existing = self.read_files()
        keys = list(self.keys)
        if not is_broadcastable(changes.select(keys)):
            return self._overlaid(existing, changes)
        unchanged, matched = (
            existing.join(changes.select(keys), keys, how) for how in ("anti", "semi")
        )
        return unchanged.unionByName(self._newest(matched.unionByName(changes)))

    def read_files(self) -> DataFrame:
        """Return all stored rows. If every upsert was a rewrite, this equals :meth:`read` without the shuffle."""
        return read_table(self.spark, self.path, self.schema)

    def finish_rewrite(self) -> None:
        """Commit fully staged partitions to the table unless they have already been applied."""
        if exists(self.spark, f"{self._staged}/_SUCCESS") and not exists(
            self.spark, f"{self._staged}/_APPLIED"
        ):
            staged = read_table(self.spark, self._staged, self.schema)
            replace_partitions(staged, self.path, [self.partition], is_laid_out=True)
            touch(self.spark, f"{self._staged}/_APPLIED")

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged/rows"

    def _striped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_stripe", pmod(xxhash64(*self.keys), lit(self.stripes)))

    def _overlaid(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        rows = existing.withColumn("_is_change", lit(False)).unionByName(
            changes.withColumn("_is_change", lit(True))
        )
        # Match join semantics: a change with a null key never replaces an existing row.
        is_null_key_change = col("_is_change") & reduce(or_, map(isnull, self.keys))
        version_window = Window.partitionBy(*self.keys, is_null_key_change).orderBy(
            *map(desc, self.version)
        )
        full_window = version_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        should_keep = (row_number().over(version_window) == 1) | ~F.max(
            "_is_change"
        ).over(full_window)
        ranked = rows.withColumns(
            {name: F.max(name).over(full_window) for name in self.sticky}
            | {"_is_shown": should_keep}
        )
        return ranked.filter("_is_shown").select(*self.schema.names)

    def _newest(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        key_window = Window.partitionBy(*partition_columns, *self.keys)
        rank = row_number().over(key_window.orderBy(*map(desc, self.version)))
        ranked = rows.withColumns(
            {name: F.max(name).over(key_window) for name in self.sticky}
            | {"_rank": rank}
        )
        return ranked.filter(col("_rank") == 1).drop("_rank")
