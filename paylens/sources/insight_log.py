"""The append-only log of fraud and churn insights, and readers for legacy JSON log archives."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    is_variant_null,
    lit,
    posexplode,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from paylens.functions.json_text import (
    number_or_null,
    string_or_null,
    parse_object,
    parse_object_array,
)
from paylens.functions.times import parse_time
from paylens.operators.blocks import with_position
from paylens.sources.schemas import INSIGHT_LOG, LONG, TEXT, TIME, build_schema
from paylens.sources.storage import append_missing, read_table, replace_partitions

FRAUD_ANOMALY = "FRAUD_ANOMALY"
CHURN_ALERT = "CHURN_ALERT"

# An entry's source key: the source ID, the source type and the entry's position within that source.
_SOURCE_SCHEMA = build_schema(
    source_id=LONG, origin=TEXT, source_position=IntegerType()
)
_STORAGE_SCHEMA = StructType(
    [*INSIGHT_LOG, *_SOURCE_SCHEMA, StructField("appended_at", TIME)]
)
_APPEND_ORDER = ("appended_at", "entry_id", *_SOURCE_SCHEMA.names)
_PARTITION_COLUMNS = ("type", "batch")


def build_log_entries(
    df: DataFrame,
    origin: str,
    source_id: Column,
    insight_type: str,
    payload: Column,
    logged_at: datetime | None = None,
) -> DataFrame:
    """Build one log entry per row, timestamped with ``logged_at`` (the current time by default)."""
    return df.select(
        lit(origin).alias("origin"),
        source_id.cast("long").alias("source_id"),
        lit(1).alias("source_position"),
        lit(insight_type).alias("insight_type"),
        payload.alias("payload"),
        lit(logged_at or datetime.now(timezone.utc)).alias("logged_at"),
    )


@dataclass(frozen=True)
class InsightLog:
    """A Parquet log table partitioned by type and batch. Writes are idempotent and raise on failure."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the log does not exist yet."""
        return read_table(self.spark, self.path, _STORAGE_SCHEMA)

    def adopt(self, legacy_log: DataFrame) -> None:
        """Import a legacy log's entries. They keep their ``entry_id`` and sort before all appended entries."""
        source_columns = {
            "origin": lit("old"),
            "source_id": col("entry_id"),
            "source_position": lit(1),
        }
        append_missing(
            _add_storage_columns(legacy_log.withColumns(source_columns), None),
            self.path,
            _SOURCE_SCHEMA.names,
            _PARTITION_COLUMNS,
        )

    def append(self, entries: DataFrame) -> None:
        """Append entries whose source key is not already in the log, without modifying existing files."""
        append_missing(
            _add_storage_columns(entries, datetime.now(timezone.utc)),
            self.path,
            _SOURCE_SCHEMA.names,
            _PARTITION_COLUMNS,
        )

    def append_batch(self, entries: DataFrame, batch_id: int) -> None:
        """Append a micro-batch without reading the log. Assumes one stream; a replay overwrites its own partitions."""
        replace_partitions(
            _add_storage_columns(
                entries, datetime.now(timezone.utc), f"live-{batch_id}"
            ),
            self.path,
            _PARTITION_COLUMNS,
        )


def _add_storage_columns(
    entries: DataFrame, appended_at: datetime | None, batch: str = "main"
) -> DataFrame:
    """Add ``appended_at`` and the partition columns. ``insight_type`` is kept because not all values are path-safe."""
    insight_type = col("insight_type")
    partition_value = when(insight_type.rlike(r"\A\w{1,64}\z"), insight_type).otherwise(
        "OTHER"
    )
    timestamped = entries.withColumn("appended_at", lit(appended_at).cast(TIME))
    return timestamped.to(_STORAGE_SCHEMA).withColumns(
        {"type": partition_value, "batch": lit(batch)}
    )


def build_review_view(log: DataFrame) -> DataFrame:
    """Number log entries in append order and extract the main payload fields for analyst review."""
    string_fields = ("transaction_id", "merchant_id", "title")
    fields = col("_fields")
    return (
        log.to(_STORAGE_SCHEMA)
        .withColumn(
            "_fields",
            parse_object(col("payload"), [*string_fields, "transaction_amount"]),
        )
        .transform(with_position, _APPEND_ORDER)
        .select(
            "entry_id",
            "position",
            "insight_type",
            "logged_at",
            "payload",
            fields.isNotNull().alias("payload_ok"),
            *[string_or_null(fields[name]).alias(name) for name in string_fields],
            number_or_null(fields["transaction_amount"]).alias("transaction_amount"),
        )
    )


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each file in ``archive_dir`` as one row, with a hash of its full path and content as ``archive_id``."""
    archive_id = xxhash64("_metadata.file_path", "value").alias("archive_id")
    return spark.read.text(archive_dir, wholetext=True).select(
        archive_id, col("value").alias("file_text")
    )


def parse_archive_entries(archives: DataFrame) -> DataFrame:
    """Parse log entries from each archive that is a complete JSON array of ``{type, data, timestamp}`` objects."""
    elements = archives.select(
        "archive_id", posexplode(parse_object_array(col("file_text")))
    )
    data = try_variant_get("col", "$.data", "variant")
    return elements.select(
        lit("archive").alias("origin"),
        col("archive_id").alias("source_id"),
        (col("pos") + 1).alias("source_position"),
        try_variant_get("col", "$.type", "string").alias("insight_type"),
        when(~is_variant_null(data), to_json(data)).alias("payload"),
        parse_time(try_variant_get("col", "$.timestamp", "string")).alias("logged_at"),
    )


def get_invalid_archives(archives: DataFrame) -> DataFrame:
    """Return the archives that cannot be imported because they are truncated or not a JSON array of objects."""
    return archives.filter(parse_object_array(col("file_text")).isNull())
