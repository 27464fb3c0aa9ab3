"""Ingest CSV dumps and JSON messages into typed tables, quarantining records that cannot be parsed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, when
from pyspark.sql.types import StructType

from paylens.errors import InputError
from paylens.files import exists, touch
from paylens.functions.times import utc_day
from paylens.session import cached, scratch_table
from paylens.sources.dumps import (
    FULL_LAYOUT,
    get_accepted_records,
    is_loaded,
    is_rejected,
    parse_dump_lines,
    read_dump_files,
    get_rejected_lines,
)
from paylens.sources.messages import (
    parse_messages,
    get_rejected_messages,
    get_valid_messages,
)
from paylens.sources.schemas import DATE, FLAG, LONG, TEXT, TRANSACTIONS, build_schema
from paylens.sources.storage import (
    VersionedTable,
    append,
    append_missing,
    key_range_stats,
    read_table,
)

_LINE_KEY_COLUMNS = ("dump_file", "line_id")


class IngestResult(NamedTuple):
    """The output tables of an ingest job, read back from storage."""

    payments: DataFrame
    quarantine: DataFrame


def with_transaction_day(payments: DataFrame) -> DataFrame:
    """Add ``transaction_day``, the partition column for payment tables."""
    return payments.withColumn("transaction_day", utc_day("transaction_time"))


def _write_ingest_tables(
    accepted: DataFrame,
    rejected: DataFrame,
    keys: Sequence[str],
    output: str,
    accepted_key_range: Row | None = None,
    rejected_key_range: Row | None = None,
) -> IngestResult:
    spark = accepted.sparkSession
    payments = with_transaction_day(accepted)
    append_missing(rejected, f"{output}/quarantine", keys, extent=rejected_key_range)
    append_missing(
        payments, f"{output}/payments", keys, ["transaction_day"], accepted_key_range
    )
    return IngestResult(
        read_table(spark, f"{output}/payments", payments.schema),
        read_table(spark, f"{output}/quarantine", rejected.schema),
    )


def ingest_dump_lines(
    lines: DataFrame,
    output: str,
    layout: Sequence[str] = FULL_LAYOUT,
    strict: bool = False,
) -> IngestResult:
    """Idempotently append dump lines to the ``payments`` and ``quarantine`` tables in ``output``.

    With ``strict``, any unparseable event time fails the job before any output is written.
    """
    typed = parse_dump_lines(lines, layout).withColumn(
        "line_text", when(~is_loaded(), col("line_text"))
    )
    observation = Observation()
    key_ranges = key_range_stats(_LINE_KEY_COLUMNS, is_loaded()).alias(
        "loaded"
    ), key_range_stats(_LINE_KEY_COLUMNS, is_rejected()).alias("rejected")
    parsed = scratch_table(typed.observe(observation, *key_ranges))
    if strict and (invalid_row := parsed.filter(col("outcome") == "bad_time").first()):
        raise InputError(
            f"Unreadable transaction_time in line {invalid_row.line_id} of {invalid_row.dump_file}"
        )
    accepted = get_accepted_records(parsed)
    rejected = get_rejected_lines(parsed)
    return _write_ingest_tables(
        accepted,
        rejected,
        _LINE_KEY_COLUMNS,
        output,
        observation.get["loaded"],
        observation.get["rejected"],
    )


def ingest_dump_folder(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> IngestResult:
    """Run :func:`ingest_dump_lines` on a folder of CSV files, each with its own header row."""
    return ingest_dump_lines(read_dump_files(spark, folder), output, strict=strict)


def ingest_messages(messages: DataFrame, output: str) -> IngestResult:
    """Append JSON messages to ``payments`` and ``quarantine`` in ``output``, skipping any stored ``message_id``."""
    with cached(parse_messages(messages.distinct())) as parsed:
        return _write_ingest_tables(
            get_valid_messages(parsed),
            get_rejected_messages(parsed),
            ["message_id"],
            output,
        )


@dataclass(frozen=True)
class PaymentHistory:
    """Payment history table with one row per ``id``, updated from the nightly dumps.

    A correction may move a payment to another day but never changes its id, so the table is partitioned by
    id range. New payments and their corrections have recent ids and touch few partitions. Size
    ``ids_per_partition`` so that the history does not wrap around ``partitions`` more than a few times.
    """

    spark: SparkSession
    folder: str
    ids_per_partition: int = 50_000_000
    partitions: int = 4_096

    def create(self, txns: DataFrame) -> None:
        """Write the initial history if it does not already exist."""
        self._table.create(self._stored_form(txns, is_original=True))

    def merge(self, lines: DataFrame, layout: Sequence[str] = FULL_LAYOUT) -> None:
        """Upsert dump lines by id, replacing the whole row with the latest record by dump date and line.

        Dumps may be merged individually, together, repeatedly or out of order with the same result. A merge only
        appends to a change log, which :meth:`read` applies to the history. Call :meth:`compact` periodically.
        """
        self._table.finish_rewrite()
        with cached(parse_dump_lines(lines, layout)) as parsed:
            append_missing(
                get_rejected_lines(parsed),
                f"{self.folder}/quarantine",
                _LINE_KEY_COLUMNS,
            )
            append(
                self._stored_form(get_accepted_records(parsed), is_original=False),
                self._open_log(),
            )

    def compact(self) -> None:
        """Merge the change log into the affected partitions and start a new log. Read results are unchanged."""
        log_path = self._open_log()
        if exists(self.spark, log_path):
            self._table.upsert(read_table(self.spark, log_path, self._table.schema))
            touch(self.spark, f"{log_path}/_FOLDED")

    def read(self) -> DataFrame:
        """Return all payments with their change type (``action``) and source dump line (``source_line_id``)."""
        action = (
            when(col("line_id").isNull(), "kept")
            .when(col("is_original"), "updated")
            .otherwise("inserted")
        )
        payments = self._table.read_with(
            read_table(self.spark, self._open_log(), self._table.schema)
        )
        return payments.select(
            *TRANSACTIONS.names,
            action.alias("action"),
            col("line_id").alias("source_line_id"),
        )

    @property
    def _table(self) -> VersionedTable:
        metadata_schema = build_schema(
            dump_date=DATE,
            line_id=LONG,
            dump_file=TEXT,
            is_original=FLAG,
            id_range=LONG,
        )
        return VersionedTable(
            self.spark,
            f"{self.folder}/history",
            StructType([*TRANSACTIONS, *metadata_schema]),
            keys=("id",),
            version=("dump_date", "line_id", "dump_file"),
            partition="id_range",
            sticky=("is_original",),
        )

    def _open_log(self) -> str:
        log_paths = (f"{self.folder}/changes/{index}" for index in count())
        return next(
            path for path in log_paths if not exists(self.spark, f"{path}/_FOLDED")
        )

    def _stored_form(self, rows: DataFrame, is_original: bool) -> DataFrame:
        id_range = pmod(floor(col("id") / self.ids_per_partition), lit(self.partitions))
        return rows.withColumns(
            {"is_original": lit(is_original), "id_range": id_range}
        ).to(self._table.schema)
