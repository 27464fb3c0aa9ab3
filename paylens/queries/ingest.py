"""Ingestion queries for CSV dumps and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.plans.ingest import PaymentHistory, ingest_dump_lines, ingest_messages
from paylens.session import scratch_folder
from paylens.sources.catalog import read_input, read_payments
from paylens.sources.dumps import parse_dump_lines, build_validation_report
from paylens.sources.schemas import MESSAGE_PAYLOAD, TRANSACTIONS


def ingest_csv_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly dumps into a day-partitioned table and return one typed payment per valid line."""
    ingested = ingest_dump_lines(
        read_input(spark, data_dir, "dump_lines"), scratch_folder(spark, "dumps")
    )
    return ingested.payments.select("line_id", *TRANSACTIONS.names)


def dump_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, rejected lines by reason and values coerced to null for each dump file."""
    return build_validation_report(
        parse_dump_lines(read_input(spark, data_dir, "dump_lines"))
    )


def merge_nightly_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps' new payments and corrections by id and return the updated payment history."""
    history = PaymentHistory(spark, scratch_folder(spark, "history"))
    history.create(read_payments(spark, data_dir))
    history.merge(read_input(spark, data_dir, "dump_lines"))
    return history.read()


def ingest_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages, with typed fields if valid or null fields and a reject reason if not."""
    ingested = ingest_messages(
        read_input(spark, data_dir, "txn_messages"), scratch_folder(spark, "messages")
    )
    all_messages = ingested.payments.unionByName(
        ingested.quarantine, allowMissingColumns=True
    )
    return all_messages.select(
        "message_id", "received_at", "reject_reason", *MESSAGE_PAYLOAD.names
    )
