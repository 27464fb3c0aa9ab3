"""Schema definitions for all inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()
FLAG = BooleanType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSACTIONS = build_schema(
    id=LONG,
    transaction_id=TEXT,
    transaction_time=TIME,
    settlement_date=TIME,
    due_date=TIME,
    transaction_amount=DOUBLE,
    amount_due_merchant=DOUBLE,
    msc=DOUBLE,
    status=TEXT,
    pan=TEXT,
    scheme=TEXT,
    merchant_id=TEXT,
    terminal_id=TEXT,
    terminal_owner=TEXT,
    terminal_country=TEXT,
    issuer_country=TEXT,
    department=TEXT,
    dispute_id=TEXT,
    acquirer_institution_id=TEXT,
    issuer_institution_id=TEXT,
    is_bespoke=FLAG,
)

MESSAGE_PAYLOAD = build_schema(
    transaction_id=TEXT,
    transaction_time=TIME,
    transaction_amount=DOUBLE,
    msc=DOUBLE,
    status=TEXT,
    pan=TEXT,
    scheme=TEXT,
    merchant_id=TEXT,
    terminal_id=TEXT,
    terminal_owner=TEXT,
    terminal_country=TEXT,
    issuer_country=TEXT,
    department=TEXT,
    acquirer_institution_id=TEXT,
    issuer_institution_id=TEXT,
    derived_vol_deviation=DOUBLE,
    derived_val_deviation=DOUBLE,
)

MESSAGES = build_schema(message_id=LONG, received_at=TIME, payload=TEXT)
DUMP_LINES = build_schema(line_id=LONG, dump_file=TEXT, dump_date=DATE, line_text=TEXT)
ROUTE_REQUESTS = build_schema(
    request_id=LONG, requested_at=TIME, issuer_id=TEXT, scheme=TEXT, alpha=DOUBLE
)
FEATURE_LOOKUPS = build_schema(
    lookup_id=LONG, merchant=TEXT, cardholder=TEXT, event_timestamp=TIME
)
INSIGHT_LOG = build_schema(
    entry_id=LONG, insight_type=TEXT, payload=TEXT, logged_at=TIME
)
INSIGHT_ARCHIVES = build_schema(archive_id=LONG, file_text=TEXT)
ALERT_TEMPLATES = build_schema(
    alert_type=TEXT, category=TEXT, prompt=TEXT, description=TEXT
)

INPUT_TABLES = {
    "card_txns": TRANSACTIONS,
    "dump_lines": DUMP_LINES,
    "txn_messages": MESSAGES,
    "route_requests": ROUTE_REQUESTS,
    "feature_lookups": FEATURE_LOOKUPS,
    "insight_log": INSIGHT_LOG,
    "insight_archives": INSIGHT_ARCHIVES,
    "alert_templates": ALERT_TEMPLATES,
}
