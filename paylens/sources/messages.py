"""Parse and validate JSON payment messages in both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from paylens.functions.binding import chain_expressions, expand_struct
from paylens.functions.json_text import as_text, parse_object
from paylens.sources.schemas import MESSAGE_PAYLOAD, MESSAGES, TEXT
from paylens.sources.transactions import parse_as

_NON_TEXT_FIELDS = [field.name for field in MESSAGE_PAYLOAD if field.dataType != TEXT]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed columns and add a ``reject_reason``, which is null for valid messages.

    A message is valid if it is a single JSON object with a parseable timestamp and an amount that is either
    missing or parseable. Other unparseable numbers become null, and unknown fields are ignored.
    """
    parsed = chain_expressions(
        parse_object(col("payload"), MESSAGE_PAYLOAD.names, _NON_TEXT_FIELDS),
        _parse_fields,
        _add_reject_reason,
    )
    return messages.select("*", expand_struct(parsed))


def _parse_fields(fields: Column) -> Column:
    values = [
        (
            parse_as(fields[f.name], f.dataType)
            if f.name in _NON_TEXT_FIELDS
            else as_text(fields[f.name])
        ).alias(f.name)
        for f in MESSAGE_PAYLOAD
    ]
    return struct(fields.alias("raw"), struct(*values).alias("typed"))


def _add_reject_reason(message: Column) -> Column:
    raw, typed = message["raw"], message["typed"]
    reason = (
        when(raw.isNull(), "bad_json")
        .when(raw["transaction_time"].isNull(), "no_time")
        .when(typed["transaction_time"].isNull(), "bad_time")
        .when(
            typed["transaction_amount"].isNull()
            & raw["transaction_amount"].isNotNull(),
            "bad_amount",
        )
    )
    return typed.withField("reject_reason", reason)


def is_valid() -> Column:
    """Return whether a parsed message passed validation."""
    return col("reject_reason").isNull()


def get_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed messages without their raw payloads."""
    return parsed.filter(is_valid()).drop("payload", "reject_reason")


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected messages with their reject reasons."""
    return parsed.filter(~is_valid()).select(*MESSAGES.names, "reject_reason")
