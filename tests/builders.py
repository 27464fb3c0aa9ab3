"""Builders for small test inputs. All card numbers, names and amounts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.sources.schemas import TRANSACTIONS

START = datetime(2026, 1, 5, tzinfo=timezone.utc)


def at(seconds: float = 0, days: float = 0) -> datetime:
    """Return a timestamp offset from ``START``, which is 00:00 UTC on a Monday."""
    return START + timedelta(days=days, seconds=seconds)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows. Missing fields become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def payments(spark: SparkSession, rows: Iterable[dict], **defaults) -> DataFrame:
    """Build a payments DataFrame with IDs starting at 1. ``defaults`` fills in fields that a row omits."""
    return make_df(
        spark,
        ({"id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)),
        TRANSACTIONS,
    )


def make_message(
    message_id: int, received: float, paid: float | None = None, **fields
) -> dict:
    """Build a feed message. ``received`` and ``paid`` are offsets in seconds from ``START``."""
    transaction_time = at(received if paid is None else paid).strftime(
        "%Y-%m-%d %H:%M:%S.%f"
    )
    payload = json.dumps({"transaction_time": transaction_time, **fields})
    return {"message_id": message_id, "received_at": at(received), "payload": payload}


def make_dump_line(**fields: str) -> str:
    """Build a CSV record. Fields are written verbatim, so the caller must apply any quoting."""
    return ",".join(fields.get(name, "") for name in TRANSACTIONS.names)


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(udf(count_read, "boolean").asNondeterministic()())


def collect_column(df: DataFrame, column: Column | str, order_by: str = "id") -> list:
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]
