"""Event ordering: by ``transaction_time`` with nulls last, then by ``id``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from paylens.functions.payments import has_event_time
from paylens.operators.blocks import (
    BlockBoundaries,
    BoundarySample,
    get_nth_sort_key,
    with_position,
)

EVENT_MICROS_COLUMN = "_at"
EVENT_ORDER = (EVENT_MICROS_COLUMN, "id")
REVERSE_EVENT_ORDER = ("_at_reversed", "_id_reversed")
LONG_MAX = 2**63 - 1

MIN_WARMUP_ROWS = 50
WARMUP_DIVISOR = 5


def event_micros() -> Column:
    """Return the event time in epoch microseconds, mapping nulls to ``LONG_MAX`` so they sort last."""
    return coalesce(unix_micros("transaction_time"), lit(LONG_MAX))


def with_event_order(txns: DataFrame, micros: Column | None = None) -> DataFrame:
    """Add the ``EVENT_ORDER`` and ``REVERSE_EVENT_ORDER`` sort columns to payments that have an event time.

    ``micros`` is an alternative timestamp to order by, in microseconds.
    """
    micros = unix_micros("transaction_time") if micros is None else micros
    return txns.withColumns(
        {
            EVENT_MICROS_COLUMN: micros,
            REVERSE_EVENT_ORDER[0]: bitwise_not(micros),
            REVERSE_EVENT_ORDER[1]: bitwise_not("id"),
        }
    )


def sample_events(txns: DataFrame, *columns: str) -> BoundarySample:
    """Build a sample that operators can share to compute block boundaries for any keys in ``columns``."""
    return BoundarySample.of(
        with_event_order(txns).select(*columns, *EVENT_ORDER, *REVERSE_EVENT_ORDER)
    )


def warmup_size(timestamped_count: int) -> int:
    """Return the number of earliest payments used to train the fraud model: 20%, with a minimum of 50."""
    return max(MIN_WARMUP_ROWS, timestamped_count // WARMUP_DIVISOR)


def half_size(rows: int) -> int:
    """Return the number of earliest payments used as the reference set for drift detection."""
    return rows // 2


def is_among_first(txns: DataFrame, size_fn: Callable[[int], int]) -> Column:
    """Return a predicate matching the first ``size_fn(row_count)`` payments in event order.

    Only the cutoff row is looked up, so the split is a filter that can be pushed down to the scan.
    """
    sort_keys_df = txns.select(event_micros().alias(EVENT_MICROS_COLUMN), "id")
    blocks = BlockBoundaries.plan(sort_keys_df, [], EVENT_ORDER)
    limit = size_fn(blocks.row_count)
    if not 0 < limit < blocks.row_count:
        return lit(limit > 0)
    cutoff_micros, cutoff_id = get_nth_sort_key(sort_keys_df, blocks, limit)
    tie_breaker = col("id") <= cutoff_id
    if cutoff_micros == LONG_MAX:
        return has_event_time() | tie_breaker
    event_time = col("transaction_time")
    cutoff_time = timestamp_micros(lit(cutoff_micros))
    return (
        has_event_time()
        & (event_time <= cutoff_time)
        & ((event_time < cutoff_time) | tie_breaker)
    )


def with_event_position(txns: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number in event order."""
    return with_position(
        txns.withColumn(EVENT_MICROS_COLUMN, event_micros()), EVENT_ORDER
    ).drop(EVENT_MICROS_COLUMN)


def take_earliest(txns: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` payments in event order; 0 or None means no limit."""
    return txns.filter(is_among_first(txns, lambda _: limit)) if limit else txns


def rank_earliest(txns: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` payments with their ``position``; 0 or None means no limit."""
    return with_event_position(take_earliest(txns, limit))


def with_splits(txns: DataFrame) -> DataFrame:
    """Add ``position`` and the ``fraud_split`` (warmup/scored) and ``drift_split`` (reference/current) labels."""
    row_count, timestamped_count = txns.agg(
        count("*"), count("transaction_time")
    ).first()
    position = col("position")
    fraud_split = when(position <= warmup_size(timestamped_count), "warmup").otherwise(
        "scored"
    )
    return with_event_position(txns).withColumns(
        {
            "fraud_split": when(has_event_time(), fraud_split),
            "drift_split": when(
                position <= half_size(row_count), "reference"
            ).otherwise("current"),
        }
    )
