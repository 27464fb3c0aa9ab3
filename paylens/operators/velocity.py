"""Transaction velocity: payment counts per key over a trailing time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, zeroifnull

from paylens.functions.times import MICROS_PER_SECOND
from paylens.operators.blocks import (
    BLOCK_COLUMN,
    BlockBoundaries,
    BoundarySample,
    spread,
)
from paylens.operators.chronology import (
    EVENT_MICROS_COLUMN,
    EVENT_ORDER,
    LONG_MAX,
    sample_events,
    with_event_order,
)

WINDOW_SECONDS = 60


def with_trailing_count(
    txns: DataFrame,
    key: str,
    output_col: str,
    seconds: int = WINDOW_SECONDS,
    sample: BoundarySample | None = None,
) -> DataFrame:
    """Add ``output_col`` with the key's payment count over the trailing ``seconds``, including the current row.

    Event times must be non-null. Other payments with the same timestamp count only if their ``id`` is smaller.
    The result is the difference of two cumulative sums (all payments so far minus expired ones), so a burst
    takes linear time where a sliding frame would take quadratic time.

    If ``txns`` is expensive to compute, pass a ``sample`` of its source table from :func:`sample_events`.
    """
    window_micros = seconds * MICROS_PER_SECOND
    sample = sample or sample_events(txns, key)
    blocks = sample.blocks([key], EVENT_ORDER)
    events = blocks.assign(with_event_order(txns)).withColumns(
        {"_weight": lit(1), "_is_payment": lit(True)}
    )
    if blocks.cuts:
        events = events.unionByName(
            _build_block_overlap_counts(
                blocks.assign(sample.source), blocks, window_micros
            ),
            allowMissingColumns=True,
        )

    partition_cols = [key, BLOCK_COLUMN] if blocks.cuts else [key]
    block_window = Window.partitionBy(*partition_cols)
    running_window = block_window.orderBy(*EVENT_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = block_window.orderBy(EVENT_MICROS_COLUMN).rangeBetween(
        Window.unboundedPreceding, -window_micros - 1
    )
    return (
        spread(events, sample.row_count, *partition_cols)
        .withColumn(
            output_col,
            F.sum("_weight").over(running_window)
            - zeroifnull(F.sum("_weight").over(expired_window)),
        )
        .filter("_is_payment")
        .select(*txns.columns, output_col)
    )


def _build_block_overlap_counts(
    events: DataFrame, blocks: BlockBoundaries, window_micros: int
) -> DataFrame:
    """Replicate per-timestamp counts from the end of each block to later blocks whose windows overlap them.

    These rows have no ``id``, so they sort before the target block's own payments with the same timestamp.
    """
    return (
        blocks.assign(
            events, "_last", [col(EVENT_MICROS_COLUMN) + window_micros, lit(LONG_MAX)]
        )
        .filter(col("_last") > col(BLOCK_COLUMN))
        .groupBy(*blocks.keys, EVENT_MICROS_COLUMN, BLOCK_COLUMN, "_last")
        .agg(count("*").alias("_weight"))
        .withColumn(BLOCK_COLUMN, explode(sequence(col(BLOCK_COLUMN) + 1, "_last")))
        .drop("_last")
    )
