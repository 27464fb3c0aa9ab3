"""Exact expanding percentile rank of each payment's amount within its key.

No window frame can express this, so Spark sorts the rows and a vectorised kernel counts within each group.
A skewed key too large for one task is split into both time blocks and amount bands. An earlier, smaller
payment is then either in the same band (counted per band) or in a lower one (counted per block, with earlier
blocks pre-aggregated to one weighted row per band). Worker memory is bounded by the size of a block or band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from paylens.kernels.counting import (
    mark_group_starts,
    grouped_cumsum,
    count_preceding_smaller,
)
from paylens.operators.blocks import BLOCK_COLUMN, BlockBoundaries, BoundarySample
from paylens.operators.chronology import (
    EVENT_ORDER,
    REVERSE_EVENT_ORDER,
    LONG_MAX,
    sample_events,
    with_event_order,
)
from paylens.session import BLOCK_ROWS, scratch_table

DEFAULT_PERCENTILE = 0.5


def percentile_rank(smaller_count: Column, running_count: Column) -> Column:
    """Return the fraction of smaller amounts, or 0.5 for a key's first payment, which has no history."""
    return when(running_count == 1, DEFAULT_PERCENTILE).otherwise(
        smaller_count / running_count
    )


def with_expanding_percentile(
    txns: DataFrame,
    key: str,
    value: str,
    name: str,
    sample: BoundarySample | None = None,
) -> DataFrame:
    """Add ``seen``, the running count per key including the current row, and ``name``, the fraction of those
    rows with a strictly smaller ``value``.

    Event time and value must be non-null. All columns are serialised through Arrow, so select only those you need.
    """
    sample = sample or sample_events(txns, key, value)
    ranked_df = with_expanding_rank(with_event_order(txns), key, value, lit(1), sample)
    return ranked_df.select(
        *txns.columns, "seen", percentile_rank(col("smaller"), col("seen")).alias(name)
    )


def with_expanding_rank(
    events: DataFrame, key: str, value: str, weight: Column, sample: BoundarySample
) -> DataFrame:
    """Add ``seen``, the inclusive running sum of ``weight`` per key, and ``smaller``, that sum over smaller values.

    Both ``events`` and the sample's source must have the ``EVENT_ORDER`` and ``REVERSE_EVENT_ORDER`` columns;
    the latter are dropped. Ties in event order are broken by ascending weight.
    """
    blocks = sample.blocks([key], EVENT_ORDER)
    rows = blocks.assign(events).withColumns(
        {
            "_value": col(value).cast("double"),
            "_weight": weight.cast("long"),
            "_in_band": lit(0).cast("long"),
        }
    )
    with_counts = (
        _with_chunked_running_counts if sample.is_coarse else _with_running_counts
    )
    if blocks.cuts:
        # Band equal amounts in reverse event order, so an earlier payment in a lower band is strictly smaller.
        bands = sample.blocks([key], [value, *REVERSE_EVENT_ORDER])
        banded_df = bands.assign(rows.filter(blocks.is_split()), "_band").drop(
            *REVERSE_EVENT_ORDER
        )
        skewed_df = _finalise_band_counts(
            with_counts(banded_df, [key, "_band"]), "_band", "_in_band"
        )
        carry_in_df = _summarise_prior_blocks(sample.source, weight, blocks, bands)
        non_skewed_df = rows.filter(~blocks.is_split()).drop(*REVERSE_EVENT_ORDER)
        rows = non_skewed_df.unionByName(skewed_df).unionByName(
            carry_in_df, allowMissingColumns=True
        )
    counts_df = with_counts(
        rows.drop(*REVERSE_EVENT_ORDER), [key, BLOCK_COLUMN]
    ).filter(col("_in_band").isNotNull())
    smaller_weight = (col("_smaller") + col("_in_band")).alias("smaller")
    return counts_df.select(
        *events.drop(*REVERSE_EVENT_ORDER).columns,
        col("_seen").alias("seen"),
        smaller_weight,
    )


def _finalise_band_counts(counts_df: DataFrame, band: str, name: str) -> DataFrame:
    """Store the within-band count of smaller payments as ``name`` and replace ``_value`` with the ``band`` index."""
    renamed_df = counts_df.withColumns(
        {name: col("_smaller"), "_value": col(band).cast("double")}
    )
    return renamed_df.drop(band, "_seen", "_smaller")


def _summarise_prior_blocks(
    events: DataFrame, weight: Column, blocks: BlockBoundaries, bands: BlockBoundaries
) -> DataFrame:
    banded_df = bands.assign(blocks.assign(events).filter(blocks.is_split()), "_band")
    weights_df = banded_df.groupBy(*blocks.keys, "_band", BLOCK_COLUMN).agg(
        F.sum(weight).alias("_weight")
    )
    return _build_carry_in_rows(
        blocks.assign(weights_df, "_last", [lit(LONG_MAX), lit(LONG_MAX)]),
        blocks.keys,
        "_band",
        BLOCK_COLUMN,
    )


def _build_carry_in_rows(
    weights_df: DataFrame, group: Sequence[str], band: str, block: str
) -> DataFrame:
    """Build one untimed row per band and block up to ``_last``, with the band's total weight in earlier blocks."""
    band_window = Window.partitionBy(*group, band).orderBy(block)
    return (
        weights_df.withColumn("_weight", F.sum("_weight").over(band_window))
        .withColumn("_until", coalesce(lead(block).over(band_window), "_last"))
        .filter(col("_until") > col(block))
        .withColumn(block, explode(sequence(col(block) + 1, "_until")))
        .select(*group, block, col(band).cast("double").alias("_value"), "_weight")
    )


def _with_chunked_running_counts(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute :func:`_with_running_counts` for groups that do not fit in a worker's memory.

    Window functions, which can spill to disk, split each group again by time and by value. The same-band and
    lower-band counts are then summed.
    """
    chunk_size = BLOCK_ROWS.of(rows.sparkSession)
    group_window = Window.partitionBy(*group)
    event_rank = row_number().over(group_window.orderBy(*EVENT_ORDER, "_weight"))
    positions = {
        "_piece": col("_turn"),
        "_stripe": row_number().over(group_window.orderBy("_value", desc("_turn"))),
        "_last": count("*").over(group_window),
    }
    chunk_ids = {
        name: floor((position - 1) / chunk_size) for name, position in positions.items()
    }
    chunked_df = scratch_table(
        rows.withColumn("_turn", event_rank).withColumns(chunk_ids)
    )
    weights_df = chunked_df.groupBy(*group, "_stripe", "_piece", "_last").agg(
        F.sum("_weight").alias("_weight")
    )
    band_counts_df = _finalise_band_counts(
        _with_running_counts(chunked_df, [*group, "_stripe"]), "_stripe", "_in_stripe"
    )
    combined_df = band_counts_df.unionByName(
        _build_carry_in_rows(weights_df, group, "_stripe", "_piece"),
        allowMissingColumns=True,
    )
    counts_df = _with_running_counts(combined_df, [*group, "_piece"]).filter(
        col("_in_stripe").isNotNull()
    )
    return counts_df.select(
        *rows.columns, "_seen", (col("_smaller") + col("_in_stripe")).alias("_smaller")
    )


def _with_running_counts(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``_seen``, the cumulative weight per group, and ``_smaller``, the weight of preceding smaller values."""

    def append_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, group):
            group_starts = mark_group_starts(table, group)
            weights = table["_weight"].to_numpy()
            running_weight = grouped_cumsum(weights, group_starts)
            smaller_weight = count_preceding_smaller(
                table["_value"].to_numpy(), weights, group_starts
            )
            yield from table.append_column("_seen", [running_weight]).append_column(
                "_smaller", [smaller_weight]
            ).to_batches()

    schema = StructType(
        [
            *rows.schema,
            StructField("_seen", LongType()),
            StructField("_smaller", LongType()),
        ]
    )
    return (
        rows.repartition(*group)
        .sortWithinPartitions(*group, *EVENT_ORDER, "_weight")
        .mapInArrow(append_counts, schema)
    )


def _whole_groups(
    batches: Iterable[pa.RecordBatch], group: Sequence[str]
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables that end on a group boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = int(np.flatnonzero(mark_group_starts(pa.table(batch), group))[-1])
        if last_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.Table.from_batches(pending)
