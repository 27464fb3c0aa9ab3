"""Skew-resistant ordered computations for keys of any size.

A window puts all rows of a key into one task, and adaptive execution cannot split it. Every ordered
computation in this package therefore runs on *blocks*: contiguous, roughly equal ranges of a key's rows, with
boundaries chosen from a sample. Small keys are not split. State from earlier blocks of the same key is
propagated as one summary row per block. The sample only affects load balancing, never the results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from paylens.kernels.counting import mark_group_starts
from paylens.session import BLOCK_ROWS, SHUFFLE_PARTITIONS, collect_sample

BLOCK_COLUMN = "_block"

# Limits the size of the sample and of the boundaries and summaries sent to every task. Larger inputs get larger blocks,
# which windows handle by spilling; code that holds a block in memory must subdivide it (see `BoundarySample.is_coarse`).
MAX_BLOCKS = 65_536

# A key is only split if it exceeds one task's share of the rows. Its blocks are smaller than that share, because
# blocks are hash-partitioned and several may land in the same task.
_BLOCKS_PER_SHARE = 4
_SAMPLES_PER_BLOCK = 32
_MIN_ROWS_PER_TASK = 5_000


def _field_names(columns: Sequence) -> list[str]:
    return [f"c{index}" for index in range(len(columns))]


def _to_struct(fields: Sequence[Column | str]) -> Column:
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return struct(
        *[column.alias(name) for column, name in zip(columns, _field_names(fields))]
    )


def _constant_array(records: Sequence[str], record_type: StructType) -> Column:
    return from_json(lit(f"[{','.join(records)}]"), ArrayType(record_type))


@dataclass(frozen=True)
class BlockBoundaries:
    """Block boundaries over ``(keys, order)`` for a table of ``row_count`` rows, stored as sorted JSON records."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int
    cuts: tuple[str, ...] = ()
    cut_type: StructType | None = None

    @staticmethod
    def plan(
        rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> BlockBoundaries:
        """Sample ``rows`` and compute boundaries for every key that exceeds one task's share of them.

        Any DataFrame with a similar key distribution works, so use the one that is cheapest to scan.
        """
        return BoundarySample.of(rows.select(*keys, *order)).blocks(keys, order)

    def assign(
        self,
        rows: DataFrame,
        name: str = BLOCK_COLUMN,
        order: Sequence[Column | str] | None = None,
    ) -> DataFrame:
        """Add each row's block ID; ``order`` overrides the sort values looked up within the row's key.

        This is a binary search, unrolled into one projection per step so that it stays in generated code.
        """
        if not self.cuts:
            return rows.withColumn(name, lit(0))
        search_key, node = col("_place"), col("_node")
        search_key_expr = _to_struct([*self.keys, *(order or self.order)]).cast(
            self.cut_type
        )
        rows = rows.withColumns({"_place": search_key_expr, "_node": lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = _constant_array(
                self.cuts[(1 << bit) - 1 :: 2 << bit], self.cut_type
            )
            rows = rows.withColumn(
                "_node", 2 * node + when(get(pivots, node) < search_key, 1).otherwise(0)
            )
        # The generator prevents predicate pushdown, which would inline each step twice into the next.
        return rows.withColumn(name, explode(array(node))).drop("_place", "_node")

    def is_split(self) -> Column:
        """Return whether the row's key spans multiple blocks, i.e. a boundary of its block has the same key."""
        if not (self.cuts and self.keys):
            return lit(bool(self.cuts))
        boundary_keys = _constant_array(
            ["null", *self.cuts], self.cut_type[: len(self.keys)]
        )
        adjacent_keys = F.slice(boundary_keys, col(BLOCK_COLUMN) + 1, 2)
        return array_contains(adjacent_keys, _to_struct(self.keys)).eqNullSafe(True)


@dataclass(frozen=True, eq=False)
class BoundarySample:
    """A sample of about ``stride`` rows per block of ``source``, used to compute boundaries for any sort order."""

    source: DataFrame
    row_count: int
    stride: int = 1
    drawn: pa.Table | None = None

    @classmethod
    def of(cls, source: DataFrame) -> BoundarySample:
        """Sample ``source``, keeping all columns. A table small enough for one task is only counted."""
        spark = source.sparkSession
        row_count = source.count()
        usable_cores = min(
            spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
        )
        num_tasks = max(math.ceil(row_count / BLOCK_ROWS.of(spark)), usable_cores)
        if num_tasks <= 1:
            return cls(source, row_count)
        num_blocks = min(num_tasks * _BLOCKS_PER_SHARE, MAX_BLOCKS, row_count)
        stride = min(_SAMPLES_PER_BLOCK, row_count // num_blocks)
        sample = collect_sample(
            source.sample(fraction=stride * num_blocks / row_count, seed=0)
        )
        return cls(source, row_count, stride, sample)

    @property
    def is_coarse(self) -> bool:
        """Whether the table is so large that blocks and unsplit keys may exceed ``spark.paylens.blockRows``."""
        return self.row_count * _BLOCKS_PER_SHARE > MAX_BLOCKS * BLOCK_ROWS.of(
            self.source.sparkSession
        )

    def blocks(self, keys: Sequence[str], order: Sequence[str]) -> BlockBoundaries:
        """Compute boundaries that split each large key after every ``stride``-th sampled row."""
        names, boundaries = [*keys, *order], []
        if self.drawn:
            ordered = self.drawn.select(names).sort_by(
                [(n, "ascending") for n in names], null_placement="at_start"
            )
            starts = np.flatnonzero(mark_group_starts(ordered, keys))
            sizes = np.diff(starts, append=len(ordered))
            rank = np.arange(1, len(ordered) + 1) - np.repeat(starts, sizes)
            is_boundary = (rank % self.stride == 0) & np.repeat(
                sizes > self.stride * _BLOCKS_PER_SHARE, sizes
            )
            boundaries = (
                ordered.filter(is_boundary)
                .rename_columns(_field_names(names))
                .to_pylist()
            )
        fields = list(
            map(
                StructField,
                _field_names(names),
                [self.source.schema[name].dataType for name in names],
            )
        )
        records = tuple(json.dumps(boundary, default=str) for boundary in boundaries)
        return BlockBoundaries(
            tuple(keys), tuple(order), self.row_count, records, StructType(fields)
        )


def spread(rows: DataFrame, row_count: int, *keys: Column | str) -> DataFrame:
    """Repartition a large table by ``keys`` to about one block per task, even if the session has few partitions.

    Adaptive execution sizes partitions by compressed bytes, a poor estimate of the memory needed to sort or
    group narrow rows. A table with no more blocks than cores is left to adaptive execution.
    """
    spark = rows.sparkSession
    num_tasks = min(
        math.ceil(row_count * _BLOCKS_PER_SHARE / BLOCK_ROWS.of(spark)),
        row_count // _MIN_ROWS_PER_TASK,
    )
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(
        min(num_tasks, max(MAX_BLOCKS, SHUFFLE_PARTITIONS.of(spark))), *keys
    )


def with_running_aggregates(
    rows: DataFrame,
    blocks: BlockBoundaries,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per key, using the sort order of ``blocks``.

    ``sums`` (initially 0) and ``maxima`` (initially null) cover the rows strictly before each row. ``totals``
    are sums over the whole key. Each maps an output column name to the expression to aggregate.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    values = {**sums, **maxima, **totals}
    agg_funcs = {name: F.max if name in maxima else F.sum for name in values}

    def build_window_exprs(
        partition: Sequence[str], order: Sequence[str], inputs: Mapping[str, Column]
    ) -> dict:
        window = Window.partitionBy(*partition).orderBy(*order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            name: agg_funcs[name](inputs[name]).over(
                unbounded if name in totals else preceding
            )
            for name in inputs
        }

    group_cols = [*blocks.keys, BLOCK_COLUMN]
    assigned_df = blocks.assign(rows)
    result = assigned_df.withColumns(
        build_window_exprs(group_cols, blocks.order, values)
    )
    if blocks.cuts:
        summaries = (
            assigned_df.filter(blocks.is_split())
            .groupBy(*group_cols)
            .agg(
                *[agg_funcs[name](value).alias(name) for name, value in values.items()]
            )
            .withColumns(
                build_window_exprs(
                    blocks.keys, [BLOCK_COLUMN], {name: col(name) for name in values}
                )
            )
            .select(struct("*").alias("_carried"))
        )
        summary = col("_carried")
        # Safe to broadcast: a split key has one more block than boundaries, so there are under 2 * MAX_BLOCKS rows.
        result = result.join(
            broadcast(summaries),
            [col(c).eqNullSafe(summary[c]) for c in group_cols],
            "left",
        )
        result = result.withColumns(
            {name: zeroifnull(name) + zeroifnull(summary[name]) for name in sums}
            | {name: greatest(name, summary[name]) for name in maxima}
            | {name: coalesce(summary[name], name) for name in totals}
        )
    return result.withColumns({name: coalesce(name, lit(0)) for name in sums}).drop(
        BLOCK_COLUMN, "_carried"
    )


def with_position(
    rows: DataFrame, order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number. ``order`` must have no ties."""
    counted_df = with_running_aggregates(
        rows, BlockBoundaries.plan(rows, [], order), sums={name: lit(1)}
    )
    return counted_df.withColumn(name, col(name) + 1)


def get_nth_sort_key(rows: DataFrame, blocks: BlockBoundaries, position: int) -> tuple:
    """Return the sort key of the row at the 1-based ``position``, sorting only the block that contains it."""
    assigned_df = blocks.assign(rows.select(*blocks.order))
    block_sizes = (
        assigned_df.groupBy(BLOCK_COLUMN).count().collect()
        if blocks.cuts
        else [(0, blocks.row_count)]
    )
    for block_id, size in sorted(block_sizes):
        if position <= size:
            rank = row_number().over(
                Window.partitionBy(BLOCK_COLUMN).orderBy(*blocks.order)
            )
            ranked_df = assigned_df.filter(col(BLOCK_COLUMN) == block_id).withColumn(
                "_rank", rank
            )
            return tuple(
                ranked_df.filter(col("_rank") == position)
                .select(*blocks.order)
                .collect()[0]
            )
        position -= size
    raise IndexError("The position lies beyond the last row")
