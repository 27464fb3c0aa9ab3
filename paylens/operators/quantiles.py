"""Exact quantiles per group, without loading an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, lit, when

from paylens.operators.blocks import BlockBoundaries, with_running_aggregates


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency (``copies``), the count of rows with a
    smaller value (``below``) and the group ``size``. The aggregate expressions in this module require these columns.
    """
    counts_df = df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    frequency = col("copies")
    return with_running_aggregates(
        counts_df,
        BlockBoundaries.plan(df, keys, ["value"]),
        {"below": frequency},
        totals={"size": frequency},
    )


def contains_index(index: Column) -> Column:
    """Return whether this row's value occupies the 0-based ``index`` in the sorted group."""
    return (col("below") <= index) & (index < col("below") + col("copies"))


def nearest_rank(quantile: float) -> Column:
    """Return the 0-based index of ``quantile`` in the sorted group, using the nearest-rank method."""
    return greatest(ceil(col("size") * quantile) - 1, lit(0))


def value_at(index: Column) -> Column:
    """Return an aggregate expression for the value at ``index`` in the sorted group."""
    return F.max(when(contains_index(index), col("value")))


def interpolated_quantile(quantile: float) -> Column:
    """Return an aggregate expression for ``quantile``, linearly interpolated between the two adjacent values."""
    position = (col("size") - 1) * quantile
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
