"""Salted joins that attach group aggregates to their rows when the join key may be heavily skewed.

Each aggregate records which salts occur in its group and is replicated to only those, so small groups cost
nothing extra and hot keys are spread across tasks. Both sides are then reshuffled, which lets adaptive query
execution split any partitions that are still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_SALTS = 64


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(_SALTS)).cast("int")


def collect_salts(salt_by: str) -> Column:
    """Aggregate a group's salts into the ``salts`` bitmask column required by :func:`join_salted`."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(salt_by))
    ).alias("salts")


def join_salted(
    df: DataFrame, agg_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its group aggregates, salting by the ``salt_by`` column to spread each key across tasks."""
    salts = F.filter(
        sequence(lit(0), lit(_SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    replicated_df = agg_df.withColumn("salt", explode(salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated_df, [join_key, "salt"], how)
        .drop("salt")
    )


def with_group_minimum(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    shared_only: bool = False,
) -> DataFrame:
    """Add each key's minimum ``value_col`` as ``output_col``. ``shared_only`` drops keys with one distinct value."""
    agg_df = df.groupBy(key_col).agg(
        F.min(value_col).alias(output_col),
        F.max(value_col).alias("largest"),
        collect_salts(value_col),
    )
    if shared_only:
        agg_df = agg_df.filter(col(output_col) < col("largest"))
    return join_salted(df, agg_df.drop("largest"), key_col, value_col)
