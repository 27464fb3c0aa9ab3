"""Point-in-time join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from paylens.functions.times import MICROS_PER_SECOND
from paylens.operators.blocks import BlockBoundaries, with_running_aggregates
from paylens.session import scratch_table


def asof_join(
    lookups: DataFrame,
    features: DataFrame,
    join_key: str,
    value_columns: Sequence[str],
    ttl_seconds: int,
    tie_breakers: Sequence[str] = (),
    time_column: str = "event_timestamp",
) -> DataFrame:
    """Join each lookup to the latest feature row with the same key, at or before the lookup's timestamp.

    Adds ``feature_timestamp`` and ``value_columns``, which are null if there is no match or the match is more than
    ``ttl_seconds`` old. Timestamp ties go to the row with the greatest ``tie_breakers``. Both sides are unioned into
    a single timeline and scanned once, which avoids joining each lookup to every feature row for its key.
    """
    event_micros = unix_micros(time_column).alias("_at")
    feature_struct = struct(event_micros, *tie_breakers, *value_columns).alias(
        "_feature"
    )

    def build_sort_keys(side: int, *hash_columns: str) -> list[Column]:
        # The hash orders rows with the same key and timestamp, so that even these can be split across blocks.
        return [
            event_micros,
            lit(side).alias("_side"),
            xxhash64(*hash_columns).alias("_spread"),
        ]

    feature_rows = features.dropna(subset=[join_key, time_column]).select(
        join_key, feature_struct, *build_sort_keys(0, *tie_breakers, *value_columns)
    )
    lookup_rows = lookups.select("*", *build_sort_keys(1, *lookups.columns))
    timeline = scratch_table(
        lookup_rows.unionByName(feature_rows, allowMissingColumns=True)
    )
    blocks = BlockBoundaries.plan(timeline, [join_key], ["_at", "_side", "_spread"])

    latest_feature = col("_newest")
    unexpired_feature = when(
        col("_at") - latest_feature["_at"] <= ttl_seconds * MICROS_PER_SECOND,
        latest_feature,
    )
    return (
        with_running_aggregates(timeline, blocks, maxima={"_newest": col("_feature")})
        .filter(col("_side") == 1)
        .select(
            *lookups.columns,
            timestamp_micros(unexpired_feature["_at"]).alias("feature_timestamp"),
            *[unexpired_feature[name].alias(name) for name in value_columns],
        )
    )
