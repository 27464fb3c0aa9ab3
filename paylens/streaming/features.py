"""Stateful fraud features for the live feed.

Velocity and amount percentile both count earlier arrivals below a given time or amount. Each message emits a few
rank queries (*probes*) against state partitions (*cells*): one cell per merchant for amounts, and one per card prefix
and time bucket for velocity. The state is a table of counts per cell and value (:mod:`paylens.streaming.tallies`).
State rows are ordered before the batch's probes as weighted events, and the batch operator ranks them together,
splitting a skewed merchant or prefix across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from paylens.functions.payments import (
    amount_or_zero,
    fill_unknown,
    pan_prefix,
    scheme_mismatch,
)
from paylens.functions.times import MICROS_PER_SECOND
from paylens.operators.blocks import (
    BlockBoundaries,
    BoundarySample,
    with_running_aggregates,
)
from paylens.operators.chronology import LONG_MAX, with_event_order
from paylens.operators.fraud import MISMATCH, PERCENTILE, VELOCITY
from paylens.operators.percentile import percentile_rank, with_expanding_rank
from paylens.operators.velocity import WINDOW_SECONDS
from paylens.session import BLOCK_ROWS, checkpoint
from paylens.streaming.feed import LATE_THRESHOLD_SECONDS, is_late
from paylens.streaming.tallies import update_aggregate_state

STATE_TABLE = "feature_memory"

_COUNT_KEYS = ("cell", "until", "value")


def _build_probe(
    cell: Column, value: Column, until: Column, weight: int = 1, sign: int = 1
) -> Column:
    """Build a probe struct that queries the number of smaller values in ``cell``.

    ``weight`` is the count added to the state, and ``sign`` multiplies the probe's result in the message's feature.
    ``until`` is the cell's expiry time: payments at or after it never query the cell.
    """
    fields = {
        "cell": cell,
        "until": until,
        "value": value.cast("double"),
        "weight": lit(weight).cast("long"),
    }
    return struct(
        *(field.alias(name) for name, field in fields.items()), lit(sign).alias("sign")
    )


@dataclass(frozen=True)
class StreamingFeatures:
    """Selects the stateful features to track. A positive ``rank_error`` bounds the size of the percentile state."""

    velocity: bool = True
    percentile: bool = True
    rank_error: float = 0.0
    window_seconds: int = WINDOW_SECONDS

    def add_to(self, messages: DataFrame, output: str, batch_id: int) -> DataFrame:
        """Add ``seen`` and the fraud features to a batch of valid messages, and update the state in ``output``.

        Earlier batches count as earlier arrivals regardless of their timestamps. ``messages`` is read several times.
        """
        on_time_arrival = when(~is_late(), unix_micros("received_at"))
        row_count, min_arrival = messages.agg(
            count("*"), F.min(on_time_arrival)
        ).first()
        watermark = (
            -LONG_MAX
            if min_arrival is None
            else min_arrival - LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND
        )
        order_cols = (
            unix_micros("received_at").alias("arrival"),
            col("message_id").alias("id"),
        )
        probes = messages.select(*order_cols, inline(array(*self._probes()))).filter(
            col("cell").isNotNull()
        )

        def merge_state(df: DataFrame, level: int) -> DataFrame:
            counts = (
                df.filter(col("until") > watermark)
                .groupBy(*_COUNT_KEYS)
                .agg(F.sum("weight").alias("weight"))
            )
            # Levels use 1/2, 1/6, 1/12, ... of the error budget, so repeated compaction never exceeds it.
            return (
                compress_amount_histogram(
                    counts, self.rank_error / (level + 1) / (level + 2)
                )
                if self.rank_error
                else counts
            )

        increments = probes.filter(col("weight") > 0).select(*_COUNT_KEYS, "weight")
        state = update_aggregate_state(
            increments, merge_state, output, STATE_TABLE, batch_id
        ).filter(col("until") > watermark)
        if row_count <= BLOCK_ROWS.of(messages.sparkSession):
            probed_cells = broadcast(probes.select(xxhash64("cell").alias("touched")))
            state = state.join(probed_cells, xxhash64("cell") == col("touched"), "semi")
        state = state.withColumns(
            {"arrival": lit(-LONG_MAX), "id": xxhash64("value"), "sign": lit(0)}
        )

        # Ranking reads its input up to five times. Checkpoint so the state, which grows with the feed, is scanned once.
        events = with_event_order(
            checkpoint(state.unionByName(probes)), col("arrival")
        ).drop("arrival")
        ranked = with_expanding_rank(
            events, "cell", "value", col("weight"), BoundarySample.of(events)
        )
        is_amount = col("until") == LONG_MAX
        signed_count = col("sign") * col("smaller")
        prior_count = F.max(when(is_amount, col("seen")))
        features = (
            ranked.filter(col("sign") != 0)
            .groupBy(col("id").alias("message_id"))
            .agg(
                prior_count.alias("seen"),
                (zeroifnull(F.sum(when(~is_amount, signed_count))) + 1).alias(VELOCITY),
                percentile_rank(
                    F.sum(when(is_amount, signed_count)), prior_count
                ).alias(PERCENTILE),
            )
        )
        enriched = messages.join(features, "message_id", "left").fillna({VELOCITY: 1})
        return enriched.withColumns(
            {MISMATCH: scheme_mismatch(), "amount": amount_or_zero()}
        )

    def _probes(self) -> Iterator[Column]:
        if self.percentile:
            yield _build_probe(
                concat(lit("amount:"), fill_unknown("merchant_id")),
                amount_or_zero(),
                lit(LONG_MAX),
            )
        if self.velocity:
            # Times are offsets back from the bucket end, so "smaller" means "later". The window count is the
            # number of payments at or after the window start, minus the number after the current payment.
            window = lit(self.window_seconds * MICROS_PER_SECOND).cast("long")
            event_time = unix_micros("transaction_time")
            bucket_end = event_time - pmod(event_time, 2 * window) + 2 * window

            def build_time_probe(
                until: Column, timestamp: Column, weight: int, sign: int
            ) -> Column:
                cell = concat_ws(":", until, pan_prefix())
                return when(
                    ~is_late(),
                    _build_probe(cell, until - timestamp, until, weight, sign),
                )

            yield build_time_probe(
                bucket_end, event_time - window - 1, weight=0, sign=1
            )
            yield build_time_probe(bucket_end, event_time, weight=1, sign=-1)
            yield when(
                bucket_end - event_time <= window,
                build_time_probe(bucket_end + 2 * window, event_time, weight=1, sign=0),
            )


def compress_amount_histogram(counts: DataFrame, error: float) -> DataFrame:
    """Compress each merchant's amounts into about ``1 / error`` bins.

    Ranks are underestimated by at most ``error``, as a fraction of the merchant's total count.
    """
    blocks = BlockBoundaries.plan(counts, ["cell"], ["value"])
    ranked = with_running_aggregates(
        counts, blocks, sums={"below": col("weight")}, totals={"all": col("weight")}
    )
    is_amount = col("until") == LONG_MAX
    weight_below = col("below")
    bin_id = when(is_amount, floor(weight_below / col("all") / error)).otherwise(
        weight_below
    )
    bins = ranked.groupBy("cell", "until", bin_id.alias("stratum"))
    return bins.agg(
        F.max("value").alias("value"), F.sum("weight").alias("weight")
    ).drop("stratum")
