"""Aggregate state carried across micro-batches, stored as keyed rows in Parquet.

Each batch writes only its own sums. Compaction is tiered: every 16th batch also merges the batches since the last
compaction, every 256th merges those results, and so on. A batch therefore reads few directories, never modifies an
earlier one, and sees the same prior state if it is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from paylens.streaming.sinks import write_batch

MERGE_EVERY = 16


def update_aggregate_state(
    increments: DataFrame,
    merge: Callable[[DataFrame, int], DataFrame],
    output: str,
    name: str,
    batch_id: int,
) -> DataFrame:
    """Write this batch's ``increments`` to the state table ``name`` and return the state from all earlier batches.

    ``merge(df, level)`` sums rows by key. ``level`` is the compaction level: the maximum number of times the rows
    have already been merged.
    """

    def read_state(batch_ids: list[int]) -> DataFrame:
        paths = [f"{output}/{name}/batch={prior_id}" for prior_id in batch_ids]
        return (
            increments.sparkSession.read.schema(increments.schema).parquet(*paths)
            if paths
            else increments.limit(0)
        )

    level = _get_compaction_level(batch_id)
    prior_ids = get_covering_batches(batch_id)
    ids_to_compact = [
        prior_id for prior_id in prior_ids if prior_id > batch_id - MERGE_EVERY**level
    ]
    write_batch(
        merge(increments.unionByName(read_state(ids_to_compact)), level),
        output,
        name,
        batch_id,
    )
    return read_state(prior_ids)


def get_covering_batches(batch_id: int) -> list[int]:
    """Return the IDs of the batches whose partitions cover all state before ``batch_id`` exactly once.

    All other earlier partitions are obsolete.
    """
    batch_ids, prior_id = [], batch_id - 1
    while prior_id >= 0:
        batch_ids.append(prior_id)
        prior_id -= MERGE_EVERY ** _get_compaction_level(prior_id)
    return batch_ids


def _get_compaction_level(batch_id: int) -> int:
    level = 0
    while (batch_id + 1) % MERGE_EVERY ** (level + 1) == 0:
        level += 1
    return level
