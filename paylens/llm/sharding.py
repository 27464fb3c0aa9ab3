"""Distributed uniform random shuffle of a corpus too large for one machine, written as equal-sized shards.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniformly random permutation, which is then split into shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from paylens.llm.arrays import counts_to_offsets
from paylens.llm.corpus import compute_corpus_size

# Fixed rather than derived from the cluster size, so that a seed gives the same order on any cluster.
_MIN_BUCKETS = 256
_RECORD_OVERHEAD = 64
_BUCKETS_PER_RANGE = 4_096


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 42, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it; ``record`` holds the original row as a struct.

    Shard sizes differ by at most one row. All rows are kept, including duplicates and those with a null id or text.
    Rows are hashed on both id and text, so duplicate texts are only forced into one bucket if their ids match too.
    The order depends only on the rows, ``seed`` and ``bucket_bytes``, so task retries are deterministic.
    Texts of any length and columns of any name pass through unchanged. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    size = compute_corpus_size(docs)
    num_buckets = max(
        _MIN_BUCKETS,
        math.ceil((size.bytes + _RECORD_OVERHEAD * size.rows) / bucket_bytes),
    )
    shard_offsets = counts_to_offsets(
        size.rows // num_shards + (np.arange(num_shards) < size.rows % num_shards)
    )
    hashed_df = docs.select(
        struct("*").alias("record"), xxhash64(lit(seed), "doc_id", "text").alias("draw")
    )
    bucket = pmod("draw", lit(num_buckets)).alias("bucket")

    def shuffle_bucket(rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [seed % (1 << 64), bucket_offset["bucket"][0].as_py()]
        )
        order = np.argsort(rows["draw"].to_numpy(), kind="stable")[
            fisher_yates(rows.num_rows, rng)
        ]
        positions = bucket_offset["earlier"][0].as_py() + np.arange(rows.num_rows)
        shard = np.searchsorted(shard_offsets, positions, "right") - 1
        slot = positions - shard_offsets[shard]
        return pa.table(
            {
                "shard": shard.astype(np.int32),
                "slot": slot,
                "record": rows["record"].take(order),
            }
        )

    schema = (
        StructType()
        .add("shard", "integer")
        .add("slot", "long")
        .add("record", hashed_df.schema["record"].dataType)
    )
    offsets_df = _with_bucket_offsets(hashed_df.groupBy(bucket).count())
    rows_by_bucket = hashed_df.select("*", bucket).groupBy("bucket")
    return rows_by_bucket.cogroup(offsets_df.groupBy("bucket")).applyInArrow(
        shuffle_bucket, schema
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 42
) -> DataFrame:
    """Write shuffled Parquet shards to ``output_dir/shard=N``, each file sorted by slot, and return the written table.

    Fails if the output directory already exists.
    """
    sharded_df = shuffle_into_shards(docs, num_shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return (
        docs.sparkSession.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .select(sharded_df.columns)
    )


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _with_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset, using a two-level prefix sum so that no task sees every bucket."""
    counts = counts.withColumn("range", floor(col("bucket") / _BUCKETS_PER_RANGE))
    ranges = counts.groupBy("range").agg(F.sum("count").alias("total"))
    ranges = ranges.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("base"),
    )
    offset_in_range = F.sum("count").over(
        Window.partitionBy("range").orderBy("bucket")
    ) - col("count")
    return counts.join(ranges, "range").select(
        "bucket", (col("base") + offset_in_range).alias("earlier")
    )
