"""Shuffle many small records as few rows by batching them into one compressed block per sender and bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.arrays import find_run_offsets

SHUFFLE_BLOCK_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("sender", pa.int64()),
        ("records", pa.int64()),
        ("payload", pa.binary()),
    ]
)


class ShuffleBlock(NamedTuple):
    """A compressed batch of records, stored as one row of :data:`SHUFFLE_BLOCK_SCHEMA`."""

    bucket: int
    sender: int
    records: int
    payload: bytes


def _numeric_prefix_size(dtype: np.dtype) -> int:
    """Return the size in bytes of a record's leading numeric fields.

    These fields are stored byte-transposed so that their shared high bytes compress well.
    """
    return sum(dtype[name].itemsize for name in dtype.names if not dtype[name].shape)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets, so sorting by hash also sorts by bucket."""
    return (((hashes >> 32) * n_buckets) >> 32).astype(np.min_scalar_type(n_buckets))


def serialize_records(
    records: np.ndarray, bucket_ids: np.ndarray, sender: int = 0
) -> list[ShuffleBlock]:
    """Serialize records into one compressed block per bucket, preserving their order within each block."""
    order = np.argsort(bucket_ids, kind="stable")
    rows = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    bucket_ids = bucket_ids[order]
    codec = pa.Codec("zstd", 1)
    prefix_size = _numeric_prefix_size(records.dtype)
    blocks = []
    for start, stop in pairwise(find_run_offsets(bucket_ids).tolist()):
        uncompressed = (
            rows[start:stop, :prefix_size].T.tobytes()
            + rows[start:stop, prefix_size:].tobytes()
        )
        blocks.append(
            ShuffleBlock(
                int(bucket_ids[start]),
                sender,
                stop - start,
                codec.compress(uncompressed, asbytes=True),
            )
        )
    return blocks


def deserialize_records(block: ShuffleBlock, dtype: np.dtype) -> np.ndarray:
    """Decompress a shuffle block into a structured array of ``dtype`` records."""
    n_records = block.records
    prefix_size = _numeric_prefix_size(dtype)
    uncompressed = np.frombuffer(
        pa.decompress(block.payload, n_records * dtype.itemsize, "zstd"), np.uint8
    )
    rows = np.empty((n_records, dtype.itemsize), np.uint8)
    rows[:, :prefix_size] = (
        uncompressed[: n_records * prefix_size].reshape(prefix_size, n_records).T
    )
    rows[:, prefix_size:] = uncompressed[n_records * prefix_size :].reshape(
        n_records, -1
    )
    return rows.view(dtype).ravel()


def to_table(blocks: list[ShuffleBlock]) -> pa.Table:
    """Convert shuffle blocks to an Arrow table with one row per block."""
    return pa.table(
        [
            [block[field_idx] for block in blocks]
            for field_idx in range(len(SHUFFLE_BLOCK_SCHEMA))
        ],
        SHUFFLE_BLOCK_SCHEMA,
    )


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
    """Yield a shuffle block for each row of the Arrow record batches."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield ShuffleBlock(*(value.as_py() for value in row))


def deliver(
    blocks: DataFrame,
    reducer: Callable[[int, Iterator[ShuffleBlock]], pa.Table],
    output_schema: pa.Schema,
) -> DataFrame:
    """Repartition blocks by bucket and call ``reducer`` once per bucket with an iterator over its blocks."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_blocks in groupby(from_batches(batches), itemgetter(0)):
            yield from reducer(bucket, bucket_blocks).to_batches()

    return (
        blocks.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_partition, from_arrow_schema(output_schema))
    )
