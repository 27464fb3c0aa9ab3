"""Find passages that appear verbatim in an earlier document, regardless of paragraph boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.arrays import (
    MIX_SECOND,
    mark_run_starts,
    concat_and_reduce,
    mark_sorted_duplicates,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from paylens.llm.corpus import (
    CHUNK_BYTES,
    compute_corpus_size,
    compute_num_partitions,
    iter_text_chunks,
)
from paylens.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlock,
    assign_buckets,
    deliver,
    serialize_records,
    to_table,
    deserialize_records,
)
from paylens.llm.words import (
    flatten,
    lower_ascii,
    split_words,
    window_hashes,
    window_starts,
    word_hashes,
)

_POSITION_DTYPE = np.dtype([("doc", "<i8"), ("variant", "<i4"), ("word", "<i4")])
_WINDOW_DTYPE = np.dtype([("key", "<u8"), *_POSITION_DTYPE.descr])
_DUPLICATES_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("variant", pa.int32()), ("words", pa.list_(pa.int32()))]
)
_MAX_BUFFERED_WINDOWS = 1 << 20


def text_variant_hash() -> Column:
    """Return a hash column that distinguishes different texts with the same id."""
    return F.hash("text").alias("variant")


def find_duplicate_windows(
    docs: DataFrame, width: int, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Find windows of ``width`` words that also occur in a document with a smaller id.

    Returns the start word indices of those windows as ``words``, grouped by ``doc_id`` and ``variant``.

    Each window is identified by two independent hashes: one selects its bucket and the other is compared within that
    bucket. Each chunk of documents is deduplicated map-side, so even a passage shared by a third of the corpus does
    not create a hot bucket.
    """
    n_buckets = compute_num_partitions(
        docs.sparkSession, compute_corpus_size(docs), bucket_bytes
    )

    def emit_window_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            windows, bucket_ids = _extract_windows(chunk, width, n_buckets)
            is_duplicate = _mark_duplicate_windows(windows)
            first_indices = np.flatnonzero(~is_duplicate)
            local_duplicates = _select_positions(windows, is_duplicate)
            blocks = serialize_records(
                windows.take(first_indices), bucket_ids[first_indices]
            ) + serialize_records(
                local_duplicates,
                -1 - _assign_document_buckets(local_duplicates, n_buckets),
            )
            yield from to_table(blocks).to_batches()

    docs_with_id = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", text_variant_hash(), "text"
    )
    window_blocks = docs_with_id.mapInArrow(
        emit_window_blocks, from_arrow_schema(SHUFFLE_BLOCK_SCHEMA)
    )
    return deliver(
        deliver(
            window_blocks,
            partial(_find_bucket_duplicates, owners=n_buckets),
            SHUFFLE_BLOCK_SCHEMA,
        ),
        _group_duplicates_by_document,
        _DUPLICATES_SCHEMA,
    )


def _extract_windows(
    chunk: pa.RecordBatch, width: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = lower_ascii(flatten(chunk["text"]))
    words = split_words(texts)
    hashes, (starts, counts) = word_hashes(texts, words), window_starts(words, width)
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["key"], windows["word"] = window_hashes(hashes, width)[
        starts
    ], concat_ranges(0, counts)
    windows["doc"] = np.repeat(chunk["doc_id"].to_numpy(), counts)
    windows["variant"] = np.repeat(chunk["variant"].to_numpy(), counts)
    return windows, assign_buckets(
        window_hashes(hashes, width, MIX_SECOND)[starts], n_buckets
    )


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose key also occurs in a document with a smaller id."""
    keys = windows["key"].copy()
    order = np.argsort(keys)
    match_indices = order[mark_sorted_duplicates(keys[order])]
    doc_ids = windows["doc"][match_indices]
    bounds = find_run_offsets(keys[match_indices])
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[match_indices] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
    )
    return is_duplicate


def _select_positions(windows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return windows.take(np.flatnonzero(mask))[list(_POSITION_DTYPE.names)].astype(
        _POSITION_DTYPE
    )


def _assign_document_buckets(positions: np.ndarray, owners: int) -> np.ndarray:
    """Hash-partition positions into ``owners`` buckets so that all duplicates in a document are co-located."""
    doc_hashes = mix64(positions["doc"].astype(np.uint64)) + positions[
        "variant"
    ].astype(np.uint64)
    return assign_buckets(mix64(doc_hashes), owners).astype(np.int64)


def _find_bucket_duplicates(
    bucket: int, blocks: Iterator[ShuffleBlock], owners: int
) -> pa.Table:
    """Find the duplicate windows in a bucket and route each to its document's bucket.

    Negative buckets hold duplicates already found map-side, which are only forwarded.
    """
    if bucket < 0:
        return to_table([block._replace(bucket=-1 - bucket) for block in blocks])
    duplicate_batches = []

    def deduplicate_windows(windows: np.ndarray) -> np.ndarray:
        is_duplicate = _mark_duplicate_windows(windows)
        duplicate_batches.append(_select_positions(windows, is_duplicate))
        return windows.take(np.flatnonzero(~is_duplicate))

    concat_and_reduce(
        (deserialize_records(block, _WINDOW_DTYPE) for block in blocks),
        deduplicate_windows,
        _WINDOW_DTYPE,
        _MAX_BUFFERED_WINDOWS,
    )
    duplicates = np.concatenate(duplicate_batches)
    return to_table(
        serialize_records(duplicates, _assign_document_buckets(duplicates, owners))
    )


def _group_duplicates_by_document(
    doc_bucket: int, blocks: Iterator[ShuffleBlock]
) -> pa.Table:
    duplicates = np.concatenate(
        [deserialize_records(block, _POSITION_DTYPE) for block in blocks]
    )
    duplicates = duplicates.take(np.lexsort((duplicates["variant"], duplicates["doc"])))
    group_starts = np.flatnonzero(
        mark_run_starts(duplicates["doc"]) | mark_run_starts(duplicates["variant"])
    )
    word_indices = pa.ListArray.from_arrays(
        np.append(group_starts, len(duplicates)).astype(np.int32),
        duplicates["word"].copy(),
    )
    return pa.table(
        [
            duplicates["doc"][group_starts],
            duplicates["variant"][group_starts],
            word_indices,
        ],
        _DUPLICATES_SCHEMA,
    )
