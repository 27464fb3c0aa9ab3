"""Exact deduplication of substrings that occur in an earlier document, using a distributed suffix sort.

Sorting every suffix would shuffle the corpus dozens of times. Instead, suffixes are partitioned by their *anchor*
(minimizer): the n-gram with the smallest hash within their first ``min_bytes``. Equal strings have equal anchors, and
adjacent suffixes usually share one, so they are shuffled together as a *segment*.

1. Documents are hash-partitioned into blocks. A global count tells each block which anchors occur more than once.
2. Only those anchors' segments are shuffled to the anchor's bucket, after deduplication within the block. Segments of
   a hot anchor are split into single suffixes and partitioned by their full text, so every bucket fits in one task.
3. Each bucket sorts its suffixes (:mod:`paylens.llm.suffix_sort`) and reports those that match one with a smaller id.
4. Each block removes the reported substrings from its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.arrays import (
    GOLDEN,
    MIX_FIRST,
    iter_run_batches,
    mark_run_starts,
    concat_and_reduce,
    mark_sorted_duplicates,
    mix64,
    sliding_uint64_view,
    counts_to_run_ids,
    pad_with_zeros,
    concat_ranges,
    find_run_offsets,
)
from paylens.llm.corpus import MAX_DOC_ID, compute_corpus_size, compute_num_partitions
from paylens.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlock,
    assign_buckets,
    deliver,
    from_batches,
    serialize_records,
    to_table,
    deserialize_records,
)
from paylens.llm.suffix_sort import Suffixes, sort_suffixes
from paylens.llm.words import SPANS_TYPE, TextBuffer, remove_spans, flatten

_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("spans", SPANS_TYPE),
        ("kept", pa.binary()),
    ]
)
_ANCHOR_DTYPE = np.dtype([("check", "<u4"), ("count", "<u4")])
_STATUS_DTYPE = np.dtype([("status", "u1")])
_SHARED, _HOT = 1, 2
# A run of suffixes that either duplicate an earlier document or inherit the result of the identical run at ``source``.
_MATCH_DTYPE = np.dtype(
    [("block", "<i4"), ("start", "<i4"), ("suffixes", "<i4"), ("source", "<i4")]
)
_REPEATED = -1

_SCAN_BYTES = 1 << 15
_SEGMENTS_PER_SORT_BATCH = 1 << 12
_MAX_BUFFERED_SEGMENTS = 1 << 19


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_anchor: int = 8_192,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges) and ``kept`` (the remaining bytes,
    which may contain partial characters). Matches never span document boundaries and are computed on the original
    input. Duplicates within one document, or between rows with the same id, are kept. Rows with a null id sort last
    and count as one document. Nothing is removed from null, empty or short texts. ``block_bytes`` and ``hot_anchor``
    only affect partitioning. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 8 <= min_bytes <= 256:
        raise ValueError("min_bytes must lie between 8 and 256")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    size = compute_corpus_size(texts)
    num_partitions = compute_num_partitions(spark, size, block_bytes)
    stages = _DedupStages(min_bytes, num_partitions, hot_anchor)
    shuffle_schema = from_arrow_schema(SHUFFLE_BLOCK_SCHEMA)

    # All three passes over the blocks reuse the same shuffle output.
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_partitions))
    ).groupBy("block")
    anchors = blocks.applyInArrow(
        lambda block: stages.list_anchors(block), shuffle_schema
    )
    with_statuses = blocks.cogroup(
        deliver(anchors, stages.take_census, SHUFFLE_BLOCK_SCHEMA).groupBy("bucket")
    )
    segments = with_statuses.applyInArrow(
        lambda block, statuses: stages.send_segments(block, statuses), shuffle_schema
    )
    with_matches = blocks.cogroup(
        deliver(segments, stages.sort_bucket, SHUFFLE_BLOCK_SCHEMA).groupBy("bucket")
    )
    return with_matches.applyInArrow(
        lambda block, matches: stages.cut_block(block, matches),
        from_arrow_schema(_RESULT_SCHEMA),
    )


class _SuffixRuns(NamedTuple):
    """Runs of adjacent suffixes that share an anchor, located ``lead`` bytes after the start of the run."""

    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side deduplication stages, in execution order."""

    width: int
    buckets: int
    hot_anchor: int

    @property
    def gram(self) -> int:
        return 8 * max(1, self.width // 16)

    @property
    def segment(self) -> np.dtype:
        location_fields = [
            ("doc", "<i8"),
            ("block", "<i4"),
            ("start", "<i4"),
            ("suffixes", "u1"),
            ("lead", "u1"),
        ]
        return np.dtype(
            [
                ("key", "<u8"),
                *location_fields,
                ("bytes", "u1", (2 * self.width - self.gram,)),
            ]
        )

    def list_anchors(self, block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            self._anchored_runs(_load_block(block)[1]).key, return_counts=True
        )
        anchors = _build_records(_ANCHOR_DTYPE, check=keys, count=counts)
        return to_table(
            serialize_records(
                anchors, assign_buckets(keys, self.buckets), block["block"][0].as_py()
            )
        )

    def take_census(
        self, bucket: int, shuffle_blocks: Iterator[ShuffleBlock]
    ) -> pa.Table:
        """Count anchors and return each block's statuses in request order. Colliding anchors just count as shared."""
        senders, requests = zip(
            *(
                (
                    shuffle_block.sender,
                    deserialize_records(shuffle_block, _ANCHOR_DTYPE),
                )
                for shuffle_block in shuffle_blocks
            )
        )
        anchors = np.concatenate(requests)
        inverse = np.unique(anchors["check"], return_inverse=True)[1]
        totals = np.bincount(inverse, anchors["count"])[inverse]
        statuses = _build_records(
            _STATUS_DTYPE,
            status=np.select([totals > self.hot_anchor, totals > 1], [_HOT, _SHARED]),
        )
        return to_table(
            serialize_records(
                statuses,
                np.repeat(senders, [len(request) for request in requests]),
                bucket,
            )
        )

    def send_segments(self, block: pa.Table, status_table: pa.Table) -> pa.Table:
        """Emit the segments of shared and hot anchors. Matches found locally go to the block's own negative bucket."""
        if not status_table.num_rows:
            return to_table([])
        block_id, (doc_ids, texts) = block["block"][0].as_py(), _load_block(block)
        runs = self._anchored_runs(texts)
        doc_ranks = doc_ids.fill_null(MAX_DOC_ID).to_numpy()
        responses = from_batches(status_table.sort_by("sender").to_batches())
        statuses = [
            deserialize_records(response, _STATUS_DTYPE)["status"]
            for response in responses
        ]
        run_statuses = np.concatenate(statuses)[
            np.unique(runs.key, return_inverse=True)[1]
        ]
        segment_bytes = self.segment["bytes"].shape[0]
        windows = sliding_window_view(
            pad_with_zeros(texts.data, segment_bytes), segment_bytes
        )

        def iter_segments(status: int) -> Iterator[np.ndarray]:
            for indices in _iter_sort_batches(np.flatnonzero(run_statuses == status)):
                key, row, start, suffix_counts, anchor_offset = (
                    field[indices] for field in runs
                )
                text = windows[start] * (
                    np.arange(segment_bytes) < suffix_counts[:, None] + self.width - 1
                )
                location = {
                    "doc": doc_ranks[row],
                    "block": block_id,
                    "start": start,
                    "suffixes": suffix_counts,
                    "lead": anchor_offset,
                }
                yield _build_records(self.segment, key=key, bytes=text, **location)

        matches = [np.empty(0, _MATCH_DTYPE)]
        hot_segments = self._without_copies(iter_segments(_HOT), matches)
        shuffle_blocks = []
        for batches in (
            iter_segments(_SHARED),
            map(self._single_suffixes, _iter_sort_batches(hot_segments)),
        ):
            deduplicated = self._without_copies(batches, matches)
            shuffle_blocks += serialize_records(
                deduplicated, assign_buckets(deduplicated["key"], self.buckets)
            )
        local_matches = np.concatenate(matches)
        return to_table(
            shuffle_blocks
            + serialize_records(
                local_matches, np.full(len(local_matches), -1 - block_id)
            )
        )

    def sort_bucket(
        self, bucket: int, shuffle_blocks: Iterator[ShuffleBlock]
    ) -> pa.Table:
        if bucket < 0:
            return to_table(
                [
                    shuffle_block._replace(bucket=-1 - bucket)
                    for shuffle_block in shuffle_blocks
                ]
            )
        matches = [np.empty(0, _MATCH_DTYPE)]
        deduplicated = self._without_copies(
            (
                deserialize_records(shuffle_block, self.segment)
                for shuffle_block in shuffle_blocks
            ),
            matches,
        )
        matches += [
            self._repeated_suffixes(deduplicated.take(indices))
            for indices in _iter_anchor_batches(deduplicated)
        ]
        bucket_matches = np.concatenate(matches)
        return to_table(serialize_records(bucket_matches, bucket_matches["block"]))

    def cut_block(self, block: pa.Table, match_table: pa.Table) -> pa.Table:
        doc_ids, texts = _load_block(block)
        match_batches = (
            deserialize_records(shuffle_block, _MATCH_DTYPE)
            for shuffle_block in from_batches(match_table.to_batches())
        )
        matches = np.concatenate([np.empty(0, _MATCH_DTYPE), *match_batches])
        direct = matches[matches["source"] == _REPEATED]
        inherited = matches[matches["source"] != _REPEATED]
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[concat_ranges(direct["start"], direct["suffixes"])] = True
        targets = concat_ranges(inherited["start"], inherited["suffixes"])
        sources = concat_ranges(inherited["source"], inherited["suffixes"])
        while (needs_update := is_duplicate[sources] & ~is_duplicate[targets]).any():
            is_duplicate[targets[needs_update]] = True
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        spans, remaining_texts = remove_spans(
            texts, boundaries[::2], boundaries[1::2] + self.width - 1
        )
        return pa.table(
            [doc_ids, np.diff(texts.bounds), spans, remaining_texts], _RESULT_SCHEMA
        )

    def _anchored_runs(self, texts: TextBuffer) -> _SuffixRuns:
        """Find the anchor of every suffix with at least ``width`` bytes left in its document, in cache-sized chunks."""
        runs = [_SuffixRuns(np.empty(0, np.uint64), *[np.empty(0, np.int32)] * 4)]
        boundaries = np.sort(
            np.concatenate([texts.bounds, texts.bounds - self.width + 1])
        )
        positions = np.arange(_SCAN_BYTES + self.width, dtype=np.uint64)
        for offset in range(0, len(texts.data) - self.width + 1, _SCAN_BYTES):
            hashes = _ngram_hashes(
                texts.data[offset : offset + _SCAN_BYTES + self.width - 1], self.gram
            )
            # Pack each n-gram's position into the low 16 bits, so the minimum includes it and ties go to the leftmost.
            minimizers = _sliding_minimum(
                hashes >> 16 << 16 | positions[: len(hashes)],
                self.width - self.gram + 1,
            )
            is_run_start = mark_run_starts(minimizers)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [offset, offset + len(minimizers)])
                    )
                ]
                - offset
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            anchor_pos = (minimizers[run_starts] & 0xFFFF).astype(np.int64)
            row = np.searchsorted(texts.bounds, offset + run_starts, "right") - 1
            in_bounds = offset + run_starts + self.width <= texts.bounds[row + 1]
            fields = (
                row,
                offset + run_starts,
                np.diff(run_starts, append=len(minimizers)),
                anchor_pos - run_starts,
            )
            runs.append(
                _SuffixRuns(
                    mix64(hashes[anchor_pos[in_bounds]]),
                    *(field[in_bounds].astype(np.int32) for field in fields),
                )
            )
        return _SuffixRuns(*map(np.concatenate, zip(*runs)))

    def _without_copies(
        self, batches: Iterable[np.ndarray], matches: list[np.ndarray]
    ) -> np.ndarray:
        """Deduplicate whole segments, keeping the first by anchor and id, and record the duplicates in ``matches``.

        Each sort handles a bounded batch. Duplicates missed across batches are detected later, suffix by suffix.
        """

        def deduplicate(segments: np.ndarray) -> np.ndarray:
            segments = segments.take(np.lexsort((segments["doc"], segments["key"])))
            keep_mask = np.ones(len(segments), bool)
            for indices in _iter_sort_batches(_shared_anchor_indices(segments)):
                batch = segments.take(indices)
                starts = np.arange(len(batch)) * batch["bytes"].shape[1]
                lengths = batch["suffixes"].astype(np.int64) + self.width - 1
                leaders = sort_suffixes(
                    Suffixes(
                        batch["bytes"].ravel(), starts, lengths, batch["key"].copy()
                    )
                ).leaders
                duplicate_indices = np.flatnonzero(leaders != np.arange(len(batch)))
                duplicates, originals = batch.take(duplicate_indices), batch.take(
                    leaders[duplicate_indices]
                )
                source = np.where(
                    duplicates["doc"] > originals["doc"], _REPEATED, originals["start"]
                )
                location = {
                    name: duplicates[name] for name in ("block", "start", "suffixes")
                }
                matches.append(_build_records(_MATCH_DTYPE, source=source, **location))
                keep_mask[indices[duplicate_indices]] = False
            return segments.take(np.flatnonzero(keep_mask))

        return concat_and_reduce(
            batches, deduplicate, self.segment, _MAX_BUFFERED_SEGMENTS
        )

    def _single_suffixes(self, segments: np.ndarray) -> np.ndarray:
        """Explode segments into one record per suffix, keyed by the hash of its first ``width`` bytes."""
        segment_idx = counts_to_run_ids(segments["suffixes"])
        offset = concat_ranges(0, segments["suffixes"])
        data = segments["bytes"].ravel()
        starts = segment_idx * segments["bytes"].shape[1] + offset
        location = {
            "doc": segments["doc"][segment_idx],
            "block": segments["block"][segment_idx],
            "suffixes": 1,
        }
        key = mix64(_ngram_hashes(data, self.width)[starts])
        exploded = _build_records(
            self.segment,
            key=key,
            start=segments["start"][segment_idx] + offset,
            **location,
        )
        exploded["bytes"][:, : self.width] = sliding_window_view(data, self.width)[
            starts
        ]
        return exploded

    def _repeated_suffixes(self, segments: np.ndarray) -> np.ndarray:
        """Sort the segments' suffixes to find duplicates. Only those at the same offset from the same anchor can match."""
        segment_idx = counts_to_run_ids(segments["suffixes"])
        offset = concat_ranges(0, segments["suffixes"])
        groups = (
            np.cumsum(mark_run_starts(segments["key"])) * self.width + segments["lead"]
        )[segment_idx] - offset
        order = np.argsort(groups, kind="stable")
        starts = (segment_idx * segments["bytes"].shape[1] + offset)[order]
        doc_ids = segments["doc"].copy()[segment_idx[order]]
        suffixes = Suffixes(
            segments["bytes"].ravel(),
            starts,
            np.full(len(order), self.width),
            groups[order],
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = doc_ids > doc_ids[sort_suffixes(suffixes).leaders]

        run_starts = np.flatnonzero(mark_run_starts(is_duplicate) | (offset == 0))
        run_starts, counts = (
            run_starts[is_duplicate[run_starts]],
            np.diff(run_starts, append=len(order))[is_duplicate[run_starts]],
        )
        block_ids = segments["block"][segment_idx[run_starts]]
        start = segments["start"][segment_idx[run_starts]] + offset[run_starts]
        return _build_records(
            _MATCH_DTYPE,
            block=block_ids,
            start=start,
            suffixes=counts,
            source=_REPEATED,
        )


def _load_block(block: pa.Table) -> tuple[pa.Array, TextBuffer]:
    """Return a block's document ids and texts in an order that is deterministic across passes and retries."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"].combine_chunks(), flatten(
        sorted_block["text"].combine_chunks()
    )


def _build_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def _iter_sort_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _SEGMENTS_PER_SORT_BATCH]
        for start in range(0, len(values), _SEGMENTS_PER_SORT_BATCH)
    )


def _shared_anchor_indices(segments: np.ndarray) -> np.ndarray:
    """Return the indices of segments whose anchor occurs more than once. ``segments`` must be sorted by anchor."""
    return np.flatnonzero(mark_sorted_duplicates(segments["key"]))


def _iter_anchor_batches(segments: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of segments with a shared anchor in batches, keeping each anchor within one batch."""
    indices = _shared_anchor_indices(segments)
    offsets = find_run_offsets(segments["key"][indices])
    return (
        indices[offsets[start] : offsets[stop]]
        for start, stop in iter_run_batches(offsets, _SEGMENTS_PER_SORT_BATCH)
    )


def _ngram_hashes(data: np.ndarray, ngram_bytes: int) -> np.ndarray:
    """Hash the n-gram starting at each position. ``ngram_bytes`` must be at least 8."""
    limbs = sliding_uint64_view(data) * MIX_FIRST
    limbs ^= limbs >> 32
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in (*range(0, ngram_bytes - 8, 8), ngram_bytes - 8):
        hashes += limbs[offset : offset + len(hashes)]
        hashes *= GOLDEN
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
