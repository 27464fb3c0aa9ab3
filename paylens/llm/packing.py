"""Pack tokenised documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared piece lengths when
attention is masked at document boundaries). Pieces are placed longest first. Each is assigned to the sequence that
satisfies all three limits and has the smallest weighted residual norm after placement.

Pieces are hash-partitioned into groups that are packed independently. Each group follows the length distribution of
the corpus, so the overhead is less than one sequence per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges
from paylens.llm.corpus import (
    WorkerLocal,
    compute_corpus_size,
    select_id_and_text,
    iter_text_chunks,
)
from paylens.llm.tokens import TextEncoder
from paylens.llm.words import TextBuffer, to_column

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_PACKED_SCHEMA = pa.schema(
    [*_PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. ``attention`` is a fraction of the cost of one full-length document.

    ``weights`` are the token, document and attention weights in the residual norm.
    """

    tokens: int = 4_096
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("A sequence must have room for at least one token")

    @property
    def limits(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, int(self.attention * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = 8_192,
) -> DataFrame:
    """Tokenise documents and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one token. A document is split only
    if it does not fit in one sequence. ``ids`` holds little-endian uint32 token ids. Offsets are contiguous from 0.
    Every row is packed, including duplicates and rows with a null id. Pieces of equal length are placed in id order.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    encoder = WorkerLocal(
        docs.sparkSession, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    corpus_size = compute_corpus_size(docs)
    max_length = capacity.longest_piece
    n_groups = max(
        1, math.ceil((corpus_size.rows + corpus_size.bytes / max_length) / group_pieces)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            token_ids, token_counts = encoder.value.encode(chunk["text"])
            token_ids = np.insert(
                token_ids, np.cumsum(token_counts), eos_token_id
            ).astype("<u4", copy=False)
            n_pieces = token_counts // max_length + 1
            row_idx = counts_to_run_ids(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                token_counts[row_idx] + 1 - piece_idx * max_length, max_length
            )
            ids_column = to_column(
                TextBuffer(token_ids.view(np.uint8), 4 * counts_to_offsets(lengths))
            )
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(row_idx),
                    piece_idx,
                    piece_idx * max_length,
                    lengths,
                    ids_column,
                ],
                _PIECE_SCHEMA,
            )

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        sorted_pieces = group.sort_by([("length", "descending"), *tiebreakers])
        sequence_indices, offsets = pack_best_fit(
            sorted_pieces["length"].to_numpy(), capacity
        )
        sequence_ids = sequence_indices * n_groups + group["group"][0].as_py()
        return pa.table(
            [*sorted_pieces.select(_PIECE_SCHEMA.names).columns, sequence_ids, offsets],
            _PACKED_SCHEMA,
        )

    pieces = select_id_and_text(docs).mapInArrow(
        tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA)
    )
    keyed_pieces = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "piece", "ids"), lit(n_groups)).cast("int")
    )
    # One group per task balances the load and keeps workers from writing a large result while input is still pending.
    return (
        keyed_pieces.repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, from_arrow_schema(_PACKED_SCHEMA))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for the attention mask."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("ids")
    layout_columns = (
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids, *layout_columns)
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit in input order and return the sequence index and token offset of each."""
    limits = np.array(capacity.limits)
    scales = np.array(capacity.weights) / limits.astype(float) ** 2
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    n_open = 0
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        candidates = np.flatnonzero(
            (residual[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            best_idx = candidates[
                (
                    scales
                    @ np.square(residual[:, candidates] - demand[:, None], dtype=float)
                ).argmin()
            ]
        else:
            best_idx, n_open = n_open, n_open + 1
        sequence_indices[piece_idx], offsets[piece_idx] = (
            best_idx,
            capacity.tokens - residual[0, best_idx],
        )
        residual[:, best_idx] -= demand
    return sequence_indices, offsets
