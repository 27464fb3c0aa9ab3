"""Remove paragraphs that are near-duplicates of a paragraph in an earlier document.

Each line of a text is treated as a paragraph. MinHash bands are tuned for recall; candidate pairs are joined and
verified by exact Jaccard similarity, and each connected component is kept only in its first document.

Banding cannot detect a passage copied into the middle of a paragraph or across two, because the full paragraphs remain
dissimilar. An exact-match pass (:mod:`paylens.llm.passages`) catches these verbatim passages.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    octet_length,
    posexplode,
    size,
    split,
)

from paylens.llm.corpus import (
    select_id_and_text,
    map_texts,
    restore_passthrough_columns,
    stage,
    with_passthrough_columns,
)
from paylens.llm.minhash import MinHash
from paylens.llm.passages import find_duplicate_windows, text_variant_hash
from paylens.llm.similarity import cluster_similar_texts
from paylens.llm.words import (
    SPANS_TYPE,
    remove_spans,
    flatten,
    split_lines,
    split_words,
)

MIN_WORDS = 50

_RESULT_SCHEMA = pa.schema(
    [("n_paragraphs_removed", pa.int64()), ("spans", SPANS_TYPE), ("text", pa.string())]
)


def find_duplicate_paragraphs(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash | None = None
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``line`` for each paragraph whose component has an earlier ``first_doc``."""
    lines = select_id_and_text(docs).select("*", text_variant_hash())
    lines = lines.select(
        "doc_id", "variant", posexplode(split("text", "\n")).alias("line", "text")
    )
    meets_min_length = octet_length("text") >= 2 * min_words - 1
    clusters = cluster_similar_texts(
        lines.filter(meets_min_length),
        minhash or MinHash(hashes=64, miss_rate=1e-3),
        min_words,
    )
    return clusters.filter(col("first_doc") < col("doc_id")).drop("n_shingles")


def deduplicate_paragraphs(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs_removed``, the removed byte ``spans`` and the remaining ``text`` per row.

    Only paragraphs and passages of at least ``min_words`` words are removed. By default, paragraphs match at a Jaccard
    similarity of 0.8 on five-word shingles. Whitespace around a removed span is preserved, as are duplicates within
    one document or between rows with the same id. Rows with a null id are not matched, and null texts stay null.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _remove_duplicate_spans(select_id_and_text(docs), min_words, minhash)


def drop_duplicate_paragraphs(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash | None = None
) -> DataFrame:
    """Remove duplicate paragraphs and passages, dropping documents that lose all their words."""
    deduplicated = _remove_duplicate_spans(
        with_passthrough_columns(docs), min_words, minhash
    )
    return restore_passthrough_columns(
        deduplicated.filter((size("spans") == 0) | col("text").rlike(r"\S")),
        docs,
        rewritten=True,
    )


def _remove_duplicate_spans(
    docs: DataFrame, min_words: int, minhash: MinHash | None
) -> DataFrame:
    join_keys = ["doc_id", "variant"]
    duplicate_passages = stage(find_duplicate_windows(docs, min_words))
    duplicate_paragraphs = (
        find_duplicate_paragraphs(docs, min_words, minhash)
        .groupBy(*join_keys)
        .agg(collect_set("line").alias("lines"))
    )
    annotated_docs = (
        docs.select("*", text_variant_hash())
        .join(duplicate_paragraphs, join_keys, "left")
        .join(duplicate_passages, join_keys, "left")
    )
    return map_texts(
        annotated_docs, partial(_deduplicate_chunk, min_words=min_words), _RESULT_SCHEMA
    ).drop("variant", "lines", "words")


def _deduplicate_chunk(chunk: pa.RecordBatch, min_words: int) -> dict:
    texts = flatten(chunk["text"])
    lines = split_lines(texts)
    words = split_words(texts)
    n_lines, n_windows = (
        pc.list_value_length(chunk[name]).fill_null(0).to_numpy()
        for name in ("lines", "words")
    )
    line_indices = (
        np.repeat(lines.bounds[:-1], n_lines) + chunk["lines"].flatten().to_numpy()
    )
    word_indices = (
        np.repeat(words.bounds[:-1], n_windows) + chunk["words"].flatten().to_numpy()
    )
    starts = np.concatenate([lines.starts[line_indices], words.starts[word_indices]])
    stops = np.concatenate(
        [lines.stops[line_indices], words.stops[word_indices + min_words - 1]]
    )
    spans, remaining_bytes = remove_spans(texts, starts, stops)
    text = pc.if_else(chunk["text"].is_valid(), remaining_bytes.view(pa.string()), None)
    return {"n_paragraphs_removed": n_lines, "spans": spans, "text": text}
