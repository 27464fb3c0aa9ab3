"""Document likelihood scoring under a unigram subword model, marginalised over all segmentations.

No piece spans two words, so a document's lattice is the concatenation of its word lattices, and its log probability
is the sum of theirs. Each distinct word is therefore scored once. A bounded number of the most frequent words are
broadcast; the rest use a shuffle join, which is left with no hot keys.

The vocabulary is fixed. Its scores weight the segmentations of the training words, and the expected piece counts
give the corpus-adapted probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from paylens.llm.arrays import counts_to_offsets, counts_to_run_ids
from paylens.llm.corpus import (
    CHUNK_BYTES,
    WorkerLocal,
    select_id_and_text,
    map_texts,
    stage,
    iter_text_chunks,
)
from paylens.llm.lattice import END, Lattice, Vocabulary
from paylens.llm.words import (
    flatten,
    lower_ascii,
    extract_word_strings,
    split_words,
    word_hashes,
)

_LATTICE_BYTES = 1 << 16
# Per-token metrics that are summed for each document.
_SUM_COLUMNS = ("n_known", "base_score", "score", "vocabulary_score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    smoothing: float = 0.1,
    max_broadcast: int = 2_000_000,
) -> DataFrame:
    """Score every row with models trained on the rows where ``held_out`` is false or null.

    Tokens are the ASCII-lowercased words plus one end-of-text token; null or empty text has only the latter.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and three log10
    probabilities: ``base_score`` under a word-level model with additive ``smoothing``, ``score`` over the subword
    lattice, and ``vocabulary_score`` over the same lattice with the vocabulary's original scores. Training rows are
    not deduplicated. With no training rows, the two lattice scores are equal. At most ``max_broadcast`` words
    are broadcast; this limit does not affect the results.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs, coalesce(held_out, lit(False)).alias("held_out"))
    counts = stage(_word_counts(docs))
    totals = counts.agg(
        F.sum("count"), count_if(col("count") > 0), F.sum("uses")
    ).first()
    train_words, train_types, total_words = (total or 0 for total in totals)
    n_train_docs = docs.where(~col("held_out")).count()
    train_tokens = train_words + n_train_docs
    denominator = train_tokens + smoothing * (train_types + (n_train_docs > 0) + 1)

    broadcast_vocabulary = WorkerLocal(spark, vocabulary)
    adapted_probs = _adapted_probabilities(counts, broadcast_vocabulary, n_train_docs)
    base_score = log10((col("count") + smoothing) / denominator)
    lexicon = _with_lattice_scores(counts, broadcast_vocabulary, adapted_probs)
    lexicon = stage(
        lexicon.withColumns(
            {"n_known": (col("count") > 0).cast("double"), "base_score": base_score}
        )
    )

    # Fewer than max_broadcast words can each exceed 1 / max_broadcast of all occurrences, which bounds the broadcast.
    is_common = col("uses") > max(total_words / max_broadcast, 4)
    common_scores = lexicon.where(is_common).select("key", *_SUM_COLUMNS).toArrow()
    partial_scores = stage(
        _sum_common_words(
            docs, WorkerLocal(spark, common_scores.to_pandas().set_index("key"))
        )
    )
    rare_scores = partial_scores.select("row", explode("rare").alias("key")).join(
        lexicon.where(~is_common), "key"
    )
    rare_scores = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )

    end_probs = (
        (n_train_docs + smoothing) / denominator,
        adapted_probs[END],
        vocabulary.probabilities[END],
    )
    end_scores = dict(
        zip(_SUM_COLUMNS, (float(n_train_docs > 0), *map(math.log10, end_probs)))
    )
    sums = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) + end_scores[name]
        for name in _SUM_COLUMNS
    }
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        sums["n_known"].cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        *(sums[name].alias(name) for name in _SUM_COLUMNS[1:]),
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct word as ``text``, with its frequency in training (``count``) and overall (``uses``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
            texts = lower_ascii(flatten(chunk["text"]))
            words = split_words(texts)
            word_ids, unique_hashes = pd.factorize(word_hashes(texts, words))
            unique_indices = np.empty(len(unique_hashes), np.int64)
            unique_indices[word_ids] = np.arange(len(word_ids))
            is_train = np.repeat(
                ~chunk["held_out"].to_numpy(zero_copy_only=False), np.diff(words.bounds)
            )
            counts = (
                np.bincount(ids, minlength=len(unique_hashes))
                for ids in (word_ids[is_train], word_ids)
            )
            yield pa.record_batch(
                [extract_word_strings(texts, words, unique_indices), *counts],
                ["text", "count", "uses"],
            )

    partial_counts = docs.select("text", "held_out").mapInArrow(
        count_words, "text string, count long, uses long"
    )
    return partial_counts.groupBy("text").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _adapted_probabilities(
    counts: DataFrame, vocabulary: WorkerLocal[Vocabulary], n_train_docs: int
) -> np.ndarray:
    """Estimate piece probabilities from expected training counts.

    The vocabulary's original probabilities act as a prior averaging one pseudocount per piece.
    """

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_probs = np.log(vocabulary.value.probabilities)
        piece_counts = np.zeros(len(log_probs))
        for chunk in iter_text_chunks(batches, _LATTICE_BYTES):
            lattice = Lattice(vocabulary.value, flatten(chunk["text"]))
            piece_counts += lattice.expected_counts(
                log_probs, chunk["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = counts.where(col("count") > 0).mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    expected_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    weights = vocabulary.value.probabilities * len(vocabulary.value.pieces)
    weights[expected_counts["piece"].to_numpy()] += expected_counts["uses"].to_numpy()
    weights[END] += n_train_docs
    return weights / weights.sum()


def _with_lattice_scores(
    counts: DataFrame, vocabulary: WorkerLocal[Vocabulary], adapted_probs: np.ndarray
) -> DataFrame:
    def score_words(chunk: pa.RecordBatch) -> dict:
        texts = flatten(chunk["text"])
        lattice = Lattice(vocabulary.value, texts)
        return {
            "key": word_hashes(texts, split_words(texts)).view(np.int64),
            "score": lattice.log_marginals(np.log(adapted_probs)) / math.log(10),
            "vocabulary_score": lattice.log_marginals(
                np.log(vocabulary.value.probabilities)
            )
            / math.log(10),
        }

    schema = pa.schema(
        [
            ("key", pa.int64()),
            ("score", pa.float64()),
            ("vocabulary_score", pa.float64()),
        ]
    )
    return map_texts(counts, score_words, schema, _LATTICE_BYTES)


def _sum_common_words(docs: DataFrame, lookup: WorkerLocal[pd.DataFrame]) -> DataFrame:
    """Assign row ids, sum each row's common-word scores, and collect the remaining word keys in ``rare``."""

    def sum_scores(chunk: pa.RecordBatch) -> dict:
        texts = lower_ascii(flatten(chunk["text"]))
        words = split_words(texts)
        keys = word_hashes(texts, words).view(np.int64)
        n_words = np.diff(words.bounds)
        indices = lookup.value.index.get_indexer(keys)
        is_rare = indices < 0
        rows, indices = counts_to_run_ids(n_words)[~is_rare], indices[~is_rare]
        sums = {
            name: np.bincount(
                rows, lookup.value[name].to_numpy()[indices], len(n_words)
            )
            for name in _SUM_COLUMNS
        }
        rare_keys = pa.ListArray.from_arrays(
            counts_to_offsets(is_rare)[words.bounds].astype(np.int32), keys[is_rare]
        )
        return {"n_tokens": n_words + 1, "rare": rare_keys, **sums}

    schema = pa.schema(
        {
            "n_tokens": pa.int64(),
            "rare": pa.list_(pa.int64()),
            **dict.fromkeys(_SUM_COLUMNS, pa.float64()),
        }
    )
    return map_texts(docs, sum_scores, schema).withColumn(
        "row", monotonically_increasing_id()
    )
