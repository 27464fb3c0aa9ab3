"""Benchmark contamination detection using size-partitioned MinHash containment search in pure Spark SQL.

Jaccard signatures cannot detect a short item in a long document, so the search is asymmetric: only items are reduced
to their smallest shingle hashes, and the fraction of those hashes found in a document estimates the containment.

Items are partitioned by size, in powers of two. A document that contains an item at threshold t is missing at most
(1 - t) of its shingles, so each partition keeps a few more hashes than that fraction of its maximum size. This
prunes incidental overlaps without false negatives. Candidates are then verified against the exact shingle text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paylens.functions.binding import chain_expressions
from paylens.llm.corpus import (
    select_id_and_text,
    restore_passthrough_columns,
    row_key,
    stage,
    with_passthrough_columns,
)

# Each index row holds five numbers, so this many rows take about 100 MB as a hash table.
MAX_BROADCAST_MINIMA = 1_000_000

_EXTRA_MINIMA = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_broadcast: int = MAX_BROADCAST_MINIMA,
) -> DataFrame:
    """Return document-item pairs where the document contains at least ``percent`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``containment`` and the document's
    ``row_key``. Words are case-insensitive alphanumeric runs. Null items and items shorter than one shingle provide
    too little evidence and never match. Duplicate rows on either side count once, and null ids are preserved.
    An index with more than ``max_broadcast`` rows uses a shuffle join, with the same result.
    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    items = benchmark.select(col("item_id"), col("text").cast("string")).distinct()
    items = items.select(
        "item_id",
        "text",
        array_distinct(_shingles(shingle_words, _join_words)).alias("shingles"),
    )
    items = stage(
        items.withColumns(
            {"item": monotonically_increasing_id(), "size": F.size("shingles")}
        )
    )
    items = items.filter(col("size") > 0)
    docs = select_id_and_text(docs).select(row_key(), "text")
    candidates = stage(
        _candidates(
            docs,
            stage(_build_benchmark_index(items, shingle_words, percent)),
            shingle_words,
            max_broadcast,
        )
    )

    candidate_docs = docs.join(
        candidates.select("row_key"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    doc_shingles = candidate_docs.select(
        "row_key",
        explode(array_distinct(_shingles(shingle_words, _join_words))).alias("shingle"),
    )
    item_shingles = items.select(
        "item", "item_id", "size", explode("shingles").alias("shingle")
    )
    overlap_counts = (
        doc_shingles.join(item_shingles, "shingle")
        .groupBy("row_key", "item", "item_id", "size")
        .count()
    )
    verified_pairs = overlap_counts.filter(100 * col("count") >= percent * col("size"))
    leaks = verified_pairs.join(candidates, ["row_key", "item"], "left_semi")
    return leaks.select(
        "row_key.doc_id",
        "item_id",
        (col("count") / col("size")).alias("containment"),
        "row_key",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and its top match's ``containment`` and ``item_id``.

    Ties in containment are broken by the smallest item id. Clean documents have containment 0 and a null item id.
    """
    top_item_id = F.min(struct((-col("containment")).alias("order"), "item_id"))[
        "item_id"
    ].alias("item_id")
    leaks = find_leaks(docs, benchmark, **search_options).groupBy("row_key")
    leaks = leaks.agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        top_item_id,
    )
    joined = (
        select_id_and_text(docs)
        .select("doc_id", row_key())
        .join(leaks, "row_key", "left")
    )
    joined = joined.fillna(0, ["n_items", "containment"])
    return joined.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop documents that contain a benchmark item and return the rest unchanged."""
    contaminated_keys = stage(
        find_leaks(docs, benchmark, **search_options).select("row_key").distinct()
    )
    return restore_passthrough_columns(
        with_passthrough_columns(docs)
        .select("*", row_key())
        .join(contaminated_keys, "row_key", "left_anti"),
        docs,
    )


def _build_benchmark_index(
    items: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return one row per item and signature hash, with the minimum hit and shingle counts for a candidate document."""
    size = col("size").cast("long")
    size_upper_bound = F.pow(lit(2), ceil(log2(size)))
    signature_length = (
        floor(size_upper_bound * (100 - percent) / 100) + _EXTRA_MINIMA
    ).cast("int")
    max_missing = floor(size * (100 - percent) / 100)
    hashes = sort_array(array_distinct(_shingles(shingle_words, xxhash64)))
    signatures = items.select(
        "item", "size", F.slice(hashes, 1, signature_length).alias("signature")
    )
    thresholds = (
        (F.size("signature") - max_missing).alias("min_hits"),
        (size - max_missing).alias("min_shingles"),
    )
    return signatures.select("item", *thresholds, explode("signature").alias("minimum"))


def _candidates(
    docs: DataFrame, index: DataFrame, shingle_words: int, max_broadcast: int
) -> DataFrame:
    hashed = docs.select("row_key", _shingles(shingle_words, xxhash64).alias("hashes"))
    # The coalesced size and the outer explode stop Spark from inferring a filter, which would hash every text twice.
    with_counts = hashed.select(
        "*", coalesce(F.size("hashes"), lit(0)).alias("n_shingles")
    )
    probes = with_counts.select(
        "row_key", "n_shingles", explode_outer("hashes").alias("minimum")
    )
    hits = probes.join(
        broadcast(index) if index.count() <= max_broadcast else index.hint("merge"),
        "minimum",
    )
    hits = hits.filter(col("n_shingles") >= col("min_shingles"))
    hit_counts = hits.groupBy("row_key", "item", "min_hits").agg(
        count_distinct("minimum").alias("hits")
    )
    return hit_counts.filter(col("hits") >= col("min_hits")).select("row_key", "item")


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingles(width: int, combine_fn: Callable[..., Column]) -> Column:
    """Apply ``combine_fn`` to each sliding window of ``width`` words in ``text``."""

    def map_windows(words: Column) -> Column:
        starts = when(F.size(words) >= width, sequence(lit(0), F.size(words) - width))
        starts = coalesce(starts, array().cast("array<int>"))
        return transform(
            starts,
            lambda start: combine_fn(
                *(get(words, start + offset) for offset in range(width))
            ),
        )

    return chain_expressions(
        array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), ""), map_windows
    )
