"""Near-duplicate document detection and removal using MinHash (see :mod:`paylens.llm.similarity`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from paylens.llm.corpus import (
    select_id_and_text,
    restore_passthrough_columns,
    row_key,
    with_passthrough_columns,
)
from paylens.llm.minhash import MinHash
from paylens.llm.similarity import TILE_BYTES, cluster_similar_texts


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    By default, documents match at a Jaccard similarity of at least 0.8 on five-word shingles. Texts with no words
    never match. Neither do rows with a null id, which are kept with a null component. Duplicate rows get the same
    result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, minhash, tile_bytes).drop("row_key")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep the document with the smallest id in each group, unchanged. Duplicate rows are reduced to one."""
    duplicate_keys = (
        _assign_duplicate_groups(docs, minhash, TILE_BYTES)
        .filter(~col("kept"))
        .select("row_key")
    )
    retained_docs = (
        with_passthrough_columns(docs)
        .select("*", row_key())
        .join(duplicate_keys, "row_key", "left_anti")
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("doc_id"))
    return restore_passthrough_columns(
        retained_docs.withColumn("repeat", row_number).filter(col("repeat") == 1), docs
    )


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None, tile_bytes: int
) -> DataFrame:
    clusters = cluster_similar_texts(
        select_id_and_text(docs).select("*", row_key()),
        minhash or MinHash(),
        tile_bytes=tile_bytes,
    )
    component_id = coalesce("first_doc", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return clusters.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "row_key",
    )
