"""Near-duplicate text clustering with MinHash LSH banding, without materializing each bucket's candidate pairs.

1. Texts with identical shingle sets are deduplicated into one node.
2. The smallest node of each band bucket is its *hub*. All nodes that share a bucket with one hub form its
   *neighbourhood*, so every candidate pair appears together in some neighbourhood.
3. Each neighbourhood is partitioned into tiles of bounded size, with the hub replicated to each. A tile compares
   signatures, verifies matches on the full shingle sets, and returns only a spanning forest of its edges.
4. Connected components merge the forests, which resolves a very large group of near-duplicates in linear time.
5. In a partitioned neighbourhood, members outside the largest component are compared with all others in additional
   tiles, so no bucket is capped and no edge is lost. The cost is their count times the size of the neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from paylens.llm.arrays import mark_run_starts
from paylens.llm.components import connected_components
from paylens.llm.corpus import (
    map_texts,
    get_shuffle_partitions,
    stage,
    iter_text_chunks,
)
from paylens.llm.minhash import SKETCH_SCHEMA, MinHash, build_shingle_sets
from paylens.llm.skew import join_salted, collect_salts, with_group_minimum
from paylens.llm.words import flatten

TILE_BYTES = 2 << 20

_MEMBER_OVERHEAD = 1_024


def cluster_similar_texts(
    df: DataFrame, scheme: MinHash, min_words: int = 1, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and ``first_doc``, the smallest ``doc_id`` in the text's cluster.

    The columns other than ``text`` must uniquely identify it. Texts shorter than ``min_words`` or with a null
    ``doc_id`` are not clustered, and their ``first_doc`` is null.
    """
    key_cols = ["doc_id", *df.drop("doc_id", "text").columns]
    sketches = map_texts(
        df, lambda chunk: scheme.sketch(chunk["text"], min_words), SKETCH_SCHEMA
    )
    digest = when(col("doc_id").isNotNull(), col("digest"))
    sketches = stage(
        sketches.withColumns({"digest": digest, "node": monotonically_increasing_id()})
    )

    representative = F.min(struct(*key_cols, "node", "signature")).alias("first")
    nodes = (
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(representative, collect_salts("node"))
    )
    nodes = stage(nodes.select("digest", "salts", "first.*"))

    bands = nodes.select(
        "node", explode(scheme.band_keys(col("signature"))).alias("band")
    )
    candidates = with_group_minimum(bands, "band", "node", "hub", shared_only=True)
    neighbours = stage(candidates.select("hub", "node").distinct())
    members = stage(
        neighbours.join(nodes, "node")
        .join(df, key_cols)
        .select("hub", "node", "signature", "text")
    )
    components = _find_components(members, scheme, tile_bytes).join(
        nodes.select("node", "doc_id"), "node"
    )

    linked_nodes = with_group_minimum(components, "component", "doc_id", "first_doc")
    clusters = nodes.join(linked_nodes.select("node", "first_doc"), "node", "left")
    clusters = clusters.select(
        "digest", "salts", coalesce("first_doc", "doc_id").alias("first_doc")
    )
    return join_salted(sketches, clusters, "digest", "node", "left").select(
        *key_cols, "n_shingles", "first_doc"
    )


def _find_components(members: DataFrame, scheme: MinHash, tile_bytes: int) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a verified edge."""
    sizes = members.groupBy("hub").agg(
        _partition_count(lit(True), tile_bytes).alias("parts"), collect_salts("node")
    )
    large_hubs = stage(sizes.filter(col("parts") > 1))
    members = join_salted(members, large_hubs, "hub", "node", "left").fillna(
        {"parts": 1}
    )
    all_partitions = sequence(lit(0), col("parts") - 1)
    own_partition = array(_assign_partition("parts"))
    tiles = when(col("node") == col("hub"), all_partitions).otherwise(own_partition)
    components = connected_components(
        _link_tiles(members.withColumn("label", col("node")), tiles, scheme)
    )
    if large_hubs.isEmpty():
        return components
    split_members = members.filter(col("parts") > 1).join(components, "node", "left")
    labelled = stage(split_members.withColumn("label", coalesce("component", "node")))
    merged = connected_components(_find_cross_tile_edges(labelled, scheme, tile_bytes))
    relabelled = components.join(
        merged.toDF("component", "joined"), "component", "left"
    )
    return (
        relabelled.select("node", coalesce("joined", "component").alias("component"))
        .union(merged)
        .distinct()
    )


def _find_cross_tile_edges(
    members: DataFrame, scheme: MinHash, tile_bytes: int
) -> DataFrame:
    """Compare members outside their neighbourhood's largest component with each other and with the rest.

    These minority members take the first ``loose`` partitions, and the rest the next ``settled``. Each tile pairs two.
    """
    label_counts = members.groupBy("hub", "label").agg(
        count("*").alias("size"), collect_salts("node")
    )
    dominant_label = F.max(struct("size", "label"))["label"].alias("commonest")
    hubs = label_counts.groupBy("hub").agg(
        dominant_label, bit_or("salts").alias("salts")
    )
    members = join_salted(members, hubs, "hub", "node")
    is_minority = col("label") != col("commonest")
    minority_parts = _partition_count(is_minority, tile_bytes // 2).alias("loose")
    dominant_parts = _partition_count(~is_minority, tile_bytes // 2).alias("settled")
    sizes = (
        members.groupBy("hub")
        .agg(minority_parts, dominant_parts, collect_salts("node"))
        .filter(col("loose") > 0)
    )
    part = when(is_minority, _assign_partition("loose")).otherwise(
        col("loose") + _assign_partition("settled")
    )
    paired_parts = sequence(
        lit(0), col("loose") + when(is_minority, col("settled")).otherwise(0) - 1
    )
    tiles = transform(
        paired_parts,
        lambda other: greatest(part, other) * col("loose") + least(part, other),
    )
    return _link_tiles(join_salted(members, sizes, "hub", "node"), tiles, scheme)


def _partition_count(condition: Column, partition_bytes: int) -> Column:
    """Count the partitions needed for members matching ``condition``, capping each text's size at one partition."""
    member_bytes = least(octet_length("text") + _MEMBER_OVERHEAD, lit(partition_bytes))
    return ceil(F.sum(when(condition, member_bytes).otherwise(0)) / partition_bytes)


def _assign_partition(parts: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(parts))


def _link_tiles(members: DataFrame, tiles: Column, scheme: MinHash) -> DataFrame:
    """Replicate each member to its ``tiles`` and return edges between the labels merged within each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in _iter_tile_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], scheme.shingle_words)
            signatures = (
                flatten(batch["signature"]).data.view("<u2").reshape(batch.num_rows, -1)
            )
            labels = batch["label"].to_numpy().copy()
            for start, stop in pairwise(tile_offsets):
                scheme.link(
                    labels[start:stop], signatures[start:stop], shingle_sets, start
                )
            edges = pa.record_batch({"label": batch["label"], "joined": labels})
            yield edges.filter(pc.not_equal(edges["label"], edges["joined"]))

    tiled_df = members.select(
        "hub", explode(tiles).alias("tile"), "node", "label", "signature", "text"
    )
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(members.sparkSession), "hub", "tile"
    ).dropDuplicates(["hub", "tile", "node"])
    return partitioned_df.sortWithinPartitions("hub", "tile", "node").mapInArrow(
        find_edges, "label long, joined long"
    )


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Regroup sorted rows into batches of complete tiles, yielding each batch with its tile offsets."""
    pending = None
    for chunk in iter_text_chunks(batches):
        batch = chunk if pending is None else pa.concat_batches([pending, chunk])
        starts = np.flatnonzero(
            mark_run_starts(batch["hub"].to_numpy())
            | mark_run_starts(batch["tile"].to_numpy())
        ).tolist()
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        pending = batch.slice(starts[-1])
    if pending is not None:
        yield pending, [0, pending.num_rows]
