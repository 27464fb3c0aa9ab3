"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from paylens.llm.corpus import stage
from paylens.llm.skew import with_group_minimum
from paylens.session import BLOCK_ROWS


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column numeric edge list with the smallest reachable id as its ``component``.

    Self-loops, duplicate edges and edges with a null endpoint are ignored. Each step is materialised to shared
    storage, and the edge count never grows. The edges of a high-degree node are never collected in a single task.
    """
    valid = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = stage(
        valid.select(greatest("one", "other"), least("one", "other"))
        .toDF("high", "low")
        .distinct()
    )
    # There are usually far fewer edges than the row count that the session's shuffle partitions are sized for.
    spark = edges.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges.count() / BLOCK_ROWS.of(spark)),
    )
    while _find_unconverged_nodes(edges).coalesce(num_partitions).count():
        for star_step in (_large_star, _small_star):
            edges = stage(star_step(edges).coalesce(num_partitions))
    roots = (
        edges.select(col("low").alias("high"), "low")
        .distinct()
        .coalesce(num_partitions)
    )
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and all its neighbours."""
    symmetric = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    larger = with_group_minimum(symmetric, "node", "neighbour", "smallest").filter(
        col("neighbour") > col("node")
    )
    return larger.select(
        col("neighbour").alias("high"), least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    src = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        with_group_minimum(edges, "high", "low", "smallest")
        .select(src, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree above one. If there are none, every component is a star."""
    endpoints = (
        edges.select("high", lit(True))
        .union(edges.select("low", lit(False)))
        .toDF("node", "is_leaf")
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled")
