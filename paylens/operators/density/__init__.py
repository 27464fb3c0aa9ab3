"""Exact density-based clustering (HDBSCAN) on Spark.

``cells`` partitions the feature space, ``graph`` computes core distances and a sparse graph with the same
connectivity as the complete graph at every distance, and ``hierarchy`` extracts the clusters from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, rint, zeroifnull

from paylens.operators.blocks import with_position
from paylens.operators.density.cells import assign_cells
from paylens.operators.density.graph import build_reachability_graph
from paylens.operators.density.hierarchy import label_points
from paylens.session import checkpoint

NOISE = -1
MIN_CLUSTER_SIZE = 5


def with_density_clusters(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    min_cluster_size: int = MIN_CLUSTER_SIZE,
    neighbours: int | None = None,
    resolution: float = 0.0,
) -> DataFrame:
    """Add ``core_distance`` and ``cluster``: ``NOISE``, or a 0-based ID ordered by each cluster's smallest ``key``.

    The core distance is the distance to the ``neighbours``-th nearest other row; ``neighbours`` defaults to
    ``min_cluster_size``. With too few rows, it is null and all rows are noise. Clusters are selected by excess
    of mass; ties favour the parent, and the whole dataset is never returned as a single cluster.

    Rows with identical features are deduplicated into one weighted point. A nonzero ``resolution`` first snaps
    the features to a grid of that step and acts as a minimum distance, trading exactness for far fewer points.
    """
    if min_cluster_size < 2:
        raise ValueError("A cluster has at least two members")
    neighbours = neighbours or min_cluster_size
    coords = [
        rint(col(name) / resolution) * resolution if resolution else col(name)
        for name in features
    ]
    rows = checkpoint(rows.withColumn("place", array(*coords).cast("array<double>")))
    points = checkpoint(
        rows.groupBy("place").agg(
            count("*").alias("weight"), F.min(key).alias("first_key")
        )
    )
    point_count, row_count = points.agg(count("*"), zeroifnull(F.sum("weight"))).first()
    if row_count <= neighbours:
        return rows.drop("place").withColumns(
            {"core_distance": lit(None).cast("double"), "cluster": lit(NOISE)}
        )

    points = assign_cells(points, point_count)
    core_distances, edges = build_reachability_graph(points, neighbours, resolution)
    labelled_points = checkpoint(
        points.join(label_points(core_distances, edges, min_cluster_size), "point")
    )
    min_keys = (
        labelled_points.dropna(subset=["label"])
        .groupBy("label")
        .agg(F.min("first_key").alias("first_key"))
    )
    cluster_ranks = with_position(min_keys, ["first_key"]).select("label", "position")
    clusters = labelled_points.join(cluster_ranks, "label", "left").select(
        "place",
        col("core").alias("core_distance"),
        coalesce(col("position") - 1, lit(NOISE)).cast("int").alias("cluster"),
    )
    return rows.join(clusters, "place").drop("place")
