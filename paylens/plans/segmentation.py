"""Segmentation jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround

from paylens.operators.chronology import take_earliest
from paylens.operators.segmentation import (
    adaptive_cluster_size,
    compute_cluster_centroids,
    cluster_profiles,
    summarise_personas,
    compute_plot_coordinates,
    build_rfm_profiles,
    with_personas,
)
from paylens.session import checkpoint, run_concurrently
from paylens.sources.storage import publish
from paylens.sources.transactions import load_transactions

logger = logging.getLogger(__name__)

MIN_ENTITIES = 5


def segment(txns: DataFrame, entity: str = "terminal_owner") -> DataFrame:
    """Cluster entities by RFM profile and assign personas. Returns no rows below five entities (too few to segment)."""
    profiles = checkpoint(build_rfm_profiles(txns, entity))
    entity_count = profiles.count()
    if entity_count < MIN_ENTITIES:
        logger.warning("Only %d values of %s; nothing to segment", entity_count, entity)
        profiles = profiles.limit(0)
    return with_personas(
        cluster_profiles(
            profiles, entity, min_cluster_size=adaptive_cluster_size(entity_count)
        )
    )


def publish_segments(
    txns: DataFrame, output_dir: str, entity: str = "terminal_owner"
) -> DataFrame:
    """Write the ``members``, ``centroids``, ``personas`` and plot ``coordinates`` tables, and return the members."""
    members = publish(segment(txns, entity), output_dir, "members")
    rounded_columns = {name: bround(name, 2) for name in ("avg_revenue", "avg_freq")}
    run_concurrently(
        txns.sparkSession,
        lambda: publish(compute_cluster_centroids(members), output_dir, "centroids"),
        lambda: publish(
            summarise_personas(members).withColumns(rounded_columns),
            output_dir,
            "personas",
        ),
        lambda: publish(
            compute_plot_coordinates(members, entity), output_dir, "coordinates"
        ),
    )
    return members


def run_segmentation(
    spark: SparkSession, input_path: str, output_dir: str, limit: int | None = None
) -> DataFrame:
    """Run :func:`publish_segments` for the terminal owners in a payment file, or in its earliest ``limit`` rows."""
    return publish_segments(
        take_earliest(load_transactions(spark, input_path), limit), output_dir
    )


def segment_on_grid(
    txns: DataFrame, entity: str = "pan", resolution: float = 0.001
) -> DataFrame:
    """Assign personas to a large population, such as cardholders, by exact clustering of profiles snapped to a grid.

    ``resolution`` is the grid step in standard deviations. The cost scales with the number of occupied grid points
    rather than the number of entities, and no parameter depends on the table size.
    """
    return with_personas(
        cluster_profiles(
            checkpoint(build_rfm_profiles(txns, entity)), entity, resolution=resolution
        )
    )
