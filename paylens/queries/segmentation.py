"""RFM profiles, density-based clusters and personas for merchants, terminal owners and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import segmentation
from paylens.operators.segmentation import RFM_METRICS, SCALED_FEATURES
from paylens.plans.segmentation import run_segmentation, segment_on_grid
from paylens.session import scratch_folder
from paylens.sources.catalog import input_path, read_payments

_MEMBER_COLUMNS = (
    *RFM_METRICS,
    "dispute_rate",
    "primary_department",
    "cluster",
    "persona",
)


def merchant_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's recency, frequency, monetary value, charges, disputes and primary department."""
    return segmentation.build_rfm_profiles(
        read_payments(spark, data_dir), "merchant_id"
    )


def card_rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's RFM profile with its four standardised clustering features."""
    profile_columns = ["pan", *RFM_METRICS, "dispute_rate"]
    profiles = segmentation.build_rfm_profiles(
        read_payments(spark, data_dir), "pan"
    ).select(*profile_columns)
    return segmentation.with_scaled_features(profiles).select(
        *profile_columns, *SCALED_FEATURES
    )


def _clustered_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.cluster_profiles(merchant_rfm(spark, data_dir), "merchant_id")


def merchant_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's label from exact density-based clustering, or -1 for an outlier."""
    return _clustered_merchants(spark, data_dir).select(
        "merchant_id", "core_distance", "cluster"
    )


def merchant_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each merchant cluster and box plot statistics for its RFM metrics."""
    return segmentation.build_segment_profiles(_clustered_merchants(spark, data_dir))


def merchant_cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant cluster's mean metrics and most common department, which determine its persona."""
    return segmentation.compute_cluster_centroids(_clustered_merchants(spark, data_dir))


def merchant_persona_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant personas by size, with their mean revenue and frequency."""
    return segmentation.summarise_personas(
        segmentation.with_personas(_clustered_merchants(spark, data_dir))
    )


def merchant_cluster_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's coordinates and persona for the 3-D segment scatter plot."""
    members = segmentation.with_personas(_clustered_merchants(spark, data_dir))
    return segmentation.compute_plot_coordinates(members, "merchant_id")


def owner_segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each terminal owner's profile, cluster and persona."""
    members = run_segmentation(
        spark, input_path(data_dir, "card_txns"), scratch_folder(spark, "segments")
    )
    return members.select("terminal_owner", *_MEMBER_COLUMNS)


def card_segmentation_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's profile, cluster and persona using approximate grid-based clustering."""
    return segment_on_grid(read_payments(spark, data_dir)).select(
        "pan", *_MEMBER_COLUMNS
    )
