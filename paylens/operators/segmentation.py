"""Build recency, frequency and monetary (RFM) profiles, cluster them, and label the clusters with personas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from paylens.functions.numbers import total
from paylens.functions.payments import (
    EDUCATION_DEPARTMENT,
    max_event_time,
    fill_unknown,
)
from paylens.functions.times import elapsed_days
from paylens.operators.blocks import with_position
from paylens.operators.density import MIN_CLUSTER_SIZE, NOISE, with_density_clusters
from paylens.operators.profiling import compute_box_plot_stats
from paylens.session import checkpoint

RFM_METRICS = ("recency_days", "frequency", "monetary")
SCALED_FEATURES = ("z_recency", "z_frequency", "z_monetary", "z_dispute_rate")
NOISE_PERSONA = "Outliers & Noise"


def _weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to the non-null one with the highest count, choosing the smallest on ties."""
    candidate = when(
        col(value_col).isNotNull(), struct((-col(count_col)).alias("rarity"), value_col)
    )
    return fill_unknown(F.min(candidate)[value_col])


def build_rfm_profiles(txns: DataFrame, entity: str = "merchant_id") -> DataFrame:
    """Build one profile per merchant, owner or card. Recency is in whole days before the latest payment in ``txns``."""
    aggregates = {
        "frequency": count("*"),
        "monetary": total("transaction_amount"),
        "total_msc": total("msc"),
        "dispute_count": count("dispute_id"),
    }
    return (
        txns.dropna(subset=[entity])
        .groupBy(entity, col("department").alias("line"))
        .agg(
            F.max("transaction_time").alias("latest"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .groupBy(entity)
        .agg(
            F.max("latest").alias("last_txn_date"),
            _weighted_mode("line", "frequency").alias("primary_department"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
        .select(
            entity,
            "last_txn_date",
            zeroifnull(elapsed_days("last_txn_date", max_event_time(txns))).alias(
                "recency_days"
            ),
            "frequency",
            "monetary",
            "total_msc",
            "dispute_count",
            (col("dispute_count") / col("frequency")).alias("dispute_rate"),
            "primary_department",
        )
    )


def _log_frequency() -> Column:
    return log1p("frequency")


def _log_monetary() -> Column:
    """Log-transform ``monetary``, rounding first so that equal totals match regardless of summation order."""
    return log1p(greatest(F.round("monetary", 8), lit(0.0)))


def with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add ``SCALED_FEATURES`` as z-scores, log-transforming the long-tailed frequency and monetary values first.

    Constant features are set to 0.
    """
    unscaled = [
        col("recency_days"),
        _log_frequency(),
        _log_monetary(),
        col("dispute_rate"),
    ]
    profiles = checkpoint(profiles.withColumns(dict(zip(SCALED_FEATURES, unscaled))))
    feature_stats = profiles.agg(
        *[
            struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in SCALED_FEATURES
        ]
    ).first()
    return profiles.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(SCALED_FEATURES, feature_stats)
        }
    )


def cluster_profiles(profiles: DataFrame, entity: str, **options) -> DataFrame:
    """Add the scaled features, ``core_distance`` and ``cluster``; see :func:`with_density_clusters` for the options."""
    return with_density_clusters(
        with_scaled_features(profiles), entity, SCALED_FEATURES, **options
    )


def adaptive_cluster_size(entity_count: int) -> int:
    """Return a minimum cluster size of 5% of the entities, clamped between 2 and ``MIN_CLUSTER_SIZE``."""
    return min(MIN_CLUSTER_SIZE, max(2, entity_count // 20))


def compute_cluster_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size, unscaled RFM means and most common department, excluding noise."""
    return (
        clustered.filter(col("cluster") != NOISE)
        .groupBy("cluster", "primary_department")
        .agg(
            count("*").alias("rows"), *[F.sum(name).alias(name) for name in RFM_METRICS]
        )
        .groupBy("cluster")
        .agg(
            F.sum("rows").alias("members"),
            *[(F.sum(name) / F.sum("rows")).alias(name) for name in RFM_METRICS],
            _weighted_mode("primary_department", "rows").alias("primary_department"),
        )
    )


def _classify_centroid_persona() -> Column:
    frequency = col("frequency")
    monetary = col("monetary")
    is_education = col("primary_department") == EDUCATION_DEPARTMENT
    # Persona thresholds are checked in order; the first match applies.
    return (
        when((frequency > 10) & (monetary < 5_000), "High-Freq Micro-Transactors")
        .when(is_education & (monetary > 10_000), "Exam-fee Bulk Payers")
        .when(col("recency_days") > 14, "Churn-Risk / Dormant")
        .when(monetary > 50_000, "Whales / VIPs")
        .otherwise(format_string("Standard Cluster %d", "cluster"))
    )


def with_personas(clustered: DataFrame) -> DataFrame:
    """Add a ``persona`` to each member based on its cluster's centroid."""
    clustered = checkpoint(clustered)
    # Checkpoint so this side gets its own shuffle, which Spark needs to split a join skewed by a large cluster.
    personas = checkpoint(
        compute_cluster_centroids(clustered).select(
            "cluster", _classify_centroid_persona().alias("persona")
        )
    )
    labelled = clustered.join(personas, "cluster", "left").fillna(
        {"persona": NOISE_PERSONA}
    )
    return labelled.select(*clustered.columns, "persona")


def summarise_personas(members: DataFrame) -> DataFrame:
    """Compute each persona's member count, average revenue and frequency, and rank by size (``position``)."""
    summary = checkpoint(
        members.groupBy("persona").agg(
            count("*").alias("merchant_count"),
            avg("monetary").alias("avg_revenue"),
            avg("frequency").alias("avg_freq"),
        )
    )
    return with_position(
        summary.withColumn("_size", -col("merchant_count")), ["_size", "persona"]
    ).select(*summary.columns, col("position").cast("int"))


def compute_plot_coordinates(members: DataFrame, entity: str) -> DataFrame:
    """Return each member's 3-D scatter plot coordinates, labelled by persona if available, otherwise by cluster."""
    label = (
        col("persona")
        if "persona" in members.columns
        else col("cluster").cast("string")
    )
    return members.select(
        entity,
        "recency_days",
        _log_frequency().alias("log_frequency"),
        _log_monetary().alias("log_monetary"),
        label.alias("persona"),
    )


def build_segment_profiles(clustered: DataFrame) -> DataFrame:
    """Compute box plot statistics per cluster (including noise) and RFM metric. ``cluster_count`` excludes noise."""
    clustered = checkpoint(clustered.select("cluster", *RFM_METRICS))
    cluster_count = clustered.agg(F.max("cluster") + 1).scalar()
    stats = compute_box_plot_stats(clustered, "cluster", RFM_METRICS)
    return stats.select(
        *stats.columns[:3], cluster_count.alias("cluster_count"), *stats.columns[3:]
    )
