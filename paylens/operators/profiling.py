"""Data profiling for exploratory charts: null counts, histograms, top values, correlations and box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    create_map,
    desc,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    log10,
    row_number,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paylens.functions.numbers import safe_divide, zero_below
from paylens.functions.times import MICROS_PER_SECOND, micros_between
from paylens.operators.quantiles import interpolated_quantile, rank_values
from paylens.session import checkpoint

BINS = 50
WHISKER_IQR_MULTIPLIER = 1.5


def profile_columns(txns: DataFrame) -> DataFrame:
    """Return null statistics per column, with the table's dimensions and time span repeated on every row."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(txns[name].isNull()).alias("null_count"),
        )
        for name in txns.columns
    ]
    summary_df = txns.agg(
        array(*null_counts).alias("missing"),
        count("*").alias("row_count"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )
    return summary_df.select("*", inline("missing")).select(
        "column_name",
        "null_count",
        safe_divide("null_count", "row_count").alias("null_share"),
        "row_count",
        lit(len(txns.columns)).alias("column_count"),
        "first_time",
        "last_time",
        (micros_between("first_time", "last_time") / MICROS_PER_SECOND).alias(
            "span_seconds"
        ),
    )


def get_top_values(
    df: DataFrame, column: str = "terminal_owner", top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent values of a column, with their share of non-null rows."""
    sort_order = [desc("txn_count"), asc(column)]
    counts_df = (
        df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("txn_count"))
    )
    return (
        counts_df.orderBy(*sort_order)
        .limit(top_n)
        .select(
            column,
            row_number().over(Window.orderBy(*sort_order)).alias("position"),
            "txn_count",
            (col("txn_count") / counts_df.agg(F.sum("txn_count")).scalar()).alias(
                "share"
            ),
        )
    )


def _bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the 1-based equal-width bin index. Bins include their lower edge; the last includes both edges."""
    if high <= low:
        return lit(1)
    return least(
        floor((value - low) * num_bins / (high - low)) + 1, lit(num_bins)
    ).cast("int")


def _bin_edge(edge_index: Column, low: float, high: float, num_bins: int) -> Column:
    return when(edge_index == num_bins, high).otherwise(
        low + edge_index * ((high - low) / num_bins)
    )


def amount_histogram(txns: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Compute a log-scale histogram of positive amounts, with a Gaussian kernel density estimate of their log10.

    The bandwidth follows Scott's rule. The result is empty if there are fewer than two distinct positive amounts.
    """
    log_amounts_df = txns.filter(col("transaction_amount") > 0).select(
        log10("transaction_amount").alias("x")
    )
    row_count, low, high, stddev = log_amounts_df.agg(
        count("x"), F.min("x"), F.max("x"), stddev_samp("x")
    ).first()
    if low == high:
        log_amounts_df = log_amounts_df.limit(0)
        row_count = 1
        low = 0.0
        high = 1.0
        stddev = 1.0
    bandwidth = stddev * row_count**-0.2

    x = col("x")
    bin_index = col("bin")
    frequency = col("count")
    offset = (x - _bin_edge(bin_index - 0.5, low, high, num_bins)) / bandwidth
    density = F.sum(frequency * exp(-offset * offset / 2)) / (
        row_count * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        log_amounts_df.groupBy("x")
        .count()
        .withColumn("bin", explode(sequence(lit(1), lit(num_bins))))
        .groupBy("bin")
        .agg(
            F.pow(10.0, _bin_edge(bin_index - 1, low, high, num_bins)).alias("bin_low"),
            F.pow(10.0, _bin_edge(bin_index, low, high, num_bins)).alias("bin_high"),
            F.sum(
                when(
                    _bin_index(x, low, high, num_bins) == bin_index, frequency
                ).otherwise(0)
            ).alias("txn_count"),
            zero_below(density, 1e-12).alias("density"),
        )
    )


def compute_risk_histogram(scored_df: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Count payments per risk score bin and ``is_flagged``, including empty bins. Scans ``scored_df`` twice."""
    row_count, rule_flagged_count, low, high = scored_df.agg(
        count("*"),
        count_if("rule_flagged"),
        zeroifnull(F.min("risk_score")),
        zeroifnull(F.max("risk_score")),
    ).first()
    all_bins_df = scored_df.sparkSession.range(
        1, num_bins + 1 if row_count else 1
    ).select(
        col("id").cast("int").alias("bin"),
        explode(lit([False, True])).alias("is_flagged"),
    )
    binned_df = scored_df.select(
        _bin_index(col("risk_score"), low, high, num_bins).alias("bin"),
        "is_flagged",
        "risk_score",
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("bin", "is_flagged")
        .agg(
            _bin_edge(col("bin") - 1, low, high, num_bins).alias("bin_low"),
            _bin_edge(col("bin"), low, high, num_bins).alias("bin_high"),
            count("risk_score").alias("txn_count"),
            lit(row_count).cast("long").alias("evaluated"),
            lit(rule_flagged_count).cast("long").alias("rule_flagged"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns; null if either column is constant."""
    value_map = create_map(
        *[expr for name in columns for expr in (lit(name), col(name).cast("double"))]
    )
    # Append an all-null row so every pair appears even for empty input. It does not affect the coefficients.
    padded_df = df.select(*columns).unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        padded_df.select(value_map.alias("values"))
        .select("values", explode("values").alias("feature_a", "a"))
        .select("feature_a", "a", explode("values").alias("feature_b", "b"))
        .groupBy("feature_a", "feature_b")
        .agg(when(both_vary, zero_below(coefficient, 1e-9)).alias("correlation"))
    )


def compute_box_plot_stats(
    df: DataFrame, key: str, metrics: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, exact quartiles, whiskers and outlier count per key and metric."""
    group_cols = [key, "metric"]
    value = col("value")
    numeric_df = df.select(key, *[col(name).cast("double") for name in metrics])
    unpivoted_df = numeric_df.unpivot(key, list(metrics), "metric", "value").dropna()
    quartiles_df = (
        rank_values(unpivoted_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *[
                interpolated_quantile(p).alias(name)
                for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
            ]
        )
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    inlier_value = when(
        value.between(col("q1") - max_whisker_length, col("q3") + max_whisker_length),
        value,
    )
    # Join on a struct: with the grouping columns as join keys, splitting a skewed group would need an extra shuffle.
    join_key = struct(*group_cols)
    return (
        unpivoted_df.withColumn("_group", join_key)
        .join(
            checkpoint(quartiles_df).withColumn("_group", join_key).drop(*group_cols),
            "_group",
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("members"),
            avg(value).alias("mean"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(inlier_value.isNull()).alias("outliers"),
        )
    )
