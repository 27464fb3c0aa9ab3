"""Measure drift in payment amounts and category distributions against a baseline.

All metrics are exact and are computed from *paired counts*: the number of baseline (``ref``) and current
(``cur``) rows for each group and distinct ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from paylens.functions.payments import has_event_time, payment_day
from paylens.functions.significance import chi_square_p_value, ks_p_value
from paylens.functions.times import explode_following_days, utc_month
from paylens.operators.blocks import BlockBoundaries, with_running_aggregates
from paylens.operators.chronology import half_size, is_among_first
from paylens.session import checkpoint

NUMERIC_COLUMNS = ("transaction_amount",)
CATEGORY_COLUMNS = ("status", "terminal_owner", "department")
MONITORED_COLUMNS = (*NUMERIC_COLUMNS, *CATEGORY_COLUMNS)
DRIFT_DISTANCE = 0.1
BASELINE_DAYS = 7
SIGNIFICANCE = 0.05

# Keeps the scaled distance finite when the baseline is constant.
_MIN_STDDEV = 0.001


def compute_numeric_drift(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute numeric drift metrics for each group of paired counts.

    ``ks`` is the Kolmogorov-Smirnov statistic, ``wasserstein`` the area between the two CDFs, and ``distance``
    that area in baseline standard deviations. The metrics are null if either sample is empty.
    """
    counts = checkpoint(counts)
    ref = col("ref")
    cur = col("cur")
    value = col("value")
    cumulative = with_running_aggregates(
        counts,
        BlockBoundaries.plan(counts, keys, ["value"]),
        sums={"ref_below": ref, "cur_below": cur},
        maxima={"previous": value},
        totals={"ref_size": ref, "cur_size": cur, "ref_sum": ref * value},
    )
    cdf_diff = F.abs(
        try_divide("ref_below", "ref_size") - try_divide("cur_below", "cur_size")
    )
    wasserstein = F.sum(cdf_diff * (value - coalesce("previous", value)))
    variance = try_divide(
        F.sum(ref * (value - try_divide("ref_sum", "ref_size")) ** 2), F.sum(ref)
    )
    return cumulative.groupBy(*keys).agg(
        F.sum(ref).alias("ref_count"),
        F.sum(cur).alias("cur_count"),
        F.max(cdf_diff).alias("ks"),
        wasserstein.alias("wasserstein"),
        (wasserstein / greatest(sqrt(variance), lit(_MIN_STDDEV))).alias("distance"),
    )


def compute_category_drift(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``chi_square`` and the Jensen-Shannon ``distance`` (the square root of the divergence)
    for each group of paired counts. The metrics are null if either sample is empty.

    Categories with the same pair of counts contribute equally and are aggregated first. This leaves few rows
    per group regardless of cardinality, because n rows allow only about n^(2/3) distinct pairs.
    """
    ref = col("ref")
    cur = col("cur")
    num_categories = col("alike")
    group_window = Window.partitionBy(*keys)
    pair_frequencies = (
        counts.groupBy(*keys, "ref", "cur")
        .agg(count("*").alias("alike"))
        .withColumns(
            {
                "ref_size": F.sum(ref * num_categories).over(group_window),
                "cur_size": F.sum(cur * num_categories).over(group_window),
            }
        )
    )
    ref_share = try_divide(ref, "ref_size")
    cur_share = try_divide(cur, "cur_size")
    chi_square_term = (
        (ref_share - cur_share) ** 2 * col("ref_size") * col("cur_size") / (ref + cur)
    )

    def compute_kl_term(share: Column) -> Column:
        return when(share == 0, 0.0).otherwise(
            share * log(2 * share / (ref_share + cur_share))
        )

    js_divergence = (
        F.sum(
            num_categories * (compute_kl_term(ref_share) + compute_kl_term(cur_share))
        )
        / 2
    )
    return pair_frequencies.groupBy(*keys).agg(
        F.max("ref_size").alias("ref_count"),
        F.max("cur_size").alias("cur_count"),
        F.sum(num_categories).alias("categories"),
        F.sum(num_categories * chi_square_term).alias("chi_square"),
        sqrt(F.abs(js_divergence)).alias("distance"),
    )


def _compute_paired_counts(
    rows: DataFrame, keys: Sequence[str], is_current: Column, weight: Column
) -> DataFrame:
    return rows.groupBy(*keys, "value").agg(
        F.sum(when(is_current, 0).otherwise(weight)).alias("ref"),
        F.sum(when(is_current, weight).otherwise(0)).alias("cur"),
    )


def _compute_paired_counts_by_period(
    values: DataFrame, keys: Sequence[str], period_column: str, target_periods: Column
) -> DataFrame:
    """Count values once per period, then replicate the counts to each of the ``target_periods`` that uses them."""
    counts = values.groupBy(*keys, col(period_column).alias("source"), "value").count()
    # Co-locate each value's few periods so the replicated rows are aggregated without another shuffle.
    replicated_counts = counts.repartition(*keys, "value").withColumn(
        period_column, target_periods
    )
    return _compute_paired_counts(
        replicated_counts,
        [*keys, period_column],
        col("source") == col(period_column),
        col("count"),
    )


def _unpivot_non_null_values(
    rows: DataFrame,
    id_columns: list[str],
    value_columns: Sequence[str],
    value_type: str,
) -> DataFrame:
    typed_df = rows.select(
        *id_columns, *[col(name).cast(value_type) for name in value_columns]
    )
    return typed_df.unpivot(
        id_columns, list(value_columns), "column_name", "value"
    ).dropna(subset=["value"])


def _compute_column_drift_metrics(
    rows: DataFrame,
    is_current: Column,
    keys: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    flagged_df = rows.withColumn("is_current", is_current)
    group_keys = [*keys, "column_name"]

    def count_values(columns: Sequence[str], value_type: str) -> DataFrame:
        values = _unpivot_non_null_values(
            flagged_df, [*keys, "is_current"], columns, value_type
        )
        return _compute_paired_counts(values, group_keys, col("is_current"), lit(1))

    category_metrics = compute_category_drift(
        count_values(categorical, "string"), group_keys
    )
    return compute_numeric_drift(
        count_values(numeric, "double"), group_keys
    ).unionByName(category_metrics, allowMissingColumns=True)


def _has_both_samples() -> Column:
    return (col("ref_count") > 0) & (col("cur_count") > 0)


def _has_drifted(threshold: float) -> Column:
    return (col("distance") >= threshold).eqNullSafe(True)


def drift_report(
    rows: DataFrame,
    is_current: Column,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORY_COLUMNS,
    threshold: float = DRIFT_DISTANCE,
) -> DataFrame:
    """Compare the rows matching ``is_current`` with the rest, ignoring nulls, and return one row per column.

    The number and share of drifted columns are repeated on every row.
    """
    metrics = _compute_column_drift_metrics(rows, is_current, [], numeric, categorical)
    column_names = [*numeric, *categorical]
    drifted_count = count_if("drifted").over(Window.partitionBy())
    return (
        rows.sparkSession.range(1)
        .select(explode(lit(column_names)).alias("column_name"))
        .join(metrics, "column_name", "left")
        .fillna(0, ["ref_count", "cur_count"])
        .select("column_name", "ref_count", "cur_count", "ks", "chi_square", "distance")
        .withColumn("drifted", _has_drifted(threshold))
        .withColumns(
            {
                "drifted_columns": drifted_count.cast("int"),
                "drift_share": drifted_count / len(column_names),
            }
        )
    )


def compare_datasets(baseline: DataFrame, current: DataFrame, **options) -> DataFrame:
    """Run :func:`drift_report` on separate baseline and current DataFrames."""
    flagged_dfs = [
        df.withColumn("is_current", lit(is_current))
        for df, is_current in ((baseline, False), (current, True))
    ]
    return drift_report(
        flagged_dfs[0].unionByName(flagged_dfs[1], allowMissingColumns=True),
        col("is_current"),
        **options,
    )


def compare_halves(txns: DataFrame, **options) -> DataFrame:
    """Run :func:`drift_report` on the later half of the payments, with the earlier half as the baseline."""
    return drift_report(txns, ~is_among_first(txns, half_size), **options)


def compute_daily_amount_drift(
    txns: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = DRIFT_DISTANCE,
) -> DataFrame:
    """Compare each day's amounts with those of the preceding ``baseline_days`` days."""
    amounts = txns.select(
        payment_day(), col("transaction_amount").alias("value")
    ).dropna()
    counts = _compute_paired_counts_by_period(
        amounts, [], "ds", explode_following_days("source", 0, baseline_days)
    )
    return (
        compute_numeric_drift(counts, ["ds"])
        .filter(_has_both_samples())
        .withColumn("drifted", _has_drifted(threshold))
    )


def compute_daily_category_drift(
    txns: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = DRIFT_DISTANCE,
) -> DataFrame:
    """Compare each column's daily category distribution with that of the preceding ``baseline_days`` days."""
    values = _unpivot_non_null_values(
        txns.filter(has_event_time()).withColumn("ds", payment_day()),
        ["ds"],
        columns,
        "string",
    )
    counts = _compute_paired_counts_by_period(
        values,
        ["column_name"],
        "ds",
        explode_following_days("source", 0, baseline_days),
    )
    metrics = compute_category_drift(counts, ["column_name", "ds"]).filter(
        _has_both_samples()
    )
    return metrics.withColumn("drifted", _has_drifted(threshold))


def compute_monthly_amount_drift(
    txns: DataFrame, key: str = "terminal_owner"
) -> DataFrame:
    """Compare each month's amounts with the previous month's, per key."""
    month = utc_month("transaction_time").alias("month")
    amounts = txns.select(key, month, col("transaction_amount").alias("value")).dropna()
    counts = _compute_paired_counts_by_period(
        amounts, [key], "month", explode(array("source", add_months("source", 1)))
    )
    return compute_numeric_drift(counts, [key, "month"]).filter(_has_both_samples())


def run_grouped_drift_tests(
    rows: DataFrame,
    is_current: Column,
    key: str,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = ("status", "department"),
) -> DataFrame:
    """Return ``distance``, ``p_value``, ``is_significant`` and ``drifted`` per key and column with data in both samples.

    Small samples can differ widely by chance, while in large samples even negligible differences are significant.
    A column is therefore flagged as drifted only if the change is both significant and large. Numeric columns use
    the Kolmogorov-Smirnov test and categorical columns use the chi-square test.
    """
    metrics = _compute_column_drift_metrics(
        rows.dropna(subset=[key]), is_current, [key], numeric, categorical
    )
    numeric_p_value = ks_p_value(col("ks"), col("ref_count"), col("cur_count"))
    p_value = coalesce(
        numeric_p_value, chi_square_p_value(col("chi_square"), col("categories") - 1)
    )
    return (
        metrics.filter(_has_both_samples())
        .select(
            key,
            "column_name",
            "ref_count",
            "cur_count",
            "distance",
            p_value.alias("p_value"),
        )
        .withColumn("is_significant", col("p_value") < SIGNIFICANCE)
        .withColumn("drifted", col("is_significant") & _has_drifted(DRIFT_DISTANCE))
    )
