"""Backtests, error metrics and next-day forecasts for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    date_sub,
    format_number,
    format_string,
    sqrt,
    substring_index,
    when,
    zeroifnull,
)

from paylens.functions.numbers import is_nonzero
from paylens.functions.times import explode_following_days
from paylens.operators.daily_series import (
    LAG_FEATURES,
    build_next_day_features,
    with_holdout,
)
from paylens.operators.forecasters import Ensemble, Forecaster
from paylens.session import checkpoint

SNAPSHOT_DAYS = 90
EDUCATION_NOTE_THRESHOLD = 10


def _with_training_stats(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    train_y = when(~col("is_holdout"), col("y"))
    series_window = Window.partitionBy(*keys)
    agg_funcs = {"train_mean": avg, "train_min": F.min, "train_max": F.max}
    return split_df.withColumns(
        {
            name: agg_func(train_y).over(series_window)
            for name, agg_func in agg_funcs.items()
        }
    )


def split_series(
    series: DataFrame, keys: Sequence[str] = (), holdout_days: int | None = None
) -> DataFrame:
    """Apply :func:`with_holdout`, add the training mean, min and max, and checkpoint for reuse across models."""
    return checkpoint(
        _with_training_stats(with_holdout(series, keys, holdout_days), keys)
    )


def fit_on_training_days(
    model: Forecaster, split_df: DataFrame, keys: Sequence[str] = ()
) -> Forecaster:
    """Fit ``model`` on the training set, excluding holdout days."""
    return model.fit(split_df.filter(~col("is_holdout")), keys)


def backtest(
    series: DataFrame,
    model: Forecaster = Ensemble(),
    keys: Sequence[str] = (),
    holdout_days: int | None = None,
) -> DataFrame:
    """Fit on the training days of each series and predict both training and holdout days."""
    split_df = split_series(series, keys, holdout_days)
    return fit_on_training_days(model, split_df, keys).predict(split_df)


def run_rolling_backtest(
    series: DataFrame, model: Forecaster = Ensemble(), days: int = SNAPSHOT_DAYS
) -> DataFrame:
    """Simulate nightly retraining on one series: per window of ``days``, hold out and predict the last day.

    Each window is treated as a separate series, so all are fitted in parallel. ``ape`` is the absolute relative error.
    """
    windows_df = (
        series.withColumn("origin", explode_following_days("ds", 0, days - 1))
        .withColumn("_length", count("*").over(Window.partitionBy("origin")))
        .filter(col("_length") == days)
        .drop("_length")
    )
    split_df = split_series(windows_df, ["origin"], holdout_days=1)
    predictions_df = fit_on_training_days(model, split_df, ["origin"]).predict(
        split_df.filter("is_holdout")
    )
    return predictions_df.withColumns(
        {
            "train_start": date_sub("ds", days - 1),
            "ape": _relative_error(col(model.name)),
        }
    )


def _relative_error(prediction: Column) -> Column:
    return when(is_nonzero(col("y")), F.abs((prediction - col("y")) / col("y")))


def compute_forecast_errors(
    predictions_df: DataFrame, models: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute holdout error metrics for each series and each prediction column in ``models``.

    ``mape`` is the mean relative error over days with nonzero revenue, or 0 if there are none. ``wape`` is MAE
    divided by mean revenue, or 1 if that mean is 0. ``baseline_mae`` is the MAE of predicting the training mean.
    """
    y = col("y")
    mae = col("mae")
    mean_y = col("mean_y")
    error = col("prediction") - y
    return (
        predictions_df.filter("is_holdout")
        .unpivot([*keys, "y", "train_mean"], list(models), "model", "prediction")
        .groupBy(*keys, "model")
        .agg(
            count("*").cast("int").alias("holdout_days"),
            count_if(is_nonzero(y)).cast("int").alias("revenue_days"),
            avg(y).alias("mean_y"),
            avg(F.abs(col("train_mean") - y)).alias("baseline_mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            zeroifnull(avg(_relative_error(col("prediction")))).alias("mape"),
        )
        .withColumn("wape", when(is_nonzero(mean_y), mae / mean_y).otherwise(1.0))
    )


def rmse_or_zero() -> Column:
    """Return ``rmse`` for reporting, or 0 (like ``mape``) if the series has no holdout revenue to forecast."""
    return when(col("revenue_days") > 0, col("rmse")).otherwise(0.0)


def compute_lag_baseline_errors(
    series: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute holdout errors for naive baselines that predict revenue lagged by 1, 3 or 7 days."""
    split_df = _with_training_stats(with_holdout(series, keys), keys)
    return compute_forecast_errors(split_df, LAG_FEATURES, keys).select(
        *keys,
        substring_index("model", "_", -1).cast("int").alias("lag_days"),
        "holdout_days",
        rmse_or_zero().alias("rmse"),
        "mae",
        "mape",
        "wape",
    )


def forecast_next_day(
    series: DataFrame, fitted_model: Forecaster, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the next-day ``forecast`` for each series, with a human-readable ``narrative``."""
    narrative = format_string(
        "Revenue forecast for %s: ₦%s.%s",
        date_format("ds", "EEEE, MMM dd"),
        format_number("forecast", 2),
        when(
            col("education_note"), " Busy education payments are lifting the outlook."
        ).otherwise(""),
    )
    return (
        fitted_model.predict(build_next_day_features(series, keys))
        .withColumnRenamed(fitted_model.name, "forecast")
        .withColumn(
            "education_note", col("education_txn_count") > EDUCATION_NOTE_THRESHOLD
        )
        .withColumn("narrative", narrative)
    )
