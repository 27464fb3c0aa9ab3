"""Daily revenue features, forecasts and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import forecasting
from paylens.operators.daily_series import FORECAST_FEATURES, build_forecast_features
from paylens.operators.forecasters import (
    Ensemble,
    PooledBoostedForecaster,
    SeasonalForecaster,
)
from paylens.operators.profiling import compute_correlations
from paylens.plans.forecast import (
    run_pooled_backtest,
    publish_forecast,
    run_revenue_forecast,
)
from paylens.session import scratch_folder
from paylens.sources.catalog import input_path, read_payments

_OWNER_KEY = "terminal_owner"
_MODEL_COLUMNS = Ensemble().columns
_FORECAST_COLUMNS = ("boosted", "seasonal", "forecast", "education_note", "narrative")


def daily_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled series of total daily revenue with its 14 features."""
    return build_forecast_features(read_payments(spark, data_dir))


def owner_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and features per terminal owner, from its first day to the last day in the table."""
    return build_forecast_features(read_payments(spark, data_dir), [_OWNER_KEY])


def daily_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of daily revenue and its features."""
    return compute_correlations(
        daily_forecast_features(spark, data_dir), ["y", *FORECAST_FEATURES]
    )


def revenue_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return next-day revenue from both models and their ensemble, with a narrative."""
    output_dir = scratch_folder(spark, "forecast")
    forecast = run_revenue_forecast(
        spark, input_path(data_dir, "card_txns"), output_dir, backtest=True
    )
    return forecast.select(
        "ds", "train_days", "y_lag_1", "education_txn_count", *_FORECAST_COLUMNS
    )


def department_next_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day revenue with a separate ensemble for each department."""
    series = build_forecast_features(read_payments(spark, data_dir), ["department"])
    forecasts = publish_forecast(
        series, scratch_folder(spark, "forecast"), ["department"]
    )
    return forecasts.select(
        "department", "ds", "train_days", "train_min", "train_max", *_FORECAST_COLUMNS
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual revenue and the predictions of an ensemble trained on the first 80% of days."""
    return forecasting.backtest(daily_forecast_features(spark, data_dir)).select(
        "ds", "y", "is_holdout", *_MODEL_COLUMNS
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout errors of the tree model, the seasonal model and their ensemble."""
    predictions = forecasting.backtest(daily_forecast_features(spark, data_dir))
    return forecasting.compute_forecast_errors(predictions, _MODEL_COLUMNS).drop(
        "revenue_days"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each day with an ensemble retrained on the preceding 89 days."""
    predictions = forecasting.run_rolling_backtest(
        daily_forecast_features(spark, data_dir)
    )
    return predictions.select(
        "ds", "train_start", "train_mean", "y", *_MODEL_COLUMNS, "ape"
    )


def owner_seasonal_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one model with trend and weekly seasonality per terminal owner."""
    model = SeasonalForecaster(name="prediction")
    series = owner_forecast_features(spark, data_dir).select(
        _OWNER_KEY, "ds", "y", *model.features
    )
    return forecasting.backtest(series, model, [_OWNER_KEY]).select(
        _OWNER_KEY, "ds", "y", "is_holdout", "prediction"
    )


def owner_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each owner's holdout days with a single boosted model pooled across all owners."""
    series = owner_forecast_features(spark, data_dir)
    model = PooledBoostedForecaster(name="prediction")
    predictions = run_pooled_backtest(
        series, [_OWNER_KEY], scratch_folder(spark, "pooled-model"), model
    )
    return predictions.select(_OWNER_KEY, "ds", "y", "train_mean", "prediction")


def lag_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of naive lag forecasts per terminal owner, the baseline a model should outperform."""
    return forecasting.compute_lag_baseline_errors(
        owner_forecast_features(spark, data_dir), [_OWNER_KEY]
    )
