"""Forecast jobs: next-day revenue forecasting and backtesting of a model pooled across series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, date_add, datediff, floor, lit

from paylens.operators.daily_series import build_forecast_features
from paylens.operators.forecasters import Ensemble, PooledBoostedForecaster
from paylens.operators.forecasting import (
    fit_on_training_days,
    compute_forecast_errors,
    forecast_next_day,
    rmse_or_zero,
    split_series,
)
from paylens.session import run_concurrently, scratch_table
from paylens.sources.storage import publish, publish_json
from paylens.sources.transactions import load_transactions


def publish_forecast(
    series: DataFrame,
    output: str,
    keys: Sequence[str] = (),
    backtest: bool = False,
    model: Ensemble = Ensemble(),
) -> DataFrame:
    """Fit on all days but the last, and write the ``models`` and the next day's ``forecast`` to ``output``.

    With ``backtest``, also write each model's error on the holdout day. Series shorter than five days are skipped.
    """
    split = split_series(series, keys, holdout_days=1)
    fit_on_training_days(model, split, keys).save(f"{output}/models")
    fitted = model.load(series.sparkSession, f"{output}/models")

    def write_forecast() -> DataFrame:
        return publish(
            forecast_next_day(split, fitted, keys).drop("y", "is_holdout"),
            output,
            "forecast",
        )

    def write_errors() -> DataFrame:
        errors = compute_forecast_errors(
            fitted.predict(split.filter("is_holdout")), model.columns, keys
        )
        rounded_metrics = {"mape": bround("mape", 4), "rmse": bround(rmse_or_zero(), 2)}
        return publish_json(errors.withColumns(rounded_metrics), output, "backtest")

    return (
        run_concurrently(series.sparkSession, write_forecast, write_errors)[0]
        if backtest
        else write_forecast()
    )


def run_revenue_forecast(
    spark: SparkSession, input_path: str, output: str, backtest: bool = False
) -> DataFrame:
    """Write the ``daily_features`` table for a payment file, then run :func:`publish_forecast` on it."""
    series = publish(
        build_forecast_features(load_transactions(spark, input_path)),
        output,
        "daily_features",
    )
    return publish_forecast(series, output, backtest=backtest)


def run_pooled_backtest(
    series: DataFrame,
    keys: Sequence[str],
    output: str,
    model: PooledBoostedForecaster = PooledBoostedForecaster(),
) -> DataFrame:
    """Train one model on the first 80% of the date range, save it, and predict the remaining rows.

    Adds ``train_mean`` as a baseline. Returns an empty DataFrame if there is no training data.
    """
    series = scratch_table(series)
    min_date, max_date = F.min("ds"), F.max("ds")
    cutoff = series.agg(
        date_add(
            min_date, floor((datediff(max_date, min_date) + 1) * 4 / 5).cast("int")
        )
    ).first()[0]
    train = series.filter(col("ds") < cutoff)
    holdout = series.filter(col("ds") >= cutoff)
    train_mean = train.agg(avg("y")).first()[0]
    if train_mean is None:
        return holdout.limit(0).withColumns(
            {"train_mean": lit(0.0), model.name: lit(0.0)}
        )
    fitted = model.fit(train, keys)
    fitted.save(output)
    return fitted.predict(holdout.withColumn("train_mean", lit(train_mean)))
