"""Tests for daily time series, forecasters and forecast jobs."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, when

from paylens.errors import NotFittedError
from paylens.operators import pooled_boosting
from paylens.operators.daily_series import (
    build_forecast_features,
    build_next_day_features,
)
from paylens.operators.forecasters import (
    Ensemble,
    PooledBoostedForecaster,
    SeasonalForecaster,
)
from paylens.operators.forecasting import backtest, compute_forecast_errors
from paylens.plans.forecast import (
    run_pooled_backtest,
    publish_forecast,
    run_revenue_forecast,
)
from paylens.queries import forecast, forecast_sql
from paylens.session import checkpoint
from paylens.sources.catalog import input_path, read_payments
from tests.builders import at, collect_column, make_df, payments
from tests.compare import assert_same_rows, run_sql, to_pandas

MODELS = ["boosted", "seasonal", "ensemble"]


@pytest.fixture(scope="module", params=["data_dir", "planted_dir"])
def history(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def series(spark, history):
    return checkpoint(build_forecast_features(read_payments(spark, history)))


def make_daily_features(spark, amounts_by_day: dict[int, float]):
    rows = [
        {"transaction_time": at(days=day), "transaction_amount": amount}
        for day, amount in amounts_by_day.items()
    ]
    return build_forecast_features(payments(spark, rows))


def assert_is_blend(results, blend_col: str = "ensemble") -> None:
    assert np.isfinite(results[["boosted", "seasonal"]]).all(axis=None)
    np.testing.assert_allclose(
        results[blend_col],
        (0.6 * results["boosted"] + 0.4 * results["seasonal"]).clip(lower=0),
    )


def mean_absolute_error(actuals, prediction) -> float:
    return (prediction - actuals["y"]).abs().mean()


def test_missing_days_are_zero_filled_before_computing_lags(spark):
    filled_df = make_daily_features(spark, {0: 10, 2: 30})
    assert collect_column(filled_df, "y", "ds") == [10, 0, 30]
    assert collect_column(filled_df, "y_lag_1", "ds") == [0, 10, 0]


def test_next_day_features_advance_calendar_and_lags(spark):
    (row,) = build_next_day_features(
        make_daily_features(spark, {day: day + 1 for day in range(7)})
    ).collect()
    assert (row.ds, row.day_of_week, row.is_weekend) == (at(days=7).date(), 0, 0)
    assert (row.y_lag_1, row.y_lag_3, row.y_lag_7, row.txn_count) == (7, 5, 1, 1)


def test_error_metrics_handle_zero_revenue_days(spark):
    pairs = [(0, 10), (100, 110), (200, 180)]
    rows = [
        {"y": y, "guess": y_pred, "train_mean": 0, "is_holdout": True}
        for y, y_pred in pairs
    ]
    predictions_df = make_df(
        spark, rows, "y double, guess double, train_mean double, is_holdout boolean"
    )
    errors = compute_forecast_errors(predictions_df, ["guess"]).first()
    assert (errors.mape, errors.rmse, errors.wape) == pytest.approx(
        (0.1, 14.142, 0.13333), rel=1e-4
    )


def test_backtest_beats_mean_baseline_and_matches_model_comparison(spark, history):
    results = to_pandas(forecast.forecast_backtest(spark, history)).sort_values("ds")
    train = results[~results["is_holdout"]]
    holdout = results[results["is_holdout"]]
    assert (
        len(train) == len(results) * 4 // 5
        and results["is_holdout"].is_monotonic_increasing
    )
    assert_is_blend(results)
    assert all(
        ((train[model] - train["y"]) ** 2).mean() < train["y"].var(ddof=0)
        for model in MODELS
    )
    assert mean_absolute_error(holdout, holdout["ensemble"]) < mean_absolute_error(
        holdout, train["y"].mean()
    )

    errors = (
        to_pandas(forecast.forecast_model_comparison(spark, history))
        .set_index("model")
        .loc[MODELS]
    )
    np.testing.assert_allclose(
        errors["mae"],
        [mean_absolute_error(holdout, holdout[model]) for model in MODELS],
    )
    np.testing.assert_allclose(
        errors["baseline_mae"], mean_absolute_error(holdout, train["y"].mean())
    )


def test_holdout_days_do_not_leak_into_training(series):
    expected = backtest(series)
    holdout_start = expected.where("is_holdout").agg(F.min("ds")).first()[0]
    perturbed_df = series.withColumn(
        "y", when(col("ds") < holdout_start, col("y")).otherwise(1e12)
    )
    assert_same_rows(
        backtest(perturbed_df).select("ds", *MODELS), expected.select("ds", *MODELS)
    )


def test_rolling_origin_matches_standalone_fit_on_89_day_window(spark, history, series):
    results = to_pandas(forecast.rolling_origin_backtest(spark, history)).sort_values(
        "ds"
    )
    assert len(results) == series.count() - 89
    assert_is_blend(results)
    assert mean_absolute_error(results, results["ensemble"]) < mean_absolute_error(
        results, results["train_mean"]
    )
    assert results["ape"].isna().equals(results["y"] == 0)

    row = results.iloc[len(results) // 2]
    standalone_df = backtest(
        series.where(col("ds").between(row.ds - timedelta(89), row.ds)), holdout_days=1
    )
    expected = standalone_df.where("is_holdout").select("train_mean", *MODELS).first()
    assert list(row[["train_mean", *MODELS]]) == pytest.approx(list(expected))


def test_forecast_job_writes_models_error_metrics_and_narrative(
    spark, history, series, output
):
    (row,) = run_revenue_forecast(
        spark, input_path(history, "card_txns"), output, backtest=True
    ).collect()
    latest_row = series.orderBy(desc("ds")).first()
    assert (row.ds, row.train_days) == (
        latest_row.ds + timedelta(1),
        series.count() - 1,
    )
    assert row.y_lag_1 == pytest.approx(latest_row.y)
    assert (
        f"{row.ds:%A, %b %d}" in row.narrative
        and f"₦{row.forecast:,.2f}" in row.narrative
    )
    assert sorted(
        collect_column(spark.read.json(f"{output}/backtest"), "model", "model")
    ) == sorted(MODELS)
    reloaded_forecast = (
        Ensemble()
        .load(spark, f"{output}/models")
        .predict(build_next_day_features(series))
    )
    assert reloaded_forecast.first().ensemble == pytest.approx(row.forecast)


def test_forecast_requires_five_days_of_history(spark, output):
    assert publish_forecast(make_daily_features(spark, {0: 1, 3: 1}), output).isEmpty()
    assert (
        publish_forecast(make_daily_features(spark, {0: -50, 2: -60, 4: -70}), output)
        .first()
        .forecast
        == 0
    )


def test_unfitted_model_raises_not_fitted(spark, series, output):
    for operation in (
        Ensemble().predict,
        PooledBoostedForecaster().predict,
        lambda _: Ensemble().load(spark, output),
    ):
        with pytest.raises(NotFittedError):
            operation(series)


def test_unseen_series_gets_null_predictions(series):
    fitted = SeasonalForecaster().fit(series.withColumn("shop", lit("old")), ("shop",))
    assert fitted.predict(series.withColumn("shop", lit("new"))).agg(
        count("seasonal"), count("*")
    ).first() == (
        0,
        series.count(),
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_each_department_gets_valid_forecast(spark, request, tables):
    folder = request.getfixturevalue(tables)
    results = to_pandas(forecast.department_next_day_forecasts(spark, folder))
    assert sorted(results["department"]) == sorted(
        to_pandas(read_payments(spark, folder))["department"].dropna().unique()
    )
    assert_is_blend(results, "forecast")
    margin = (results["train_max"] - results["train_min"]) / 2
    assert (
        results["boosted"]
        .between(results["train_min"] - margin, results["train_max"] + margin)
        .all()
    )
    assert (
        results["narrative"].str.contains("education").equals(results["education_note"])
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_owner_models_fit_no_worse_than_mean_baseline(spark, request, tables):
    results = to_pandas(
        forecast.owner_seasonal_forecasts(spark, request.getfixturevalue(tables))
    )
    assert np.isfinite(results["prediction"]).all()
    for _, owner_results in results.groupby("terminal_owner"):
        train = owner_results[~owner_results["is_holdout"]]
        assert len(train) == len(owner_results) * 4 // 5 >= 4
        assert (
            np.sqrt(((train["prediction"] - train["y"]) ** 2).mean())
            <= train["y"].std(ddof=0) + 1e-6
        )


def test_pooled_model_halves_mean_baseline_error(spark, data_dir):
    results = to_pandas(forecast.owner_boosted_forecast(spark, data_dir))
    features = to_pandas(run_sql(forecast_sql.OWNER_FEATURES, data_dir))
    is_train = features["ds"] < features["ds"].min() + timedelta(
        features["ds"].nunique() * 4 // 5
    )
    assert len(results) == (~is_train).sum()
    np.testing.assert_allclose(
        results["train_mean"], features.loc[is_train, "y"].mean()
    )
    assert (
        mean_absolute_error(results, results["prediction"])
        < mean_absolute_error(results, results["train_mean"]) / 2
    )


def test_pooled_model_learns_owner_scale_from_synthetic_data(
    spark, planted_dir, output
):
    features_df = forecast.owner_forecast_features(spark, planted_dir)
    model = PooledBoostedForecaster(trees=10)
    results = to_pandas(
        run_pooled_backtest(features_df, ["terminal_owner"], output, model)
    )
    assert (
        mean_absolute_error(results, results["pooled"])
        < mean_absolute_error(results, results["train_mean"]) / 2
    )


def test_pooled_model_is_deterministic_and_reloadable(spark, awkward_dir, output):
    features_df = forecast.owner_forecast_features(spark, awkward_dir)
    model = PooledBoostedForecaster(trees=4)
    expected = run_pooled_backtest(features_df, ["terminal_owner"], output, model)
    assert_same_rows(
        model.load(spark, output).predict(expected.drop("pooled")), expected
    )
    assert_same_rows(
        run_pooled_backtest(
            features_df.repartition(5), ["terminal_owner"], output, model
        ),
        expected,
    )


def make_regression_data(spark, num_rows: int, levels: int):
    a, b, noise = (
        pmod(F.hash("id", lit(name)), lit(levels)) for name in ("a", "b", "noise")
    )
    return spark.range(num_rows).select(
        col("id").alias("ds"),
        a.alias("a"),
        b.alias("b"),
        (a * b + noise / 4).alias("y"),
    )


def test_pooled_model_predictions_match_mllib(spark):
    df = make_regression_data(spark, 3_000, levels=900)
    pooled_df = (
        PooledBoostedForecaster(features=("a", "b"), trees=3).fit(df).predict(df)
    )
    pooled_df = checkpoint(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(pooled_df)
    )
    # MLlib's squared-loss gradient is 2 * residual, which doubles its effective step size.
    comparison_df = (
        GBTRegressor(labelCol="y", maxIter=3, maxDepth=4, stepSize=0.05, maxBins=256)
        .fit(pooled_df)
        .transform(pooled_df)
    )
    np.testing.assert_allclose(
        *to_pandas(comparison_df.select("pooled", "prediction")).to_numpy().T, rtol=1e-8
    )


def test_pooled_training_aggregates_duplicates_and_is_independent_of_task_count(
    spark, monkeypatch
):
    df = make_regression_data(spark, 100_000, levels=5)
    model = PooledBoostedForecaster(features=("a", "b"), trees=3)
    single_task_model = model.fit(df).model
    original_grow = pooled_boosting._grow
    block_stats = set()

    def spy_on_grow(blocks, *args):
        sizes = blocks.flatMap(lambda block: block.size.tolist()).collect()
        block_stats.add((blocks.getNumPartitions(), len(sizes), sum(sizes)))
        return original_grow(blocks, *args)

    monkeypatch.setattr(pooled_boosting, "_grow", spy_on_grow)
    monkeypatch.setattr(pooled_boosting, "_MAX_ROWS_PER_TASK", 20_000)
    monkeypatch.setattr(pooled_boosting, "_TREES_PER_CHECKPOINT", 2)
    assert model.fit(df.repartition(3)).model == single_task_model
    assert block_stats == {(5, 25, 100_000)}
