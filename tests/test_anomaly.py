"""Tests for the anomaly model and its training jobs."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    expr,
    format_string,
    lit,
    when,
)

from paylens.errors import InputError, NotFittedError
from paylens.operators.anomaly import ForestModel, IsolationForest, find_trainable_days
from paylens.operators.fraud import FEATURES, MISMATCH, FraudRules, fraud_features
from paylens.plans.fraud import (
    DailyModels,
    build_daily_fraud_features,
    retrain_daily,
    run_fraud_detection,
)
from paylens.queries import fraud, fraud_sql, live
from paylens.session import BLOCK_ROWS
from paylens.sources.catalog import input_path, read_input, read_payments
from tests.builders import at, payments
from tests.compare import assert_same_rows, run_sql, to_pandas

FOREST = IsolationForest(("x", "y"))


@pytest.fixture(scope="module")
def cloud(spark):
    """Return more rows than the forest samples. The first 100 are outliers, enough for many trees to sample one."""
    uniform = [(F.hash("id", lit(axis)) / 2**31) for axis in "xy"]
    outlier_offset = when(col("id") < 100, 50).otherwise(0)
    return spark.range(40_000).select(
        "id",
        (uniform[0] + outlier_offset).alias("x"),
        (uniform[1] - outlier_offset).alias("y"),
    )


@pytest.fixture(scope="module")
def model(cloud):
    return FOREST.fit(cloud)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_injected_outliers_rank_highest_and_one_percent_is_flagged(cloud, model):
    scored = to_pandas(cloud.select("id", model.risk().alias("risk")))
    assert set(scored.nlargest(100, "risk")["id"]) == set(range(100))
    assert scored["risk"].quantile(0.99) == pytest.approx(0.5, abs=1e-5)


def test_model_depends_on_seed_but_not_partitioning(cloud, model):
    repartitioned_model = FOREST.fit(cloud.repartition(3, "y"))
    assert (
        repartitioned_model.nodes.equals(model.nodes)
        and repartitioned_model.threshold == model.threshold
    )
    assert not IsolationForest(("x", "y"), seed=1).fit(cloud).nodes.equals(model.nodes)


def test_save_and_load_preserves_scores(spark, cloud, model, output):
    model.save(spark, output)
    assert cloud.where(model.risk() != ForestModel.load(spark, output).risk()).isEmpty()


def test_missing_model_or_empty_training_set_raises_not_fitted(spark, cloud, output):
    with pytest.raises(NotFittedError):
        ForestModel.load(spark, output)
    with pytest.raises(NotFittedError):
        FOREST.fit(cloud.limit(0))


@pytest.mark.parametrize("rows", [1, 300])
def test_model_trained_on_identical_rows_flags_nothing(spark, cloud, rows):
    fitted = FOREST.fit(spark.range(rows).withColumns({"x": lit(1), "y": lit(2)}))
    assert cloud.where(fitted.risk() != 0.5).isEmpty()


def test_stored_forest_has_valid_tree_structure(spark, folder):
    model_df = fraud.isolation_forest_fit(spark, folder)
    nodes = to_pandas(model_df).set_index(["tree", "node"])
    counts = nodes["sample_count"].to_dict()
    is_split = nodes["feature"].notna()
    assert [counts[tree, 1] for tree in range(100)] == [256] * 100
    assert all(
        counts[t, n] == counts[t, 2 * n] + counts[t, 2 * n + 1]
        for t, n in nodes.index[is_split]
    )
    assert len(nodes) == 100 + 2 * is_split.sum() and nodes["sample_count"].min() == 1
    assert nodes.index.get_level_values("node").max() < 512 and nodes[
        "split_value"
    ].notna().equals(is_split)
    assert set(nodes["feature"].dropna()) == set(FEATURES)

    features_df = fraud_features(read_payments(spark, folder), keep=())
    risk = to_pandas(
        features_df.select(ForestModel.from_table(model_df).risk().alias("risk"))
    )["risk"]
    assert set(nodes["train_rows"]) == {len(risk)}
    assert (risk > 0.5).sum() - 1 <= 0.01 * len(risk) <= (risk >= 0.5).sum() + 1


def test_batch_job_scores_rows_after_warmup_and_alerts_on_each_flag(
    spark, folder, output
):
    run = run_fraud_detection(spark, input_path(folder, "card_txns"), output)
    expected_sql = f"""WITH {fraud_sql.RULE_SCORING_CTES} SELECT id, {", ".join(FEATURES)}, is_flagged AS rule_flagged
        FROM scored WHERE turn > (SELECT count(*) // 5 FROM timed)"""
    assert_same_rows(
        run.scored.select("id", *FEATURES, "rule_flagged"),
        run_sql(expected_sql, folder),
    )

    scored = to_pandas(
        run.scored.drop("fired").withColumn(
            "reloaded", ForestModel.load(spark, output).risk()
        )
    )
    assert scored["is_flagged"].equals(
        scored["rule_flagged"] | (scored["risk_score"] > 0.5)
    )
    assert (
        scored["trigger_reason"]
        .str.startswith("ML Anomaly")
        .equals(scored["risk_score"] > 0.5)
    )
    assert scored["risk_score"].equals(scored["reloaded"])
    assert scored.groupby(MISMATCH)["risk_score"].mean().is_monotonic_increasing
    assert (run.evaluated, run.alerts_raised) == (
        len(scored),
        scored["is_flagged"].sum(),
    )
    assert run.alerts.groupBy("title").count().collect() == [
        ("VOLUME Anomaly Detected (GENERAL)", run.alerts_raised)
    ]

    histogram = to_pandas(fraud.fraud_model_evaluation(spark, folder)).sort_values(
        "bin"
    )
    edges = np.linspace(scored["risk_score"].min(), scored["risk_score"].max(), 51)
    for is_flagged, bins in histogram.groupby("is_flagged"):
        risks = scored.loc[scored["is_flagged"] == is_flagged, "risk_score"]
        assert bins["txn_count"].tolist() == np.histogram(risks, edges)[0].tolist()
        np.testing.assert_allclose([*bins["bin_low"], bins["bin_high"].max()], edges)
    assert set(zip(histogram["evaluated"], histogram["rule_flagged"])) == {
        (len(scored), scored["rule_flagged"].sum())
    }


def test_batch_job_applies_row_limit_and_raises_on_missing_input(
    spark, awkward_dir, output
):
    assert (
        run_fraud_detection(
            spark, input_path(awkward_dir, "card_txns"), output, limit=80
        ).evaluated
        == 30
    )
    with pytest.raises(InputError, match="nowhere"):
        run_fraud_detection(spark, f"{output}/nowhere.csv", output)


def test_daily_retraining_uses_only_past_data_and_resumes_after_restart(
    spark, awkward_dir, output, tune
):
    txns = read_payments(spark, awkward_dir)
    initial_scores = retrain_daily(
        txns.where(col("transaction_time") < at(days=6)), output
    ).toArrow()
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")}

    tune(BLOCK_ROWS, 100)
    resumed_df = retrain_daily(txns, output)
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    assert_same_rows(resumed_df, retrain_daily(txns, f"{output}/afresh"))
    assert_same_rows(resumed_df.where(col("ds") < at(days=6).date()), initial_scores)

    features_df = build_daily_fraud_features(txns)
    scored = to_pandas(resumed_df)
    days = to_pandas(features_df)["ds"]
    train_counts = {
        day: sum(0 < (day - other).days <= 90 for other in days) for day in set(days)
    }
    assert sorted(zip(scored["ds"], scored["train_rows"])) == sorted(
        (d, train_counts[d]) for d in days if train_counts[d] >= 50
    )

    day = at(days=64).date()
    stored_model = ForestModel.from_table(
        DailyModels(spark, output).table().where(col("ds") == day)
    )
    flagged_count = features_df.where(
        (col("ds") < day) & (stored_model.risk() > 0.5)
    ).count()
    assert flagged_count == pytest.approx(0.01 * train_counts[day], abs=1)
    assert_same_rows(
        resumed_df.where(col("ds") == day).select("id", "risk_score"),
        features_df.where(col("ds") == day).select(
            "id", stored_model.risk().alias("risk_score")
        ),
    )


def test_daily_model_requires_fifty_prior_payments(spark, output):
    rows = [{"transaction_time": at(days=day)} for day in [0] * 49 + [1, 2]]
    assert [
        row.id for row in retrain_daily(payments(spark, rows), output).collect()
    ] == [51]


def test_daily_threshold_uses_all_rows_of_large_window(cloud, model, tune):
    tune(BLOCK_ROWS, 15_000)
    df = cloud.withColumn("ds", date_add(lit(at().date()), (col("id") % 3).cast("int")))
    daily_model = ForestModel.from_table(
        FOREST.fit_daily(
            df, find_trainable_days(df).where(col("ds") == at(days=3).date())
        )
    )
    assert (daily_model.train_rows, daily_model.threshold) == (40_000, model.threshold)
    assert cloud.where(daily_model.risk() > 0.5).count() == pytest.approx(400, abs=1)


@pytest.mark.parametrize("offset", [-100, 100, 100_000])
def test_daily_threshold_is_independent_of_initial_search_bound(cloud, model, offset):
    initial_bound = float(int(model.threshold * 100_000) + offset)

    class FixedBoundForest(IsolationForest):
        def _floor(self, nodes, sample):
            return initial_bound

    df = cloud.withColumn("ds", lit(at().date()))
    days = find_trainable_days(df).where(col("ds") == at(days=1).date())
    assert (
        ForestModel.from_table(
            FixedBoundForest(FOREST.features).fit_daily(df, days)
        ).threshold
        == model.threshold
    )


def test_settings_backtest_matches_batch_job(spark, awkward_dir, output):
    counts = to_pandas(fraud.fraud_settings_backtest(spark, awkward_dir))
    counts = counts.set_index(
        ["window_seconds", "velocity_limit", "percentile_pct", "contamination_pct"]
    )
    assert (
        len(counts) == 24
        and (counts.groupby(level=[0, 3])["model_flagged"].nunique() == 1).all()
    )
    for window, limit, percentile, contamination in [(60, 3, 95, 1), (300, 5, 99, 5)]:
        settings = {
            "rules": FraudRules(limit, 0.2, percentile / 100, window),
            "contamination": contamination / 100,
        }
        run = run_fraud_detection(
            spark, input_path(awkward_dir, "card_txns"), output, **settings
        )
        flags = [
            "true",
            "fired.velocity",
            "fired.failed_foreign",
            "rule_flagged",
            "risk_score > 0.5",
            "is_flagged",
        ]
        scored = run.scored.join(
            read_payments(spark, awkward_dir).select("id", "dispute_id"), "id"
        )
        expected = scored.agg(
            *(
                count_if(expr(flag))
                for flag in [*flags, "is_flagged AND dispute_id IS NOT NULL"]
            )
        )
        *actual, outlier_count = counts.loc[window, limit, percentile, contamination]
        assert tuple(actual) == tuple(expected.first())
        assert outlier_count == pytest.approx(
            ForestModel.load(spark, output).train_rows * contamination / 100, abs=2
        )


@pytest.mark.parametrize(
    "module, query",
    [
        (fraud, "fraud_detection_run"),
        (live, "stream_fraud_scoring"),
        (live, "stream_benchmark_alerts"),
    ],
)
def test_alerts_use_text_from_templates_table(
    spark, awkward_dir, output, monkeypatch, module, query
):
    monkeypatch.setattr(module, "scratch_folder", lambda *_: output)
    monkeypatch.setattr(live, "replay", partial(live.replay, min_batches=1))
    getattr(module, query)(spark, awkward_dir)
    title = format_string("%s Anomaly Detected (%s)", "alert_type", "category")
    templates = (
        read_input(spark, awkward_dir, "alert_templates")
        .select(title, "prompt", "description")
        .collect()
    )
    alerts = (
        spark.read.parquet(f"{output}/alerts")
        .select("title", "prompt", "description")
        .distinct()
        .collect()
    )
    assert alerts and set(alerts) <= set(templates)
