"""Tests for fraud features, rules and alerts."""

import pytest
from pyspark.sql.functions import lit

from paylens.operators.alerts import AlertTemplates, build_alerts
from paylens.operators.benchmarks import with_deviations
from paylens.operators.fraud import (
    MISMATCH,
    PERCENTILE,
    VELOCITY,
    fraud_features,
    score_payments,
)
from paylens.plans.fraud import publish_rule_alerts
from paylens.queries import fraud, fraud_sql
from paylens.session import BLOCK_ROWS
from tests.builders import at, collect_column, payments
from tests.compare import assert_same_rows, run_sql, to_pandas


@pytest.fixture(params=[1_000, 2], ids=["whole keys", "split keys"])
def any_block_size(request, tune):
    tune(BLOCK_ROWS, request.param)


def test_velocity_is_grouped_by_card_prefix(spark):
    rows = [
        {"transaction_time": at(second), "pan": f"123456_{second}"}
        for second in (0, 10, 71)
    ]
    assert collect_column(fraud_features(payments(spark, rows)), VELOCITY) == [1, 2, 1]
    assert collect_column(
        fraud_features(payments(spark, rows), prefix_length=9), VELOCITY
    ) == [1, 1, 1]


def test_velocity_window_includes_60s_boundary_and_excludes_later_ties(
    spark, any_block_size
):
    txns = payments(
        spark, [{"transaction_time": at(second)} for second in (0, 0, 60, 61, 122)]
    )
    assert collect_column(fraud_features(txns), VELOCITY) == [1, 2, 3, 2, 1]


def test_percentile_counts_strictly_smaller_amounts(spark, any_block_size):
    txns = payments(
        spark,
        [{"transaction_amount": a} for a in (100, 200, 100, 300, None)],
        transaction_time=at(),
    )
    assert collect_column(fraud_features(txns), PERCENTILE) == [0.5, 0.5, 0, 0.75, 0]


def test_features_match_sql_when_hot_keys_are_split(spark, data_dir, tune):
    tune(BLOCK_ROWS, 150)
    assert_same_rows(
        fraud.fraud_features(spark, data_dir),
        run_sql(fraud_sql.FRAUD_FEATURES, data_dir),
    )


def test_mismatch_flags_only_domestic_scheme_used_abroad(spark):
    cases = [
        ("VERVE", "US", 1),
        ("VERVE", "NG", 0),
        ("MASTERCARD", "US", 0),
        ("verve", "us", 1),
    ]
    cases += [
        ("verve", "nigeria", 0),
        ("verve", None, 0),
        ("verve", "NA", 0),
        ("verve", " NG", 1),
        (None, "US", 0),
    ]
    txns = payments(
        spark,
        [
            {"scheme": scheme, "terminal_country": country}
            for scheme, country, _ in cases
        ],
    )
    assert collect_column(fraud_features(txns, include_untimed=True), MISMATCH) == [
        case[2] for case in cases
    ]


def test_failed_foreign_payment_rule_requires_twenty_smaller_prior_payments(spark):
    rows = [
        {"transaction_time": at(100 * n), "transaction_amount": 1e6 * n}
        for n in range(1, 22)
    ]
    scored_df = score_payments(
        fraud_features(payments(spark, rows, scheme="VERVE", terminal_country="US"))
    )
    assert collect_column(scored_df, "trigger_reason") == [""] * 20 + [
        "Failed high-value foreign mismatch (amount=21000000.0)"
    ]


def test_model_reason_is_listed_first_and_rules_preserve_risk_score(spark):
    features_df = fraud_features(payments(spark, [{}] * 4, transaction_time=at()))
    input_df = features_df.withColumns(
        {"derived_vol_deviation": lit(0.25), "derived_val_deviation": lit(-0.314)}
    )
    last_row = score_payments(input_df, risk=lit(0.61)).orderBy("id").collect()[-1]
    assert last_row.risk_score == 0.61
    assert last_row.trigger_reason == (
        "ML Anomaly (Score: 0.61) | Velocity Breach (4 txns/60s) | Volume Anomaly (+25.0%) | Value Anomaly (-31.4%)"
    )


def test_rules_use_deviations_from_last_closed_period(spark):
    rows = [
        {"transaction_time": at(100 * n, days=day)}
        for n, day in enumerate([0, 1, 1, 5])
    ]
    txns = with_deviations(payments(spark, rows, merchant_id="M"), period="daily")
    assert collect_column(score_payments(fraud_features(txns)), "trigger_reason") == [
        "",
        "",
        "",
        "Volume Anomaly (+100.0%)",
    ]


def test_missing_alert_template_falls_back_to_general_volume_template(spark):
    flagged_df = payments(spark, [{"pan": "1"}, {"terminal_id": ""}]).withColumn(
        "is_flagged", lit(True)
    )
    alerts_df = build_alerts(flagged_df, alert_type="VALUE")
    templates = AlertTemplates().wording
    assert collect_column(alerts_df, "title") == [
        "VALUE Anomaly Detected (CARDS)",
        "VALUE Anomaly Detected (GENERAL)",
    ]
    assert collect_column(alerts_df, "prompt") == [
        templates["VOLUME", "GENERAL"][0],
        templates["VALUE", "GENERAL"][0],
    ]


def test_rerun_publishes_only_new_alerts(spark, output):
    publish_rule_alerts(payments(spark, [{}] * 5, transaction_time=at()), output)
    assert collect_column(
        publish_rule_alerts(payments(spark, [{}] * 6, transaction_time=at()), output),
        "id",
    ) == [4, 5, 6]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_deviation_alerts_match_sql_except_for_rounding_ties(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = fraud.deviation_rule_alerts(spark, input_dir).toArrow()
    expected = run_sql(fraud_sql.DEVIATION_ALERTS, input_dir)
    assert_same_rows(
        actual.drop_columns("trigger_reason"), expected.drop_columns("trigger_reason")
    )

    actual_reasons, expected_reasons = (
        to_pandas(table.sort_by("id"))["trigger_reason"] for table in (actual, expected)
    )
    pct_pattern = r"(\d+\.\d)(?=%)"
    assert actual_reasons.str.replace(pct_pattern, "#", regex=True).equals(
        expected_reasons.str.replace(pct_pattern, "#", regex=True)
    )
    abs_diffs = (
        actual_reasons.str.extractall(pct_pattern).astype(float)
        - expected_reasons.str.extractall(pct_pattern).astype(float)
    )[0].abs()
    assert abs_diffs.max() < 0.11
