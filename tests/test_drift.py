"""Tests for drift metrics, using cases that can be verified by hand."""

import math

import pytest
from pyspark.sql.functions import col, sqrt

from paylens.functions.significance import chi_square_p_value, ks_p_value
from paylens.operators.drift import compare_datasets, run_grouped_drift_tests
from paylens.queries import monitoring, monitoring_sql
from tests.builders import collect_column, payments
from tests.compare import assert_same_rows, run_sql, to_pandas


def collect_drift_report(spark, baseline: list[dict], current: list[dict]) -> dict:
    return {
        row.column_name: row
        for row in compare_datasets(
            payments(spark, baseline), payments(spark, current)
        ).collect()
    }


def test_measures_numeric_and_categorical_drift(spark):
    baseline = [
        {"transaction_amount": amount, "status": "200", "department": "x"}
        for amount in (0, 2)
    ]
    current = [
        {"transaction_amount": amount, "status": "500", "department": "x"}
        for amount in (1, 3)
    ]
    report = collect_drift_report(spark, baseline, current)
    amount = report["transaction_amount"]
    status = report["status"]
    department = report["department"]
    assert (amount.ks, amount.distance, amount.chi_square) == (0.5, 1, None)
    assert (status.chi_square, status.distance) == pytest.approx(
        (4, math.sqrt(math.log(2)))
    )
    assert (department.chi_square, department.distance, department.drifted) == (
        0,
        0,
        False,
    )
    assert (amount.drifted_columns, amount.drift_share) == (2, 0.5)


def test_empty_sample_yields_null_metrics_and_no_drift(spark):
    report = collect_drift_report(
        spark, [{"transaction_amount": 1}], [{"status": "200"}]
    )
    assert len(report) == 4
    for row in report.values():
        assert (row.ks, row.chi_square, row.distance, row.drifted) == (
            None,
            None,
            None,
            False,
        )


def test_distance_is_finite_for_constant_baseline(spark):
    report = collect_drift_report(
        spark, [{"transaction_amount": 0.1}] * 3, [{"transaction_amount": 1.1}]
    )
    assert report["transaction_amount"].distance == pytest.approx(1_000)


def test_drift_requires_significance_and_effect_size_at_any_sample_size(spark):
    cases = {
        (2, 2): (False, False),
        (20, 20): (True, True),
        (20_000, 400): (True, False),
    }
    cases |= {(size, 40): (False, False) for size in (1_000, 1_001)} | {
        (size, 80): (True, True) for size in (1_000, 1_001)
    }
    rows = [
        {
            "merchant_id": str((size, shift)),
            "is_bespoke": is_current,
            "transaction_amount": n + is_current * shift,
        }
        for size, shift in cases
        for is_current in (False, True)
        for n in range(size)
    ]
    results = run_grouped_drift_tests(
        payments(spark, rows), col("is_bespoke"), "merchant_id"
    ).collect()
    assert {row.merchant_id: (row.is_significant, row.drifted) for row in results} == {
        str(case): expected for case, expected in cases.items()
    }


def test_p_values_match_published_critical_values(spark):
    sizes = spark.createDataFrame([(20,), (1_000,), (5_000_000_000,)], "size long")
    ks_p = ks_p_value(1.358 * sqrt(2 / col("size")), col("size"), col("size"))
    assert collect_column(sizes, ks_p, "size") == pytest.approx([0.05] * 3, abs=1e-4)
    critical_values = [
        (0, 0.0),
        (1, 3.841),
        (2, 5.991),
        (5, 11.070),
        (100, 124.342),
        (2_000, 2_105.154),
    ]
    statistics_df = spark.createDataFrame(
        critical_values, "degrees long, statistic double"
    )
    chi_square_p = chi_square_p_value(col("statistic"), col("degrees"))
    assert collect_column(statistics_df, chi_square_p, "degrees") == pytest.approx(
        [1] + [0.05] * 5, abs=1e-4
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_owner_drift_metrics_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = monitoring.owner_drift_tests(spark, folder).toArrow()
    expected = run_sql(monitoring_sql.OWNER_DRIFT, folder)
    assert_same_rows(actual.select(expected.column_names), expected)
    results = to_pandas(actual)
    assert results["p_value"].between(0, 1).all()
    assert results["drifted"].equals(
        (results["p_value"] < 0.05) & (results["distance"] >= 0.1)
    )
