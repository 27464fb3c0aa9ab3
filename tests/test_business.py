"""Tests for business metric edge cases and for metrics that SQL cannot reproduce exactly."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from paylens.operators import customers, kpis
from paylens.queries import business, business_sql
from paylens.sources.catalog import read_payments
from tests.builders import at, collect_column, make_df, payments
from tests.compare import assert_same_rows, run_sql, to_pandas


def test_arpu_includes_revenue_from_null_pans(spark):
    rows = [
        {"pan": pan, "transaction_amount": amount}
        for pan, amount in [("a", 10), ("a", 20), (None, 30)]
    ]
    assert kpis.revenue_per_user(payments(spark, rows)).first().arpu == 60


def test_churn_uses_elapsed_days_not_calendar_days(spark):
    rows = [
        {"pan": "a", "transaction_time": at(3_600)},
        {"pan": "b", "transaction_time": at()},
        {"pan": "c"},
    ]
    labels = customers.compute_churn_labels(
        payments(spark, [*rows, {"transaction_time": at(days=31)}])
    )
    assert collect_column(labels, "is_churned", "pan") == [False, True, False]


def test_settlement_rate_of_95_percent_is_healthy(spark):
    assert (
        kpis.settlement(payments(spark, [{}] + [{"settlement_date": at()}] * 19))
        .first()
        .status
        == "Healthy"
    )


@pytest.mark.parametrize(
    "rate, benchmark, change",
    [
        (0.0, 0.05, "-100.0%"),
        (0.05625, 0.05, "+12.5%"),
        (0.05, 0.05, None),
        (0.1, 0, "+0.0%"),
    ],
)
def test_churn_alert_reports_change_against_benchmark(spark, rate, benchmark, change):
    rates = make_df(
        spark, [{"churn_rate": rate}], "cards long, churned long, churn_rate double"
    )
    row = customers.with_churn_alert(rates, benchmark).first()
    if change is None:
        assert (row.direction, row.title, row.alert) == (None, None, None)
    else:
        alert = json.loads(row.alert)
        assert list(alert) == [
            "prompt",
            "title",
            "description",
            "data_snapshot",
            "recommendation",
        ]
        assert (alert["title"], alert["data_snapshot"]["change"]) == (row.title, change)


def test_card_replacements_match_calendar_filtered_by_target_month(spark, awkward_dir):
    txns = read_payments(spark, awkward_dir)
    for month in (None, 7):
        expected = customers.build_replacement_calendar(txns).where(
            col("target_month") == (month or 0)
        )
        assert_same_rows(
            customers.find_card_replacements(txns, month), expected.drop("target_month")
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_churn_metrics_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        business.churn_alert(spark, folder).drop("alert"),
        run_sql(business_sql.CHURN_RATE, folder),
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_rolling_revenue_is_exact_and_card_counts_are_within_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    key_cols = ["department", "ds"]
    estimate = business.rolling_arpu(spark, folder).toArrow()
    exact = run_sql(business_sql.EXACT_ROLLING_REVENUE_PER_USER, folder)
    assert_same_rows(
        estimate.select([*key_cols, "revenue"]), exact.select([*key_cols, "revenue"])
    )
    metrics = [
        to_pandas(table).sort_values(key_cols)[["cards", "arpu"]]
        for table in (estimate, exact)
    ]
    np.testing.assert_allclose(*metrics, rtol=0.03)
