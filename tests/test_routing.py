"""Tests for router training and acquirer recommendations."""

import pytest

from paylens.errors import NotFittedError
from paylens.plans.routing import Router
from tests.builders import make_df, payments

REQUEST_SCHEMA = "request_id long, issuer_id string, scheme string"


def history(spark, *routes: tuple[str, str, int, float]):
    """Build ten payments for each (acquirer, issuer, success count, merchant service charge) tuple."""
    rows = [
        {
            "acquirer_institution_id": acquirer,
            "issuer_institution_id": issuer,
            "msc": msc,
            "status": status,
        }
        for acquirer, issuer, success_count, msc in routes
        for status in ["200"] * success_count + ["500"] * (10 - success_count)
    ]
    return payments(spark, rows, scheme="VISA")


def collect_recommendations(router: Router, *requests: tuple[str | None, str]) -> list:
    rows = [
        {"request_id": n, "issuer_id": issuer, "scheme": scheme}
        for n, (issuer, scheme) in enumerate(requests)
    ]
    return (
        router.recommend(make_df(router.spark, rows, REQUEST_SCHEMA))
        .orderBy("request_id")
        .collect()
    )


def test_requests_fall_back_from_issuer_to_scheme_to_error(spark, output):
    router = Router(spark, output)
    router.train(
        history(spark, ("X", "I1", 9, 10), ("Y", "I1", 8, 5), ("Z", "I2", 10, 20))
    )
    results = collect_recommendations(
        router, ("I1", "VISA"), ("I2", "VISA"), ("I9", "VISA"), ("I1", "AMEX")
    )
    assert [(row.matched, row.recommended_acquirer) for row in results] == [
        ("issuer", "Y"),
        ("issuer", "Z"),
        ("scheme", "Y"),
        ("none", None),
    ]
    assert [row.score for row in results[:3]] == pytest.approx([0.56, 0.7, 0.56])
    assert [row.error for row in results] == [
        None,
        None,
        None,
        "No data found for scheme AMEX",
    ]


def test_retraining_overwrites_stats_and_ties_break_by_acquirer_name(spark, output):
    router = Router(spark, output)
    router.train(history(spark, ("A", None, 10, 1)))
    router.train(
        history(spark, ("C", None, 5, 10.1), ("B", None, 5, 10.1), ("B", None, 5, 10.1))
    )
    (result,) = collect_recommendations(router, ("NaN", "VISA"))
    assert (result.matched, result.recommended_acquirer, result.score) == (
        "issuer",
        "B",
        pytest.approx(0.2),
    )


def test_untrained_router_raises_not_fitted_error(spark, output):
    with pytest.raises(NotFittedError):
        collect_recommendations(Router(spark, output), ("I1", "VISA"))
