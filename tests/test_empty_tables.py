"""Tests for every query on tables that are empty except for one payment with only its id set."""

import inspect

import pytest

from paylens.errors import NotFittedError
from paylens.queries import (
    business,
    features,
    forecast,
    fraud,
    ingest,
    insights,
    live,
    monitoring,
    routing,
    segmentation,
)
from tests.awkward_tables import write_tables

QUERIES = [
    function
    for module in (
        business,
        features,
        forecast,
        fraud,
        ingest,
        insights,
        live,
        monitoring,
        routing,
        segmentation,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("_", "read_"))
]

BLANK_PAYMENT_ROW_COUNTS = {
    "arpu": 1,
    "card_prefix_velocity": 1,
    "chargebacks": 1,
    "chronological_split": 1,
    "churn_alert": 1,
    "daily_feature_correlation": 225,
    "data_profile_report": 21,
    "drift_report": 4,
    "earliest_transactions": 1,
    "feed_drift_report": 4,
    "fraud_features": 1,
    "fraud_rule_scores": 1,
    "fraud_settings_backtest": 24,
    "insight_log_append": 1,
    "insight_report": 5,
    "merchant_amount_percentile": 1,
    "merchant_amount_thresholds": 1,
    "merge_nightly_dumps": 1,
    "nightly_refresh": 6,
    "rule_chargeback_overlap": 3,
    "settlement_accuracy": 1,
}


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("blank")
    write_tables(folder, card_txns=[{"id": 1}])
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_input(result_of, blank_dir, query):
    if query is live.stream_model_scoring:
        with pytest.raises(NotFittedError):
            result_of(blank_dir)
    else:
        assert len(result_of(blank_dir)) == BLANK_PAYMENT_ROW_COUNTS.get(
            query.__name__, 0
        )
