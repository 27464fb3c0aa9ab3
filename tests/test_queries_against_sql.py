"""Compare every query expressible in SQL with its DuckDB reference result."""

import pytest

from paylens.queries import (
    business,
    business_sql,
    features,
    features_sql,
    forecast,
    forecast_sql,
    fraud,
    fraud_sql,
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    live,
    live_sql,
    monitoring,
    monitoring_sql,
    routing,
    routing_sql,
    segmentation,
    segmentation_sql,
)
from paylens.session import BLOCK_ROWS
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingest.ingest_csv_dumps: ingest_sql.ACCEPTED_DUMP_RECORDS,
    ingest.dump_validation_report: ingest_sql.DUMP_VALIDATION,
    ingest.merge_nightly_dumps: ingest_sql.MERGED_HISTORY,
    ingest.ingest_json_messages: ingest_sql.TYPED_MESSAGES,
    fraud.card_prefix_velocity: fraud_sql.PREFIX_VELOCITY,
    fraud.merchant_amount_percentile: fraud_sql.AMOUNT_PERCENTILE,
    fraud.fraud_features: fraud_sql.FRAUD_FEATURES,
    fraud.fraud_rule_scores: fraud_sql.RULE_SCORES,
    fraud.fraud_alerts: fraud_sql.RULE_ALERTS,
    fraud.fraud_flag_summary: fraud_sql.FLAG_SUMMARY,
    fraud.rule_chargeback_overlap: fraud_sql.CHARGEBACK_OVERLAP,
    fraud.card_velocity_breaches: fraud_sql.CARD_BREACHES,
    fraud.merchant_amount_thresholds: fraud_sql.AMOUNT_THRESHOLDS,
    fraud.benchmark_deviation: fraud_sql.BENCHMARK_DEVIATIONS,
    features.merchant_daily_stats: features_sql.MERCHANT_DAYS,
    features.merchant_health_asof: features_sql.MERCHANT_HEALTH_LOOKUPS,
    features.card_velocity_asof: features_sql.CARD_VELOCITY_LOOKUPS,
    features.feature_store_update: features_sql.ONLINE_FEATURES,
    features.latest_features: features_sql.SERVABLE_MERCHANT_HEALTH,
    forecast.daily_forecast_features: forecast_sql.DAILY_FEATURES,
    forecast.owner_forecast_features: forecast_sql.OWNER_FEATURES,
    forecast.daily_feature_correlation: forecast_sql.FEATURE_CORRELATIONS,
    forecast.lag_baseline_errors: forecast_sql.LAG_ERRORS,
    segmentation.merchant_rfm: segmentation_sql.MERCHANT_PROFILES,
    segmentation.card_rfm_scaled: segmentation_sql.SCALED_CARD_PROFILES,
    business.churn_labels: business_sql.CHURN_LABELS,
    business.monthly_churn_trend: business_sql.MONTHLY_CHURN,
    business.card_replacements: business_sql.CARD_REPLACEMENTS,
    business.cross_sell_cards: business_sql.CROSS_SELL_CARDS,
    business.card_outreach_list: business_sql.OUTREACH_LIST,
    business.merchant_onboarding: business_sql.MERCHANT_ONBOARDING,
    business.onboarding_cohort_churn: business_sql.ONBOARDING_COHORTS,
    business.arpu: business_sql.REVENUE_PER_USER,
    business.terminal_geography: business_sql.TERMINAL_GEOGRAPHY,
    business.peak_times: business_sql.PEAK_TIMES,
    business.settlement_accuracy: business_sql.SETTLEMENT,
    business.chargebacks: business_sql.CHARGEBACKS,
    business.period_kpis: business_sql.PERIOD_KPIS,
    business.acquirer_scorecard: business_sql.ACQUIRER_SCORECARD,
    routing.routing_stats: routing_sql.ROUTING_STATS,
    routing.route_recommendations: routing_sql.RECOMMENDATIONS,
    routing.route_point_in_time: routing_sql.POINT_IN_TIME_RECOMMENDATIONS,
    routing.route_candidate_scores: routing_sql.CANDIDATE_SCORES,
    routing.routing_alpha_sweep: routing_sql.ALPHA_SWEEP,
    routing.routing_gain_estimate: routing_sql.GAIN_ESTIMATE,
    monitoring.data_profile_report: monitoring_sql.COLUMN_PROFILE,
    monitoring.amount_histogram: monitoring_sql.AMOUNT_HISTOGRAM,
    monitoring.top_terminal_owners: monitoring_sql.TOP_OWNERS,
    monitoring.earliest_transactions: monitoring_sql.EARLIEST_PAYMENTS,
    monitoring.chronological_split: monitoring_sql.CHRONOLOGICAL_SPLIT,
    monitoring.drift_report: monitoring_sql.DRIFT_BETWEEN_HALVES,
    monitoring.feed_drift_report: monitoring_sql.LIVE_FEED_DRIFT,
    monitoring.daily_amount_drift: monitoring_sql.DAILY_AMOUNT_DRIFT,
    monitoring.daily_category_drift: monitoring_sql.DAILY_CATEGORY_DRIFT,
    monitoring.owner_amount_drift: monitoring_sql.OWNER_AMOUNT_DRIFT,
    monitoring.nightly_refresh: monitoring_sql.NIGHTLY_ROW_COUNTS,
    insights.insight_report: insights_sql.INSIGHT_METRICS,
    insights.past_insights: insights_sql.REVIEW_PAGE,
    live.stream_velocity: live_sql.LIVE_VELOCITY,
    live.stream_amount_percentile: live_sql.LIVE_PERCENTILE,
    live.stream_fraud_scoring: live_sql.LIVE_RULE_TRIGGERS,
    live.stream_benchmark_alerts: live_sql.RUNNING_BENCHMARK_DEVIATIONS,
    live.stream_lake_ingest: live_sql.LANDED_MESSAGES,
    live.stream_daily_revenue: live_sql.LIVE_DAILY_REVENUE,
    live.stream_velocity_view: live_sql.LATEST_CARD_VELOCITY,
    live.stream_routing_stats: live_sql.LIVE_ROUTING_STATS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_sample_data(result_of, data_dir, query):
    assert_same_rows(result_of(data_dir), run_sql(REFERENCE_SQL[query], data_dir))


@parametrize_queries
def test_query_matches_sql_on_edge_case_data_with_hot_keys_split(
    result_of, awkward_dir, query
):
    assert_same_rows(
        result_of(awkward_dir, {BLOCK_ROWS: 40}),
        run_sql(REFERENCE_SQL[query], awkward_dir),
    )
