"""Churn, revenue per user, cards, merchants, terminals, settlement and chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import customers, kpis
from paylens.plans.insights import build_churn_log_entries, churn_insight
from paylens.session import checkpoint, scratch_folder
from paylens.sources.catalog import read_payments
from paylens.sources.insight_log import InsightLog


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's days of inactivity, labelling it as churned after more than 30."""
    return customers.compute_churn_labels(read_payments(spark, data_dir))


def churn_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate with the 5% benchmark and append any alert to the insight log."""
    insight = checkpoint(churn_insight(read_payments(spark, data_dir)))
    InsightLog(spark, scratch_folder(spark, "insight-log")).append(
        build_churn_log_entries(insight, run_id=0)
    )
    return insight


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate as of the end of each month."""
    return customers.compute_monthly_churn(read_payments(spark, data_dir))


def card_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's replacement due date, overall (target month 0) and per calendar month."""
    return customers.build_replacement_calendar(read_payments(spark, data_dir))


def cross_sell_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-volume cards that use only one scheme."""
    return customers.find_cross_sell_leads(read_payments(spark, data_dir))


def card_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholders to contact about churn, scheme cross-sell or card replacement."""
    return customers.build_outreach_list(read_payments(spark, data_dir))


def merchant_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new merchants by the month of their first payment."""
    return customers.count_new_merchants_by_month(read_payments(spark, data_dir))


def onboarding_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant churn and churned revenue for each monthly onboarding cohort."""
    return customers.compute_onboarding_cohorts(read_payments(spark, data_dir))


def arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per user, treating each card as a user."""
    return kpis.revenue_per_user(read_payments(spark, data_dir))


def rolling_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day revenue, approximate active card count and ARPU per department and day."""
    return kpis.compute_rolling_arpu(read_payments(spark, data_dir))


def terminal_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's volume, value and deviation from the average terminal volume."""
    return kpis.terminal_geography(read_payments(spark, data_dir))


def peak_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by hour of day."""
    return kpis.peak_times(read_payments(spark, data_dir))


def settlement_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of settled payments, with a warning status below 95%."""
    return kpis.settlement(read_payments(spark, data_dir))


def chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, value and rate of disputed payments."""
    return kpis.summarise_chargebacks(read_payments(spark, data_dir))


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARPU, settlement and chargeback KPIs by day, week and month."""
    return kpis.compute_period_kpis(read_payments(spark, data_dir))


def acquirer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic, success, fee, settlement and chargeback metrics per acquirer."""
    return kpis.build_acquirer_scorecard(read_payments(spark, data_dir))
