"""DuckDB reference queries for :mod:`paylens.queries.business`."""

from paylens.queries.shared_sql import (
    LATEST_TIME,
    PAYMENT_CTES,
    PERIOD_CTE,
    full_days_between,
)

_REVENUE_METRICS = """coalesce(sum(transaction_amount), 0) AS revenue, count(DISTINCT pan) AS cards,
    coalesce(revenue / nullif(cards, 0), 0) AS arpu"""

_OPERATIONS_METRICS = """count(settlement_date) / count(*) AS settlement_accuracy,
    CASE WHEN settlement_accuracy < 0.95 THEN 'Reduced Settlement Accuracy' ELSE 'Healthy' END AS settlement_status,
    count(dispute_id) / count(*) AS chargeback_rate,
    coalesce(sum(transaction_amount) FILTER (dispute_id IS NOT NULL), 0) AS chargeback_value"""

_CHURN_DIRECTION = "CASE WHEN churn_rate > 0.05 THEN 'increase' WHEN churn_rate < 0.05 THEN 'decrease' END AS direction"

_IDLE_DAYS = full_days_between("max(transaction_time)")

CHURN_LABELS = f"""
WITH {PAYMENT_CTES}
SELECT pan, max(transaction_time) AS last_time, {_IDLE_DAYS} AS days_since_last,
    coalesce({_IDLE_DAYS} > 30, false) AS is_churned
FROM payments WHERE pan IS NOT NULL GROUP BY pan"""

CHURN_RATE = f"""
SELECT count(*) AS cards, count(*) FILTER (is_churned) AS churned,
    coalesce(churned / nullif(cards, 0), 0) AS churn_rate, (churn_rate - 0.05) / 0.05 AS change, {_CHURN_DIRECTION},
    upper(direction[1]) || direction[2:] || ' in Customer Churn Rate' AS title
FROM ({CHURN_LABELS})"""

MONTHLY_CHURN = f"""
WITH {PAYMENT_CTES},
months AS (SELECT month, max(transaction_time) AS as_of FROM timed GROUP BY month),
seen AS (
    SELECT m.month, as_of, pan, {full_days_between("max(transaction_time)", "as_of")} > 30 AS is_churned
    FROM months m JOIN timed t ON t.transaction_time <= m.as_of GROUP BY 1, 2, 3)
SELECT month, as_of, count(pan) AS cards, count(pan) FILTER (is_churned) AS churned,
    coalesce(churned / nullif(cards, 0), 0) AS churn_rate, {_CHURN_DIRECTION}
FROM seen GROUP BY 1, 2"""

CARD_REPLACEMENTS = f"""
WITH {PAYMENT_CTES}, due AS (SELECT pan, due_date FROM payments WHERE pan IS NOT NULL AND due_date IS NOT NULL)
SELECT 0 AS target_month, pan, max(due_date) AS due_date FROM due GROUP BY pan
UNION ALL SELECT month(due_date)::INTEGER, pan, max(due_date) FROM due GROUP BY 1, 2"""

CROSS_SELL_CARDS = """
SELECT pan, count(*) AS volume, min(scheme) AS scheme FROM card_txns t WHERE pan IS NOT NULL
GROUP BY pan HAVING count(*) > 10 AND count(DISTINCT t.scheme) = 1"""

OUTREACH_LIST = f"""
WITH {PAYMENT_CTES},
cards AS (
    SELECT pan, count(*) AS frequency, coalesce(sum(transaction_amount), 0) AS monetary, max(p.due_date) AS due_date,
        coalesce({_IDLE_DAYS} > 30, false) AS is_churned, count(*) > 10 AND count(DISTINCT scheme) = 1 AS cross_sell,
        coalesce(date_diff('month', {LATEST_TIME}, max(p.due_date)) = 1, false) AS replacement_due
    FROM payments p WHERE pan IS NOT NULL GROUP BY pan)
SELECT * FROM cards WHERE is_churned OR cross_sell OR replacement_due"""

ONBOARDING_COHORTS = f"""
WITH {PAYMENT_CTES},
merchants AS (
    SELECT min(month) AS month, {_IDLE_DAYS} > 30 AS is_churned, coalesce(sum(transaction_amount), 0) AS takings
    FROM timed WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT month, count(*) AS merchant_count, count(*) FILTER (is_churned) AS churned,
    churned / merchant_count AS churn_rate, sum(takings) AS revenue,
    coalesce(sum(takings) FILTER (is_churned), 0) AS churned_revenue
FROM merchants GROUP BY month"""

MERCHANT_ONBOARDING = f"SELECT month, merchant_count FROM ({ONBOARDING_COHORTS})"

REVENUE_PER_USER = f"SELECT {_REVENUE_METRICS} FROM card_txns"

EXACT_ROLLING_REVENUE_PER_USER = f"""
WITH {PAYMENT_CTES}, days AS (SELECT DISTINCT department, ds FROM timed)
SELECT d.department, d.ds, {_REVENUE_METRICS}
FROM days d JOIN timed t ON t.department = d.department AND t.ds BETWEEN d.ds - 29 AND d.ds GROUP BY 1, 2"""

TERMINAL_GEOGRAPHY = """
SELECT terminal_id, count(*) AS volume, coalesce(sum(transaction_amount), 0) AS value,
    count(*) / avg(count(*)) OVER () - 1 AS deviation_pct
FROM card_txns WHERE terminal_id IS NOT NULL GROUP BY terminal_id"""

PEAK_TIMES = f"""
WITH {PAYMENT_CTES} SELECT hour(transaction_time)::INTEGER AS hour, count(*) AS txn_count FROM timed GROUP BY 1"""

SETTLEMENT = """
SELECT count(settlement_date) AS settled_count, count(*) - settled_count AS unsettled_count,
    coalesce(settled_count / nullif(count(*), 0), 0) AS accuracy,
    CASE WHEN accuracy < 0.95 THEN 'Reduced Settlement Accuracy' ELSE 'Healthy' END AS status
FROM card_txns"""

CHARGEBACKS = """
SELECT count(dispute_id) AS volume, coalesce(sum(transaction_amount) FILTER (dispute_id IS NOT NULL), 0) AS value,
    coalesce(volume / nullif(count(*), 0), 0) AS rate
FROM card_txns"""

PERIOD_KPIS = f"""
WITH {PAYMENT_CTES}, {PERIOD_CTE}
SELECT period, period_start, count(*) AS txn_count, {_REVENUE_METRICS}, {_OPERATIONS_METRICS} FROM by_period GROUP BY 1, 2"""

ACQUIRER_SCORECARD = f"""
WITH {PAYMENT_CTES}
SELECT acquirer_institution_id, month, count(*) AS txn_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS traffic_share,
    avg((status = '200')::INTEGER) AS success_rate, coalesce(avg(msc) FILTER (status IS NOT NULL), 0) AS avg_msc,
    {_OPERATIONS_METRICS}
FROM timed WHERE acquirer_institution_id IS NOT NULL GROUP BY 1, 2"""
