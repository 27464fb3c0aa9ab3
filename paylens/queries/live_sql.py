"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.live`, run on all messages as one batch."""

from paylens.queries.ingest_sql import PARSED_MESSAGE_CTES
from paylens.queries.shared_sql import ALERT_CATEGORY, PAYMENT_CTES, SCHEME_MISMATCH

_ARRIVAL_CTES = f"""{PARSED_MESSAGE_CTES},
arrivals AS (
    SELECT *, row_number() OVER (ORDER BY received_at, message_id) AS turn,
        received_at > transaction_time + INTERVAL 3600 SECOND AS is_late,
        coalesce(pan[1:6], 'UNKNOWN') AS pan_prefix, coalesce(merchant_id, 'UNKNOWN') AS merchant,
        coalesce(transaction_amount, 0) AS amount
    FROM usable)"""

_VELOCITY_WINDOW_CONDITION = """b.turn <= a.turn AND NOT a.is_late AND NOT b.is_late
    AND b.transaction_time BETWEEN a.transaction_time - INTERVAL 60 SECOND AND a.transaction_time"""

_FEATURE_CTES = f"""{_ARRIVAL_CTES},
velocities AS (
    SELECT a.message_id, a.pan_prefix, a.is_late, greatest(count(b.turn), 1) AS derived_velocity_60s
    FROM arrivals a LEFT JOIN arrivals b ON a.pan_prefix = b.pan_prefix AND {_VELOCITY_WINDOW_CONDITION}
    GROUP BY ALL),
percentiles AS (
    SELECT a.message_id, a.merchant, count(*) AS seen,
        CASE WHEN seen = 1 THEN 0.5 ELSE count(*) FILTER (b.amount < a.amount) / seen END AS derived_amount_percentile
    FROM arrivals a JOIN arrivals b ON a.merchant = b.merchant AND b.turn <= a.turn
    GROUP BY 1, 2)"""

LIVE_VELOCITY = f"WITH {_FEATURE_CTES} SELECT * FROM velocities"

LIVE_PERCENTILE = f"WITH {_FEATURE_CTES} SELECT * FROM percentiles"

LIVE_RULE_TRIGGERS = f"""
WITH {_FEATURE_CTES}
SELECT message_id, derived_velocity_60s AS velocity, derived_amount_percentile AS amount_percentile,
    {SCHEME_MISMATCH} AS scheme_mismatch,
    concat_ws(',',
        CASE WHEN velocity > 3 THEN 'velocity' END,
        CASE WHEN abs(derived_vol_deviation) > 0.2 THEN 'volume' END,
        CASE WHEN abs(derived_val_deviation) > 0.2 THEN 'value' END,
        CASE WHEN scheme_mismatch = 1 AND amount_percentile > 0.95 AND status IS DISTINCT FROM '200'
            THEN 'failed_foreign' END) AS triggers,
    CASE WHEN triggers <> '' THEN {ALERT_CATEGORY} END AS category
FROM arrivals JOIN velocities USING (message_id) JOIN percentiles USING (message_id)"""

RUNNING_BENCHMARK_DEVIATIONS = f"""
WITH {PAYMENT_CTES}, {_ARRIVAL_CTES},
usual AS (
    SELECT merchant_id, count(*) / count(DISTINCT ds) AS volume, sum(transaction_amount) / count(DISTINCT ds) AS value
    FROM timed GROUP BY 1),
totals AS (
    SELECT message_id, merchant_id, transaction_time::DATE AS ds,
        count(*) OVER so_far AS day_volume, sum(amount) OVER so_far AS day_value
    FROM arrivals WHERE merchant_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY merchant_id, transaction_time::DATE ORDER BY turn))
SELECT totals.*, CASE WHEN volume > 0 THEN (day_volume - volume) / volume ELSE 0 END AS vol_deviation,
    CASE WHEN value > 1e-8 THEN (day_value - value) / value ELSE 0 END AS val_deviation,
    CASE WHEN vol_deviation - 0.2 > 1e-9 THEN 'VOLUME' WHEN val_deviation - 0.2 > 1e-9 THEN 'VALUE' END AS alert_type
FROM totals LEFT JOIN usual USING (merchant_id)"""

LANDED_MESSAGES = f"""
WITH {_ARRIVAL_CTES}
SELECT transaction_time::DATE::VARCHAR AS bucket, count(*) AS messages, sum(amount) AS total_amount,
    count(*) FILTER (is_late) AS late_messages, count(*) FILTER (received_at < transaction_time) AS early_messages
FROM arrivals GROUP BY 1
UNION ALL
SELECT 'quarantine', count(*), NULL, NULL, NULL FROM verdicts WHERE reject_reason IS NOT NULL HAVING count(*) > 0"""

LIVE_DAILY_REVENUE = f"""
WITH {_ARRIVAL_CTES}
SELECT transaction_time::DATE AS ds, sum(amount) AS y, coalesce(sum(msc), 0) AS total_msc, count(*) AS txn_count,
    count(DISTINCT terminal_id) AS unique_terminals, count(*) FILTER (department = 'cipa') AS education_txn_count,
    count(issuer_country) AS foreign_card_count
FROM arrivals GROUP BY 1"""

LATEST_CARD_VELOCITY = f"""
WITH {_ARRIVAL_CTES}
SELECT a.pan AS cardholder, a.message_id, a.transaction_time, count(*)::DOUBLE AS derived_velocity_60s,
    a.transaction_time + INTERVAL 3600 SECOND >= (SELECT max(received_at) FROM verdicts) AS is_live
FROM arrivals a JOIN arrivals b ON a.pan[1:6] = b.pan[1:6] AND {_VELOCITY_WINDOW_CONDITION}
GROUP BY a.pan, a.message_id, a.transaction_time, a.turn
QUALIFY row_number() OVER (PARTITION BY a.pan ORDER BY a.transaction_time DESC, a.turn DESC) = 1"""

LIVE_ROUTING_STATS = f"""
WITH {PARSED_MESSAGE_CTES},
outcomes AS (
    SELECT acquirer_institution_id, issuer_institution_id, scheme, status, msc, false AS is_live FROM card_txns
    UNION ALL SELECT acquirer_institution_id, issuer_institution_id, scheme, status, msc, true FROM usable)
SELECT acquirer_institution_id, coalesce(issuer_institution_id, 'UNKNOWN') AS issuer_institution_id,
    coalesce(scheme, 'UNKNOWN') AS scheme, count(*) AS total_txns, count(*) FILTER (is_live) AS live_txns,
    count(*) FILTER (status = '200') AS success_count, success_count / total_txns AS success_rate,
    coalesce(avg(msc), 0) AS avg_msc
FROM outcomes WHERE acquirer_institution_id IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2, 3"""
