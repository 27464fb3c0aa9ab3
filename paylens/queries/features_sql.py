"""DuckDB reference queries for :mod:`paylens.queries.features`."""

from paylens.queries.shared_sql import LATEST_TIME, PAYMENT_CTES

_FEATURE_VIEW_CTES = f"""{PAYMENT_CTES},
health AS (
    SELECT merchant_id AS merchant, ds, (ds + 1)::TIMESTAMP AS event_timestamp,
        coalesce(sum(amount_due_merchant), 0) AS total_amount_due, count(*) AS txn_count,
        count(dispute_id) / count(*) AS dispute_rate, avg(is_bespoke::INTEGER) AS is_bespoke_rate
    FROM timed WHERE merchant_id IS NOT NULL GROUP BY merchant_id, ds),
velocity AS (
    SELECT a.pan AS cardholder, a.transaction_time AS event_timestamp, a.id, count(*)::DOUBLE AS derived_velocity_60s
    FROM timed a JOIN timed b ON a.pan[1:6] = b.pan[1:6]
        AND b.transaction_time BETWEEN a.transaction_time - INTERVAL 60 SECOND AND a.transaction_time
        AND (b.transaction_time < a.transaction_time OR b.id <= a.id)
    GROUP BY ALL),
lookups AS (SELECT DISTINCT * REPLACE (event_timestamp AT TIME ZONE 'UTC' AS event_timestamp) FROM feature_lookups)"""

MERCHANT_DAYS = f"WITH {_FEATURE_VIEW_CTES} SELECT * FROM health"

MERCHANT_HEALTH_LOOKUPS = f"""
WITH {_FEATURE_VIEW_CTES}
SELECT lookup_id, l.merchant, l.event_timestamp, h.event_timestamp AS feature_timestamp,
    total_amount_due, txn_count, dispute_rate, is_bespoke_rate
FROM lookups l LEFT JOIN health h ON l.merchant = h.merchant
    AND h.event_timestamp BETWEEN l.event_timestamp - INTERVAL 86400 SECOND AND l.event_timestamp
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY h.event_timestamp DESC) = 1"""

CARD_VELOCITY_LOOKUPS = f"""
WITH {_FEATURE_VIEW_CTES}
SELECT lookup_id, l.cardholder, l.event_timestamp, v.event_timestamp AS feature_timestamp, derived_velocity_60s
FROM lookups l LEFT JOIN velocity v ON l.cardholder = v.cardholder
    AND v.event_timestamp BETWEEN l.event_timestamp - INTERVAL 3600 SECOND AND l.event_timestamp
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY v.event_timestamp DESC, v.id DESC) = 1"""

ONLINE_FEATURES = f"""
WITH {_FEATURE_VIEW_CTES},
newest AS (
    SELECT 'merchant_health' AS view_name, merchant AS entity, * EXCLUDE (merchant, ds), 86400 AS lifetime
    FROM health QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY ds DESC) = 1
    UNION ALL BY NAME
    SELECT 'pan_velocity' AS view_name, cardholder AS entity, event_timestamp, derived_velocity_60s, 3600 AS lifetime
    FROM velocity QUALIFY row_number() OVER (PARTITION BY cardholder ORDER BY event_timestamp DESC, id DESC) = 1)
SELECT * EXCLUDE (lifetime),
    event_timestamp + to_seconds(lifetime) >= (SELECT max(ds) + 1 + INTERVAL 5 MINUTE FROM timed) AS is_live
FROM newest"""

SERVABLE_MERCHANT_HEALTH = f"""
WITH {_FEATURE_VIEW_CTES}
SELECT * EXCLUDE (ds) FROM health WHERE event_timestamp BETWEEN {LATEST_TIME} - INTERVAL 86400 SECOND AND {LATEST_TIME}
QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY ds DESC) = 1"""
