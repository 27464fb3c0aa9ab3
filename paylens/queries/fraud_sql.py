"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.fraud`."""

from paylens.queries.shared_sql import (
    ALERT_CATEGORY,
    PAYMENT_CTES,
    PERIOD_CTE,
    SCHEME_MISMATCH,
)

RULE_SCORING_CTES = f"""{PAYMENT_CTES},
keyed AS (
    SELECT *, coalesce(pan[1:6], 'UNKNOWN') AS pan_prefix, coalesce(merchant_id, 'UNKNOWN') AS merchant,
        coalesce(transaction_amount, 0) AS amount, {SCHEME_MISMATCH} AS derived_scheme_mismatch,
        CASE WHEN transaction_time IS NOT NULL THEN row_number() OVER (ORDER BY transaction_time, id) END AS turn
    FROM payments),
velocities AS (
    SELECT a.id, count(*) AS derived_velocity_60s
    FROM keyed a JOIN keyed b ON a.pan_prefix = b.pan_prefix AND b.turn <= a.turn
        AND b.transaction_time >= a.transaction_time - INTERVAL 60 SECOND
    GROUP BY a.id),
percentiles AS (
    SELECT a.id, count(*) AS seen,
        CASE WHEN count(*) = 1 THEN 0.5 ELSE count(*) FILTER (b.amount < a.amount) / count(*) END
            AS derived_amount_percentile
    FROM keyed a JOIN keyed b ON a.merchant = b.merchant AND b.turn <= a.turn
    GROUP BY a.id),
scored AS (
    SELECT *, coalesce(derived_velocity_60s > 3, false) AS too_fast,
        coalesce(status IS DISTINCT FROM '200' AND derived_amount_percentile > 0.95
            AND derived_scheme_mismatch = 1, false) AS failed_foreign,
        too_fast OR failed_foreign AS is_flagged,
        concat_ws(' | ',
            CASE WHEN too_fast THEN 'Velocity Breach (' || derived_velocity_60s || ' txns/60s)' END,
            CASE WHEN failed_foreign THEN 'Failed high-value foreign mismatch (amount=' || amount || ')' END
        ) AS trigger_reason
    FROM keyed LEFT JOIN velocities USING (id) LEFT JOIN percentiles USING (id))"""

PREFIX_VELOCITY = (
    f"WITH {RULE_SCORING_CTES} SELECT id, pan_prefix, derived_velocity_60s FROM scored"
)

AMOUNT_PERCENTILE = f"WITH {RULE_SCORING_CTES} SELECT id, merchant, seen, derived_amount_percentile FROM scored"

FRAUD_FEATURES = f"""
WITH {RULE_SCORING_CTES}
SELECT id, derived_velocity_60s, derived_amount_percentile, derived_scheme_mismatch, amount FROM scored"""

RULE_SCORES = f"WITH {RULE_SCORING_CTES} SELECT id, 0::DOUBLE AS risk_score, is_flagged, trigger_reason FROM scored"

FLAG_SUMMARY = f"""
WITH {RULE_SCORING_CTES}
SELECT transaction_time::DATE AS ds, count(*) AS evaluated,
    count(*) FILTER (too_fast) AS velocity_hits, count(*) FILTER (failed_foreign) AS failed_foreign_hits,
    count(*) FILTER (is_flagged) AS flagged, coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_value,
    flagged / evaluated AS flag_rate
FROM scored WHERE turn IS NOT NULL GROUP BY 1"""

CHARGEBACK_OVERLAP = f"""
WITH {RULE_SCORING_CTES},
hits AS (
    SELECT 'velocity' AS rule, count(*) AS flagged, count(dispute_id) AS disputed FROM scored WHERE too_fast
    UNION ALL SELECT 'failed_foreign', count(*), count(dispute_id) FROM scored WHERE failed_foreign
    UNION ALL SELECT 'any', count(*), count(dispute_id) FROM scored WHERE is_flagged)
SELECT *, coalesce(disputed / nullif(flagged, 0), 0) AS hit_rate,
    coalesce(disputed / (SELECT nullif(count(dispute_id), 0) FROM timed), 0) AS coverage
FROM hits"""

RULE_ALERTS = f"""
WITH {RULE_SCORING_CTES},
flagged AS (SELECT *, {ALERT_CATEGORY} AS category, 'VOLUME' AS alert_type FROM scored WHERE is_flagged)
SELECT id, category, 'VOLUME Anomaly Detected (' || category || ')' AS title, prompt, description,
    coalesce(transaction_id, 'N/A') AS transaction_id, transaction_time, amount,
    coalesce(merchant_id, 'N/A') AS merchant_id,
    CASE WHEN category = 'TERMINALS' THEN terminal_id END AS terminal_id,
    CASE WHEN category = 'CARDS' THEN pan END AS pan,
    'Review this payment and confirm it with the merchant or cardholder before it settles.' AS recommendation
FROM flagged JOIN alert_templates USING (alert_type, category)"""

CARD_BREACHES = f"""
WITH {PAYMENT_CTES},
counted AS (
    SELECT a.pan, a.transaction_time, count(*) AS velocity
    FROM timed a JOIN timed b ON a.pan = b.pan AND (b.transaction_time, b.id) <= (a.transaction_time, a.id)
        AND b.transaction_time >= a.transaction_time - INTERVAL 60 SECOND
    GROUP BY a.id, a.pan, a.transaction_time)
SELECT pan, count(*) AS txn_count, count(*) FILTER (velocity > 3) AS breach_count, max(velocity) AS peak_velocity,
    min(transaction_time) FILTER (velocity > 3) AS first_breach,
    max(transaction_time) FILTER (velocity > 3) AS last_breach
FROM counted GROUP BY pan HAVING breach_count > 0"""

AMOUNT_THRESHOLDS = """
WITH amounts AS (
    SELECT coalesce(merchant_id, 'UNKNOWN') AS merchant, list_sort(list(coalesce(transaction_amount, 0))) AS sorted
    FROM card_txns GROUP BY 1),
cut AS (SELECT *, sorted[(len(sorted) + 1) // 2] AS p50, sorted[(len(sorted) * 95 + 99) // 100] AS p95 FROM amounts)
SELECT merchant, len(sorted) AS txn_count, p50, p95, len([x FOR x IN sorted IF x > p95]) AS above_p95 FROM cut"""

_DEVIATION_CTES = f"""{PAYMENT_CTES}, {PERIOD_CTE},
figures AS (
    SELECT merchant_id, period, period_start, count(*) AS volume, coalesce(sum(transaction_amount), 0) AS value
    FROM by_period WHERE merchant_id IS NOT NULL GROUP BY ALL),
benchmarked AS (
    SELECT *, count(*) OVER earlier AS earlier_periods, avg(volume) OVER earlier AS usual_volume,
        avg(value) OVER earlier AS usual_value
    FROM figures
    WINDOW earlier AS (
        PARTITION BY merchant_id, period ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
deviations AS (
    SELECT * EXCLUDE (usual_volume, usual_value),
        coalesce((volume - usual_volume) / usual_volume, 0) AS vol_deviation,
        CASE WHEN abs(usual_value) > 1e-8 THEN (value - usual_value) / usual_value ELSE 0 END AS val_deviation,
        abs(vol_deviation) > 0.2 + 1e-9 AS volume_anomaly, abs(val_deviation) > 0.2 + 1e-9 AS value_anomaly
    FROM benchmarked)"""

BENCHMARK_DEVIATIONS = f"WITH {_DEVIATION_CTES} SELECT * FROM deviations"

DEVIATION_ALERTS = f"""
WITH {_DEVIATION_CTES},
fired AS (
    SELECT id, period_start AS benchmark_week, vol_deviation, val_deviation,
        concat_ws(' | ',
            CASE WHEN volume_anomaly THEN printf('Volume Anomaly (%+.1f%%)', vol_deviation * 100) END,
            CASE WHEN value_anomaly THEN printf('Value Anomaly (%+.1f%%)', val_deviation * 100) END
        ) AS trigger_reason,
        CASE WHEN volume_anomaly THEN 'VOLUME' ELSE 'VALUE' END AS alert_type, {ALERT_CATEGORY} AS category
    FROM timed t ASOF JOIN (SELECT * FROM deviations WHERE period = 'weekly') d
        ON t.merchant_id = d.merchant_id AND date_trunc('week', t.ds)::DATE > d.period_start
    WHERE volume_anomaly OR value_anomaly)
SELECT fired.*, coalesce(
    prompt, (SELECT prompt FROM alert_templates WHERE alert_type = 'VOLUME' AND category = 'GENERAL')) AS prompt
FROM fired LEFT JOIN alert_templates USING (alert_type, category)"""
