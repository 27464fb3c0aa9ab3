"""DuckDB reference queries for :mod:`paylens.queries.forecast`."""

from paylens.queries.shared_sql import PAYMENT_CTES


def _build_series_ctes(key: str) -> str:
    return f"""{PAYMENT_CTES},
keyed AS (SELECT {key} AS series, * FROM timed WHERE {key} IS NOT NULL),
calendar AS (
    SELECT series, unnest(generate_series(min(ds), (SELECT max(ds) FROM timed), INTERVAL 1 DAY))::DATE AS ds
    FROM keyed GROUP BY series),
totals AS (
    SELECT series, ds, coalesce(sum(transaction_amount), 0) AS y, coalesce(sum(msc), 0) AS total_msc,
        count(id) AS txn_count, count(DISTINCT terminal_id) AS unique_terminals,
        count(*) FILTER (department = 'cipa') AS education_txn_count, count(issuer_country) AS foreign_card_count
    FROM calendar LEFT JOIN keyed USING (series, ds) GROUP BY ALL),
features AS (
    SELECT *, (isodow(ds) - 1)::INTEGER AS day_of_week, day(ds)::INTEGER AS day_of_month,
        month(ds)::INTEGER AS month, (isodow(ds) >= 6)::INTEGER AS is_weekend,
        sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
        lag(y, 1, 0) OVER days AS y_lag_1, lag(y, 3, 0) OVER days AS y_lag_3, lag(y, 7, 0) OVER days AS y_lag_7
    FROM totals WINDOW days AS (PARTITION BY series ORDER BY ds))"""


DAILY_FEATURES = (
    f"WITH {_build_series_ctes('0')} SELECT * EXCLUDE (series) FROM features"
)

OWNER_FEATURES = f"WITH {_build_series_ctes('terminal_owner')} SELECT * RENAME (series AS terminal_owner) FROM features"

FEATURE_CORRELATIONS = f"""
WITH {_build_series_ctes('0')},
cells AS (
    UNPIVOT (SELECT ds, COLUMNS(* EXCLUDE (series, ds))::DOUBLE FROM features)
    ON COLUMNS(* EXCLUDE (ds)) INTO NAME feature VALUE x),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (ds) GROUP BY 1, 2)
SELECT feature_a, feature_b, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation FROM pairs"""

LAG_ERRORS = f"""
WITH {_build_series_ctes('terminal_owner')},
holdout AS (
    SELECT * FROM features
    QUALIFY count(*) OVER (PARTITION BY series) >= 5
        AND row_number() OVER (PARTITION BY series ORDER BY ds) > count(*) OVER (PARTITION BY series) * 4 // 5),
errors AS (
    SELECT series, y, abs(y) > 1e-8 AS has_revenue, unnest([1, 3, 7]) AS lag_days,
        unnest([y_lag_1, y_lag_3, y_lag_7]) - y AS error
    FROM holdout)
SELECT series AS terminal_owner, lag_days, count(*)::INTEGER AS holdout_days,
    CASE WHEN bool_or(has_revenue) THEN sqrt(avg(error * error)) ELSE 0 END AS rmse,
    avg(abs(error)) AS mae, coalesce(avg(abs(error / y)) FILTER (has_revenue), 0) AS mape,
    CASE WHEN abs(avg(y)) > 1e-8 THEN mae / avg(y) ELSE 1 END AS wape
FROM errors GROUP BY 1, 2"""
