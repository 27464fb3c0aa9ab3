"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.routing`."""

from paylens.queries.shared_sql import PAYMENT_CTES

_ROUTE_METRICS = """count(*) AS total_txns, count(*) FILTER (status = '200') AS success_count,
    success_count / total_txns AS success_rate, coalesce(avg(msc), 0) AS avg_msc"""

_ROUTE_CTES = f"""{PAYMENT_CTES},
routed AS (
    SELECT acquirer_institution_id AS acquirer, coalesce(issuer_institution_id, 'UNKNOWN') AS issuer,
        coalesce(scheme, 'UNKNOWN') AS scheme, status, msc, transaction_amount, transaction_time::DATE AS ds
    FROM payments WHERE acquirer_institution_id IS NOT NULL AND status IS NOT NULL),
routes AS (SELECT acquirer, issuer, scheme, {_ROUTE_METRICS} FROM routed GROUP BY 1, 2, 3),
requests AS (
    SELECT DISTINCT request_id, (requested_at AT TIME ZONE 'UTC')::DATE AS asked_on, coalesce(alpha, 0.7) AS alpha,
        CASE WHEN lower(issuer_id) <> 'nan' THEN issuer_id ELSE 'UNKNOWN' END AS issuer_id,
        CASE WHEN lower(scheme) <> 'nan' THEN scheme ELSE 'UNKNOWN' END AS scheme
    FROM route_requests)"""


def _build_route_ranking_ctes(candidates_sql: str, key: str) -> str:
    """Build the ``scored`` and ``winners`` CTEs from a query pairing each ``key`` with all routes for its scheme."""
    return f"""
candidates AS (
    SELECT *, issuer <> issuer_id AS is_fallback FROM ({candidates_sql})
    QUALIFY issuer = issuer_id OR NOT bool_or(issuer = issuer_id) OVER (PARTITION BY {key})),
scored AS (
    SELECT *, max(avg_msc) OVER rivals - min(avg_msc) OVER rivals AS spread,
        CASE WHEN count(*) OVER rivals = 1 THEN 0 WHEN spread < 1e-9 THEN 0.5
            ELSE (avg_msc - min(avg_msc) OVER rivals) / spread END AS norm_cost,
        alpha * success_rate - (1 - alpha) * norm_cost AS score
    FROM candidates WINDOW rivals AS (PARTITION BY {key})),
winners AS (
    SELECT *, acquirer AS recommended_acquirer, success_rate AS expected_success_rate
    FROM (SELECT * FROM scored QUALIFY score >= max(score) OVER (PARTITION BY {key}) - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY acquirer, issuer) = 1)"""


_RECOMMENDATION_COLUMNS = "recommended_acquirer, expected_success_rate, avg_msc, score"
_MATCH_LEVEL = "CASE is_fallback WHEN true THEN 'scheme' WHEN false THEN 'issuer' ELSE 'none' END AS matched"

ROUTING_STATS = f"""
WITH {_ROUTE_CTES}
SELECT * RENAME (acquirer AS acquirer_institution_id, issuer AS issuer_institution_id) FROM routes"""

RECOMMENDATIONS = f"""
WITH {_ROUTE_CTES}, {_build_route_ranking_ctes("SELECT * FROM requests JOIN routes USING (scheme)", "request_id")}
SELECT request_id, {_MATCH_LEVEL}, {_RECOMMENDATION_COLUMNS},
    CASE WHEN score IS NULL THEN 'No data found for scheme ' || requests.scheme END AS error
FROM requests LEFT JOIN winners USING (request_id)"""

POINT_IN_TIME_RECOMMENDATIONS = f"""
WITH {_ROUTE_CTES},
known AS (
    SELECT asked_on, acquirer, issuer, scheme, {_ROUTE_METRICS}
    FROM (SELECT DISTINCT asked_on FROM requests) JOIN routed ON ds BETWEEN asked_on - 90 AND asked_on - 1
    GROUP BY 1, 2, 3, 4),
{_build_route_ranking_ctes("SELECT * FROM requests JOIN known USING (asked_on, scheme)", "request_id")}
SELECT request_id, {_MATCH_LEVEL}, {_RECOMMENDATION_COLUMNS} FROM requests LEFT JOIN winners USING (request_id)"""

_REQUESTED_PAIR_ROUTES = """SELECT *, 0.7::DOUBLE AS alpha
    FROM (SELECT DISTINCT issuer_id, scheme FROM requests) JOIN routes USING (scheme)"""

CANDIDATE_SCORES = f"""
WITH {_ROUTE_CTES}, {_build_route_ranking_ctes(_REQUESTED_PAIR_ROUTES, "issuer_id, scheme")}
SELECT issuer_id, scheme, acquirer, issuer AS candidate_issuer, is_fallback, success_rate, avg_msc, norm_cost,
    CASE WHEN abs(score) < 1e-12 THEN 0 ELSE score END AS routing_score
FROM scored"""

_WEIGHTED_ROUTES = """SELECT *, issuer AS issuer_id, alpha_pct / 100 AS alpha
    FROM (SELECT *, unnest(range(0, 101, 10))::INTEGER AS alpha_pct FROM routes)"""

ALPHA_SWEEP = f"""
WITH {_ROUTE_CTES}, {_build_route_ranking_ctes(_WEIGHTED_ROUTES, "issuer_id, scheme, alpha_pct")}
SELECT issuer_id, scheme, alpha_pct, {_RECOMMENDATION_COLUMNS} FROM winners"""

GAIN_ESTIMATE = f"""
WITH {_ROUTE_CTES}, {_build_route_ranking_ctes("SELECT *, issuer AS issuer_id, 0.7::DOUBLE AS alpha FROM routes", "issuer_id, scheme")}
SELECT issuer_id, scheme, recommended_acquirer, count(*) AS total_txns,
    avg((status = '200')::INTEGER) AS observed_success_rate, expected_success_rate,
    coalesce(avg(msc), 0) AS observed_msc, avg_msc AS expected_msc,
    count(*) FILTER (routed.acquirer <> recommended_acquirer) AS moved_txns,
    coalesce(sum(transaction_amount) FILTER (routed.acquirer <> recommended_acquirer), 0) AS moved_value
FROM routed JOIN winners USING (issuer, scheme) GROUP BY ALL"""
