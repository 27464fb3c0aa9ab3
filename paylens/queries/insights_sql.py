"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.insights`."""

from paylens.queries.business_sql import (
    CHURN_RATE,
    PEAK_TIMES,
    REVENUE_PER_USER,
    SETTLEMENT,
    TERMINAL_GEOGRAPHY,
)
from paylens.queries.shared_sql import try_parse_number

INSIGHT_METRICS = f"""
SELECT 'churn' AS insight, 'all' AS item, 'churn_rate' AS metric, churn_rate AS metric_value, direction AS label
FROM ({CHURN_RATE})
UNION ALL
SELECT 'geography', terminal_id, unnest(['volume', 'value', 'deviation_pct']),
    unnest([volume, value, deviation_pct]), NULL
FROM ({TERMINAL_GEOGRAPHY})
UNION ALL SELECT 'peak_times', hour::VARCHAR, 'txn_count', txn_count, NULL FROM ({PEAK_TIMES})
UNION ALL SELECT 'arpu', 'all', 'arpu', arpu, NULL FROM ({REVENUE_PER_USER})
UNION ALL
SELECT 'settlement', 'all', unnest(['settled_count', 'unsettled_count', 'accuracy']),
    unnest([settled_count, unsettled_count, accuracy]), unnest([NULL, NULL, status])
FROM ({SETTLEMENT})"""


def _extract_json_field(name: str, is_text: bool) -> str:
    return f"(CASE WHEN (json_type(body, '$.{name}') = 'VARCHAR') = {is_text} THEN body->>'{name}' END)"


REVIEW_PAGE = rf"""
WITH entries AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{{]') THEN payload END AS body
    FROM insight_log)
SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS position, insight_type,
    logged_at AT TIME ZONE 'UTC' AS logged_at, payload, body IS NOT NULL AS payload_ok,
    {_extract_json_field("transaction_id", True)} AS transaction_id, {_extract_json_field("merchant_id", True)} AS merchant_id,
    {_extract_json_field("title", True)} AS title, {try_parse_number(_extract_json_field("transaction_amount", False))} AS transaction_amount
FROM entries"""
