"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.monitoring`."""

from paylens.queries.ingest_sql import PARSED_MESSAGE_CTES
from paylens.queries.shared_sql import PAYMENT_CTES

COLUMN_PROFILE = f"""
WITH {PAYMENT_CTES},
missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM payments) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
sized AS (
    SELECT *, (SELECT count(*) FROM payments) AS row_count, (count(*) OVER ())::INTEGER AS column_count,
        (SELECT min(transaction_time) FROM payments) AS first_time,
        (SELECT max(transaction_time) FROM payments) AS last_time
    FROM missing)
SELECT column_name, null_count, coalesce(null_count / nullif(row_count, 0), 0) AS null_share, row_count,
    column_count, first_time, last_time, (epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS span_seconds
FROM sized"""

AMOUNT_HISTOGRAM = """
WITH logs AS (
    SELECT log10(transaction_amount) AS x, min(x) OVER () AS low, max(x) OVER () - min(x) OVER () AS width,
        stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM card_txns WHERE transaction_amount > 0),
spread AS (SELECT *, unnest(range(1, 51))::INTEGER AS bin FROM logs WHERE width > 0),
bins AS (
    SELECT bin, min(pow(10, low + (bin - 1) * width / 50)) AS bin_low, min(pow(10, low + bin * width / 50)) AS bin_high,
        count(*) FILTER (least(floor((x - low) * 50 / width) + 1, 50) = bin) AS txn_count,
        avg(exp(-pow((x - low - (bin - 0.5) * width / 50) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM spread GROUP BY bin)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM bins"""

TOP_OWNERS = """
SELECT terminal_owner, (row_number() OVER (ORDER BY count(*) DESC, terminal_owner))::INTEGER AS position,
    count(*) AS txn_count, count(*) / sum(count(*)) OVER () AS share
FROM card_txns WHERE terminal_owner IS NOT NULL GROUP BY terminal_owner QUALIFY position <= 10"""

_NUMBERED_PAYMENT_CTES = f"""{PAYMENT_CTES},
numbered AS (SELECT *, row_number() OVER (ORDER BY transaction_time NULLS LAST, id) AS position FROM payments)"""

EARLIEST_PAYMENTS = (
    f"WITH {_NUMBERED_PAYMENT_CTES} SELECT * FROM numbered WHERE position <= 5000"
)

CHRONOLOGICAL_SPLIT = f"""
WITH {_NUMBERED_PAYMENT_CTES}
SELECT id, position,
    CASE WHEN transaction_time IS NULL THEN NULL
        WHEN position <= greatest(50, count(transaction_time) OVER () // 5) THEN 'warmup'
        ELSE 'scored' END AS fraud_split,
    CASE WHEN position <= count(*) OVER () // 2 THEN 'reference' ELSE 'current' END AS drift_split
FROM numbered"""


def _build_amount_drift_ctes(group_key: str) -> str:
    """Build CTEs that compute ``amount_measures`` from ``amounts (group_key, value, is_current)``."""
    return f"""
steps AS (
    SELECT *, lead(value) OVER rising - value AS width,
        abs(count(*) FILTER (is_current) OVER rising / nullif(count(*) FILTER (is_current) OVER whole, 0)
            - count(*) FILTER (NOT is_current) OVER rising / nullif(count(*) FILTER (NOT is_current) OVER whole, 0)
        ) AS gap
    FROM amounts WINDOW whole AS (PARTITION BY {group_key}), rising AS (PARTITION BY {group_key} ORDER BY value)),
amount_measures AS (
    SELECT {group_key}, count(*) FILTER (NOT is_current) AS ref_count, count(*) FILTER (is_current) AS cur_count,
        max(gap) AS ks, sum(gap * coalesce(width, 0)) AS wasserstein,
        wasserstein / greatest(stddev_pop(value) FILTER (NOT is_current), 0.001) AS distance
    FROM steps GROUP BY {group_key})"""


def _build_category_drift_ctes(group_key: str) -> str:
    """Build CTEs that compute ``category_measures`` from ``labels (group_key, value, is_current)``."""
    return f"""
cells AS (
    SELECT {group_key}, count(*) FILTER (NOT is_current) AS a, count(*) FILTER (is_current) AS b
    FROM labels GROUP BY {group_key}, value),
shares AS (
    SELECT *, nullif(sum(a) OVER whole, 0) AS all_a, nullif(sum(b) OVER whole, 0) AS all_b,
        a / all_a AS p, b / all_b AS q,
        (a + b) * all_a / (all_a + all_b) AS expected_a, (a + b) * all_b / (all_a + all_b) AS expected_b
    FROM cells WINDOW whole AS (PARTITION BY {group_key})),
category_measures AS (
    SELECT {group_key}, sum(a)::BIGINT AS ref_count, sum(b)::BIGINT AS cur_count, count(*) AS categories,
        sum(pow(a - expected_a, 2) / expected_a + pow(b - expected_b, 2) / expected_b) AS chi_square,
        sqrt(abs(sum(p * ln(greatest(2 * p / (p + q), 1e-300)) + q * ln(greatest(2 * q / (p + q), 1e-300))) / 2))
            AS distance
    FROM shares GROUP BY {group_key})"""


_UNPIVOT_LABELS = (
    "ON status, terminal_owner, department INTO NAME column_name VALUE value"
)

_DRIFT_REPORT_BODY = f"""
amounts AS (
    SELECT 'transaction_amount' AS column_name, transaction_amount AS value, is_current
    FROM sided WHERE transaction_amount IS NOT NULL),
labels AS (UNPIVOT sided {_UNPIVOT_LABELS}),
{_build_amount_drift_ctes("column_name")}, {_build_category_drift_ctes("column_name")},
report AS (
    SELECT column_name, coalesce(ref_count, 0) AS ref_count, coalesce(cur_count, 0) AS cur_count,
        ks, chi_square, distance, coalesce(distance >= 0.1, false) AS drifted
    FROM (SELECT unnest(['transaction_amount', 'status', 'terminal_owner', 'department']) AS column_name)
    LEFT JOIN (FROM amount_measures UNION ALL BY NAME FROM category_measures) USING (column_name))
SELECT *, (count(*) FILTER (drifted) OVER ())::INTEGER AS drifted_columns, drifted_columns / 4 AS drift_share
FROM report"""

DRIFT_BETWEEN_HALVES = f"""
WITH {_NUMBERED_PAYMENT_CTES},
sided AS (SELECT *, position > count(*) OVER () // 2 AS is_current FROM numbered), {_DRIFT_REPORT_BODY}"""

LIVE_FEED_DRIFT = f"""
WITH {PARSED_MESSAGE_CTES},
sided AS (
    SELECT transaction_amount, status, terminal_owner, department, false AS is_current FROM card_txns
    UNION ALL SELECT transaction_amount, status, terminal_owner, department, true FROM usable),
{_DRIFT_REPORT_BODY}"""

OWNER_DRIFT = f"""
WITH {_NUMBERED_PAYMENT_CTES},
sided AS (SELECT *, position > count(*) OVER () // 2 AS is_current FROM numbered QUALIFY terminal_owner IS NOT NULL),
amounts AS (UNPIVOT sided ON transaction_amount INTO NAME column_name VALUE value),
labels AS (UNPIVOT sided ON status, department INTO NAME column_name VALUE value),
{_build_amount_drift_ctes("terminal_owner, column_name")}, {_build_category_drift_ctes("terminal_owner, column_name")}
SELECT terminal_owner, column_name, ref_count, cur_count, distance
FROM (FROM amount_measures UNION ALL BY NAME FROM category_measures) WHERE ref_count > 0 AND cur_count > 0"""

_TRAILING_WEEK_CTES = f"""{PAYMENT_CTES},
sided AS (
    SELECT * REPLACE (ds + ahead::INTEGER AS ds), ahead = 0 AS is_current
    FROM (SELECT *, unnest(range(8)) AS ahead FROM timed))"""

DAILY_AMOUNT_DRIFT = f"""
WITH {_TRAILING_WEEK_CTES},
amounts AS (SELECT ds, transaction_amount AS value, is_current FROM sided WHERE transaction_amount IS NOT NULL),
{_build_amount_drift_ctes("ds")}
SELECT *, distance >= 0.1 AS drifted FROM amount_measures WHERE ref_count > 0 AND cur_count > 0"""

DAILY_CATEGORY_DRIFT = f"""
WITH {_TRAILING_WEEK_CTES}, labels AS (UNPIVOT sided {_UNPIVOT_LABELS}), {_build_category_drift_ctes("column_name, ds")}
SELECT *, distance >= 0.1 AS drifted FROM category_measures WHERE ref_count > 0 AND cur_count > 0"""

OWNER_AMOUNT_DRIFT = f"""
WITH {PAYMENT_CTES},
amounts AS (
    SELECT terminal_owner, unnest([month, (month + INTERVAL 1 MONTH)::DATE]) AS month,
        unnest([true, false]) AS is_current, transaction_amount AS value
    FROM timed WHERE terminal_owner IS NOT NULL AND transaction_amount IS NOT NULL),
{_build_amount_drift_ctes("terminal_owner, month")}
SELECT terminal_owner, month, ref_count, cur_count, ks FROM amount_measures WHERE ref_count > 0 AND cur_count > 0"""

NIGHTLY_ROW_COUNTS = f"""
WITH {PAYMENT_CTES},
recent AS (SELECT * FROM timed WHERE ds > (SELECT max(ds) FROM timed) - 90),
sizes AS (
    SELECT max(ds) AS run_date, count(*) AS payments, max(ds) - min(ds) + 1 AS days,
        count(DISTINCT terminal_owner) AS owners,
        count(DISTINCT (merchant_id, ds)) FILTER (merchant_id IS NOT NULL) AS merchant_days
    FROM recent)
SELECT unnest(['snapshot', 'features', 'forecast', 'segmentation', 'feature_store', 'drift']) AS task,
    unnest([NULL, 'snapshot', 'features', 'features', 'features', 'feature_store']) AS depends_on, run_date,
    unnest([payments, days, (days >= 5)::BIGINT, owners * (owners >= 5)::BIGINT, merchant_days, 4]) AS rows_written
FROM sizes"""
