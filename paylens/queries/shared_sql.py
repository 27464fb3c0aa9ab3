"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

from __future__ import annotations

PAYMENT_CTES = """
payments AS (
    SELECT * REPLACE (
        transaction_time AT TIME ZONE 'UTC' AS transaction_time,
        settlement_date AT TIME ZONE 'UTC' AS settlement_date,
        due_date AT TIME ZONE 'UTC' AS due_date)
    FROM card_txns),
timed AS (
    SELECT *, transaction_time::DATE AS ds, date_trunc('month', transaction_time)::DATE AS month
    FROM payments WHERE transaction_time IS NOT NULL)"""

PERIOD_CTE = """
by_period AS (
    SELECT 'daily' AS period, ds AS period_start, * FROM timed
    UNION ALL SELECT 'weekly', date_trunc('week', ds)::DATE, * FROM timed
    UNION ALL SELECT 'monthly', month, * FROM timed)"""

LATEST_TIME = "(SELECT max(transaction_time) FROM payments)"

SCHEME_MISMATCH = """coalesce(
    upper(scheme) = 'VERVE' AND upper(terminal_country) NOT IN ('NG', 'NIGERIA', 'NAN', 'NONE', 'NULL', 'NA', ''),
    false)::INTEGER"""

ALERT_CATEGORY = "CASE WHEN terminal_id <> '' THEN 'TERMINALS' WHEN pan <> '' THEN 'CARDS' ELSE 'GENERAL' END"


def full_days_between(start: str, end: str = LATEST_TIME) -> str:
    """Return SQL that counts the complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def try_parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, yielding null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([ T]{time_pattern}:[0-5]\d(\.\d{{1,6}})?Z?)?')
            THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}} {time_pattern}') THEN try_strptime({expr}, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({expr}, '\d\d [A-Z][a-z][a-z] \d{{4}} {time_pattern}:[0-5]\d')
            THEN try_strptime({expr}, '%d %b %Y %H:%M:%S') END"""


def try_parse_number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite number, yielding null if it is invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast({expr} AS DOUBLE))
        THEN try_cast({expr} AS DOUBLE) END"""
