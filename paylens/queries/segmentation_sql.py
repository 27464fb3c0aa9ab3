"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.segmentation`."""

from paylens.queries.shared_sql import PAYMENT_CTES, full_days_between


def _build_profile_ctes(entity_key: str) -> str:
    return f"""{PAYMENT_CTES},
departments AS (
    SELECT {entity_key}, department AS commonest FROM payments WHERE department IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY {entity_key} ORDER BY count(*) DESC, department) = 1),
profiles AS (
    SELECT {entity_key}, max(transaction_time) AS last_txn_date,
        coalesce({full_days_between("max(transaction_time)")}, 0) AS recency_days, count(*) AS frequency,
        coalesce(sum(transaction_amount), 0) AS monetary, coalesce(sum(msc), 0) AS total_msc,
        count(dispute_id) AS dispute_count, count(dispute_id) / count(*) AS dispute_rate,
        coalesce(min(commonest), 'UNKNOWN') AS primary_department
    FROM payments LEFT JOIN departments USING ({entity_key}) WHERE {entity_key} IS NOT NULL GROUP BY 1)"""


def _build_z_score_sql(expr: str) -> str:
    return f"""CASE WHEN min({expr}) OVER () = max({expr}) OVER () THEN 0
        ELSE ({expr} - avg({expr}) OVER ()) / stddev_pop({expr}) OVER () END"""


MERCHANT_PROFILES = f"WITH {_build_profile_ctes('merchant_id')} SELECT * FROM profiles"

OWNER_PROFILES = f"WITH {_build_profile_ctes('terminal_owner')} SELECT * FROM profiles"

SCALED_CARD_PROFILES = f"""
WITH {_build_profile_ctes("pan")}
SELECT pan, recency_days, frequency, monetary, dispute_rate,
    {_build_z_score_sql("recency_days")} AS z_recency,
    {_build_z_score_sql("ln(1 + frequency)")} AS z_frequency,
    {_build_z_score_sql("ln(1 + greatest(monetary, 0))")} AS z_monetary,
    {_build_z_score_sql("dispute_rate")} AS z_dispute_rate
FROM profiles"""
