"""DuckDB SQL equivalents of the queries in :mod:`paylens.queries.ingest`."""

from paylens.queries.shared_sql import (
    PAYMENT_CTES,
    try_parse_number,
    try_parse_timestamp,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_PARSED_LINE_CTES = rf"""
split AS (
    SELECT *, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{20}}') AS well_formed,
        [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN text END FOR text IN
            [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END FOR raw IN
                regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)]] AS f
    FROM dump_lines),
typed AS (
    SELECT dump_file, dump_date, line_text, well_formed, f, line_id,
        CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS BIGINT) END AS id,
        f[2] AS transaction_id,
        {try_parse_timestamp("f[3]")} AS transaction_time,
        {try_parse_timestamp("f[4]")} AS settlement_date,
        {try_parse_timestamp("f[5]")} AS due_date,
        {try_parse_number("f[6]")} AS transaction_amount,
        {try_parse_number("f[7]")} AS amount_due_merchant,
        {try_parse_number("f[8]")} AS msc,
        regexp_replace(f[9], '^(\d+)\.0$', '\1') AS status,
        f[10] AS pan, f[11] AS scheme, f[12] AS merchant_id, f[13] AS terminal_id, f[14] AS terminal_owner,
        f[15] AS terminal_country, f[16] AS issuer_country, f[17] AS department, f[18] AS dispute_id,
        f[19] AS acquirer_institution_id, f[20] AS issuer_institution_id,
        CASE lower(f[21]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_bespoke
    FROM split),
classified AS (
    SELECT *, CASE
        WHEN line_text = '' OR split_part(line_text, ',', 1) IN ('id', '"id"') THEN 'skipped'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN id IS NULL THEN 'bad_id'
        WHEN f[3] IS NOT NULL AND transaction_time IS NULL THEN 'bad_time'
        ELSE 'accepted' END AS outcome
    FROM typed),
accepted AS (
    SELECT * EXCLUDE (dump_file, line_text, well_formed, f, outcome) FROM classified WHERE outcome = 'accepted')"""

ACCEPTED_DUMP_RECORDS = (
    f"WITH {_PARSED_LINE_CTES} SELECT * EXCLUDE (dump_date) FROM accepted"
)

DUMP_VALIDATION = f"""
WITH {_PARSED_LINE_CTES}
SELECT dump_file, count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'bad_id') AS bad_id,
    count(*) FILTER (outcome = 'bad_time') AS bad_time,
    count(*) FILTER (loaded) AS accepted,
    count(*) FILTER (loaded AND transaction_time IS NULL) AS missing_times,
    count(f[4]) FILTER (loaded AND settlement_date IS NULL)
        + count(f[5]) FILTER (loaded AND due_date IS NULL) AS coerced_dates,
    count(f[6]) FILTER (loaded AND transaction_amount IS NULL)
        + count(f[7]) FILTER (loaded AND amount_due_merchant IS NULL)
        + count(f[8]) FILTER (loaded AND msc IS NULL) AS coerced_amounts,
    count(*) FILTER (loaded) - count(DISTINCT id) FILTER (loaded) AS repeated_ids
FROM (SELECT *, outcome = 'accepted' AS loaded FROM classified)
GROUP BY dump_file"""

MERGED_HISTORY = f"""
WITH {PAYMENT_CTES}, {_PARSED_LINE_CTES},
winners AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_date DESC, line_id DESC) = 1)
SELECT *, 'kept' AS action, NULL::BIGINT AS source_line_id FROM payments WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT * EXCLUDE (dump_date, line_id),
    CASE WHEN id IN (SELECT id FROM payments) THEN 'updated' ELSE 'inserted' END, line_id
FROM winners"""

PARSED_MESSAGE_CTES = f"""
objects AS (
    SELECT DISTINCT message_id, received_at AT TIME ZONE 'UTC' AS received_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
    FROM txn_messages),
fields AS (
    SELECT message_id, received_at, body,
        body->>'transaction_id' AS transaction_id,
        {try_parse_timestamp("(body->>'transaction_time')")} AS transaction_time,
        {try_parse_number("(body->>'transaction_amount')")} AS transaction_amount,
        {try_parse_number("(body->>'msc')")} AS msc,
        body->>'status' AS status, body->>'pan' AS pan, body->>'scheme' AS scheme,
        body->>'merchant_id' AS merchant_id, body->>'terminal_id' AS terminal_id,
        body->>'terminal_owner' AS terminal_owner, body->>'terminal_country' AS terminal_country,
        body->>'issuer_country' AS issuer_country, body->>'department' AS department,
        body->>'acquirer_institution_id' AS acquirer_institution_id,
        body->>'issuer_institution_id' AS issuer_institution_id,
        {try_parse_number("(body->>'derived_vol_deviation')")} AS derived_vol_deviation,
        {try_parse_number("(body->>'derived_val_deviation')")} AS derived_val_deviation
    FROM objects),
verdicts AS (
    SELECT message_id, received_at, CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN (body->>'transaction_time') IS NULL THEN 'no_time'
        WHEN transaction_time IS NULL THEN 'bad_time'
        WHEN (body->>'transaction_amount') IS NOT NULL AND transaction_amount IS NULL THEN 'bad_amount'
        END AS reject_reason
    FROM fields),
usable AS (
    SELECT fields.* EXCLUDE (body) FROM fields JOIN verdicts USING (message_id) WHERE reject_reason IS NULL)"""

TYPED_MESSAGES = f"""
WITH {PARSED_MESSAGE_CTES}
SELECT * FROM verdicts LEFT JOIN usable USING (message_id, received_at)"""
