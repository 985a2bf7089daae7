"""DuckDB SQL reference queries for ``ingestion``."""

from cartlens.schema import LOG_COLUMNS, LOG_HEADER

_NINE_FIELDS_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 9)
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC|[+-]\d\d:[0-5]\d)"
)

RAW_FIELDS = f"""
SELECT line_no, file_name, nullif(
    CASE WHEN starts_with(COLUMNS(* EXCLUDE (line_no, file_name)), '"')
         THEN replace(COLUMNS(* EXCLUDE (line_no, file_name))[2:-2], '""', '"')
         ELSE COLUMNS(* EXCLUDE (line_no, file_name)) END, '')
FROM (
    SELECT line_no, file_name, unnest(regexp_extract(line, '^{_NINE_FIELDS_PATTERN}$', {list(LOG_COLUMNS)}))
    FROM log_lines
    WHERE line <> '{LOG_HEADER}' AND regexp_full_match(line, '{_NINE_FIELDS_PATTERN}')
)"""

_FIELDS_WITH_TIMESTAMPS = f"""
SELECT *,
    CASE WHEN regexp_full_match(event_time, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST(event_time[:19] AS TIMESTAMP) END AS wall_clock,
    CASE WHEN regexp_full_match(event_time, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS instant,
    CASE WHEN regexp_full_match(price, '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(price AS DOUBLE))
         THEN TRY_CAST(price AS DOUBLE) END AS amount
FROM ({RAW_FIELDS})"""

CSV_EVENTS = f"""
SELECT line_no, file_name, instant AS event_time, event_type,
    CASE WHEN regexp_full_match(product_id, '{_INTEGER_PATTERN}') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(category_id, '{_INTEGER_PATTERN}') THEN TRY_CAST(category_id AS BIGINT) END AS category_id,
    category_code, brand, amount AS price,
    CASE WHEN regexp_full_match(user_id, '{_INTEGER_PATTERN}') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
    user_session
FROM ({_FIELDS_WITH_TIMESTAMPS})"""

INGEST_EVENT_CSV = f"""
SELECT l.line_no,
    CASE WHEN e.line_no IS NOT NULL THEN 'event' WHEN line = '{LOG_HEADER}' THEN 'header' ELSE 'rejected' END AS status,
    e.* EXCLUDE (line_no, file_name)
FROM log_lines l LEFT JOIN ({CSV_EVENTS}) e ON l.line_no = e.line_no"""

APPEND_NEW_EVENTS = f"""
SELECT 'csv' AS origin, line_no AS origin_no, * EXCLUDE (line_no) FROM ({CSV_EVENTS})
UNION ALL BY NAME
SELECT 'stored' AS origin, event_no AS origin_no, * EXCLUDE (event_no) FROM shop_events"""

INFER_CSV_COLUMN_TYPES = f"""
SELECT file_name, column_name, count(field) AS n_values,
    CASE WHEN count(field) = 0 THEN NULL
         WHEN count(TRY_CAST(field AS BIGINT)) = count(field) AND bool_and(regexp_full_match(field, '{_INTEGER_PATTERN}'))
             THEN 'bigint'
         WHEN bool_and(regexp_full_match(field, '{_DECIMAL_PATTERN}')) THEN 'double'
         ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, unnest({list(LOG_COLUMNS)}) AS column_name,
        unnest([nullif(text, 'NaN') FOR text IN [{LOG_HEADER}]]) AS field
    FROM ({RAW_FIELDS})
)
GROUP BY ALL"""

SCAN_FIRST_PRICES = f"""
SELECT line_no, wall_clock AS event_time, amount AS price FROM ({_FIELDS_WITH_TIMESTAMPS}) ORDER BY line_no LIMIT 5000000"""

PARSE_EVENT_TIMES = f"""
SELECT line_no, event_time AS time_text, instant AS event_time, wall_clock,
    CAST(hour(instant AT TIME ZONE 'UTC') AS INT) AS hour,
    to_timestamp(floor(epoch(instant) / 300) * 300) AS interval_start
FROM ({_FIELDS_WITH_TIMESTAMPS})"""
