"""DuckDB reference queries for ``cleaning``."""

from cartlens.schema import LOG_COLUMNS, LOG_HEADER

_FILL_NULLS = "coalesce(brand, 'desconocido') AS brand, coalesce(category_code, 'desconocido') AS category_code"
_HOUR = "CAST(hour(event_time AT TIME ZONE 'UTC') AS INT) AS hour"
_WITHOUT_NAN = "SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM shop_events"

FILLED_EVENTS = f"SELECT * REPLACE ({_FILL_NULLS}), {_HOUR} FROM shop_events"

FIRST_EVENTS = "SELECT * FROM shop_events ORDER BY event_no LIMIT 5"

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing, count(*) AS n_rows FROM ({_WITHOUT_NAN})"
    for name in LOG_COLUMNS
)

DUPLICATE_COUNT = f"""
SELECT (SELECT count(*) FROM shop_events) AS n_rows, count(*) AS n_distinct,
    (SELECT count(*) FROM shop_events) - count(*) AS n_repeats
FROM (SELECT DISTINCT {LOG_HEADER} FROM ({_WITHOUT_NAN}))"""

EVENT_TIME_POSITIONS = """
SELECT event_no, event_time, row_number() OVER (ORDER BY event_time NULLS LAST, event_no) - 1 AS pos
FROM shop_events"""

CLEAN_EVENT_LOG = f"""
SELECT * EXCLUDE (copy_no) REPLACE ({_FILL_NULLS}), {_HOUR}, copy_no > 1 AS is_repeat
FROM (SELECT *, row_number() OVER (PARTITION BY {LOG_HEADER} ORDER BY event_no) AS copy_no FROM ({_WITHOUT_NAN}))"""
