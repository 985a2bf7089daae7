"""DuckDB reference queries for the exact results of ``chains``."""

from cartlens.plans.cleaning_sql import DUPLICATE_COUNT, NULL_COUNTS
from cartlens.plans.exploration_sql import EXPLORE_EVENT_LOG
from cartlens.plans.ingestion_sql import CSV_EVENTS, INGEST_EVENT_CSV

# Prepend this CTE to a query to shadow the typed shop_events table with the events parsed from the raw log.
WITH_INGESTED_EVENTS = f"""
WITH shop_events AS MATERIALIZED (SELECT line_no AS event_no, * EXCLUDE (line_no, file_name) FROM ({CSV_EVENTS}))"""

INGEST_CLEAN_EXPLORE = f"""{WITH_INGESTED_EVENTS}
SELECT chart AS section, item, n_events AS n_rows, place FROM ({EXPLORE_EVENT_LOG})
UNION ALL SELECT 'nulls', column_name, n_missing, NULL FROM ({NULL_COUNTS})
UNION ALL SELECT 'repeats', 'all', n_repeats, NULL FROM ({DUPLICATE_COUNT})
UNION ALL SELECT 'lines', status, count(line_no), NULL
FROM (SELECT unnest(['event', 'header', 'rejected']) AS status) LEFT JOIN ({INGEST_EVENT_CSV}) USING (status)
GROUP BY status"""
