"""DuckDB SQL reference queries for ``reduction``. Sampling plans have none because they select rows at random."""

from cartlens.plans.ingestion_sql import CSV_EVENTS

_COUNTS = """
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS interval_start,
    count(*) FILTER (event_type = 'view') AS n_view,
    count(*) FILTER (event_type = 'cart') AS n_cart,
    count(*) FILTER (event_type = 'purchase') AS n_purchase,
    count(*) FILTER (event_type NOT IN ('view', 'cart', 'purchase')) AS n_other
FROM {events}
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL"""

EVENT_COUNTS_5MIN = _COUNTS.format(events="shop_events")

REDUCE_LOG_TO_COUNTS = _COUNTS.format(events=f"({CSV_EVENTS})")

EVENT_COUNTS_BY_INTERVAL = """
WITH placed AS (
    SELECT interval_minutes, event_type,
        to_timestamp(origin + floor((epoch(event_time) - origin) / 60 / interval_minutes) * 60 * interval_minutes)
            AS interval_start
    FROM shop_events, (SELECT floor(epoch(min(event_time)) / 86400) * 86400 AS origin FROM shop_events),
        (SELECT unnest([5, 60, 1440, 10080]) AS interval_minutes)
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
)
SELECT interval_minutes, interval_start, types.event_type,
    count(*) FILTER (placed.event_type = types.event_type) AS n_events
FROM placed, (SELECT DISTINCT event_type FROM placed) types GROUP BY ALL"""
