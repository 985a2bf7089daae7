"""DuckDB reference query for the output row counts of ``all_jobs``."""

from cartlens.plans.ingestion_sql import CSV_EVENTS, INGEST_EVENT_CSV
from cartlens.plans.reduction_sql import REDUCE_LOG_TO_COUNTS

RUN_ALL_JOBS = f"""
WITH logged AS ({CSV_EVENTS}), counts AS ({REDUCE_LOG_TO_COUNTS}), quotas AS (
    SELECT round_even(count(*) / 100, 0) AS quota FROM logged
    WHERE event_time IS NOT NULL GROUP BY hour(event_time AT TIME ZONE 'UTC')
), priced AS (
    SELECT count(DISTINCT event_time) AS n_times,
        count(DISTINCT coalesce(brand, 'desconocido'))
            + count(DISTINCT coalesce(category_code, 'desconocido')) AS n_levels
    FROM logged WHERE price IS NOT NULL
)
SELECT 'events' AS output_name, count(*) AS n_rows FROM logged
UNION ALL SELECT 'rejected', count(*) FROM ({INGEST_EVENT_CSV}) WHERE status = 'rejected'
UNION ALL SELECT 'sample', CAST(least(coalesce(sum(quota), 0), 25000) AS BIGINT) FROM quotas
UNION ALL SELECT 'counts', count(*) FROM counts
UNION ALL SELECT 'feature_list', greatest(n_levels - 1, 0) FROM priced
UNION ALL SELECT 'responses', count(DISTINCT request_id) FROM predict_requests
UNION ALL SELECT 'purchase_forecast', CASE WHEN count(*) < 60 THEN 0 ELSE 288 END FROM counts
UNION ALL SELECT 'price_forecast', CASE WHEN n_times < 75 THEN 0 ELSE n_times - 4 * n_times // 5 END FROM priced"""
