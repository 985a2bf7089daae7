"""DuckDB reference query for ``backfills``. Streamed counts and responses match the batch jobs and reuse their SQL."""

from cartlens.plans.ingestion_sql import CSV_EVENTS

STREAM_CSV_MEAN_PRICE = f"""
SELECT coalesce(e.category_code, 'desconocido') AS category_code,
    to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, count(*) AS n_prices, avg(price) AS mean_price
FROM ({CSV_EVENTS}) e WHERE event_time IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
