"""DuckDB SQL equivalents of the queries in ``series``."""

from cartlens.plans.cleaning_sql import FILLED_EVENTS

_VALUES = ("forecast", "lower_bound", "upper_bound")
_SHOP_TIME_WINDOW = "PARTITION BY shop_id ORDER BY interval_start"

MEAN_PRICE_SERIES = """
SELECT e.event_time AT TIME ZONE 'UTC' AS event_time, row_number() OVER (ORDER BY e.event_time) - 1 AS pos,
    avg(price) AS mean_price, count(*) AS n_prices
FROM shop_events e WHERE e.event_time IS NOT NULL AND isfinite(price) GROUP BY e.event_time"""

CHRONOLOGICAL_SPLIT = f"""
SELECT category_code, event_time, row_number() OVER (PARTITION BY category_code ORDER BY event_time) - 1 AS pos,
    avg(price) AS mean_price,
    CASE WHEN pos < 4 * count(*) OVER (PARTITION BY category_code) // 5 THEN 'train' ELSE 'test' END AS split
FROM ({FILLED_EVENTS}) WHERE event_time IS NOT NULL AND isfinite(price) GROUP BY category_code, event_time"""

MERGE_CHUNK_COUNTS = """
SELECT shop_id, interval_start, CAST(sum(coalesce(COLUMNS('^n_'), 0)) AS BIGINT), count(*) AS n_chunks
FROM chunk_counts GROUP BY shop_id, interval_start"""

PURCHASES = f"SELECT shop_id, interval_start, n_purchase FROM ({MERGE_CHUNK_COUNTS})"

FORECASTS = f"""
SELECT DISTINCT shop_id, interval_start, {", ".join(f"CASE WHEN isfinite({v}) THEN {v} END AS {v}" for v in _VALUES)}
FROM past_forecasts"""

FILL_COUNT_GAPS = f"""
SELECT shop_id, interval_start, coalesce(n_view, 0) AS n_view, coalesce(n_cart, 0) AS n_cart,
    coalesce(n_purchase, 0) AS n_purchase, n_chunks IS NULL AS is_filled
FROM (
    SELECT shop_id,
        unnest(generate_series(min(c.interval_start), max(c.interval_start), INTERVAL 5 MINUTE)) AS interval_start
    FROM chunk_counts c GROUP BY shop_id
)
LEFT JOIN ({MERGE_CHUNK_COUNTS}) USING (shop_id, interval_start)"""

MINMAX_SCALE_COUNTS = f"""
SELECT *, min(n_purchase) OVER shop AS series_min,
    greatest(max(n_purchase) OVER shop - series_min, 1) AS series_range,
    (n_purchase - series_min) / series_range AS scaled
FROM ({PURCHASES}) WINDOW shop AS (PARTITION BY shop_id)"""

SLIDING_SEQUENCES = f"""
SELECT *, CASE WHEN row_number() OVER ({_SHOP_TIME_WINDOW}) <= 4 * count(*) OVER (PARTITION BY shop_id) // 5
    THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT shop_id, interval_start,
        list(scaled) OVER ({_SHOP_TIME_WINDOW} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS history, scaled AS target
    FROM ({MINMAX_SCALE_COUNTS})
)
WHERE len(history) = 12"""

SERIES_TAIL = f"""
SELECT *, CAST(row_number() OVER ({_SHOP_TIME_WINDOW} DESC) AS INT) AS from_end FROM ({PURCHASES}) QUALIFY from_end <= 576"""


def _interpolate_sql(column: str) -> str:
    non_null_pos = f"CASE WHEN f.{column} IS NOT NULL THEN pos END"
    left = f"last(f.{column} IGNORE NULLS) OVER earlier"
    right = f"first(f.{column} IGNORE NULLS) OVER later"
    start = f"last({non_null_pos} IGNORE NULLS) OVER earlier"
    end = f"first({non_null_pos} IGNORE NULLS) OVER later"
    return f"coalesce(f.{column}, {left} + ({right} - {left}) * (pos - {start}) / ({end} - {start}), {left})"


REPAIR_FORECAST_GAPS = f"""
SELECT shop_id, interval_start, {", ".join(f"{_interpolate_sql(v)} AS {v}" for v in _VALUES)},
    {" + ".join(f"CAST(f.{v} IS NULL AND count(f.{v}) OVER earlier > 0 AS INT)" for v in _VALUES)} AS n_repaired
FROM (SELECT *, row_number() OVER ({_SHOP_TIME_WINDOW}) AS pos FROM ({FORECASTS})) f
WINDOW earlier AS ({_SHOP_TIME_WINDOW} ROWS UNBOUNDED PRECEDING),
    later AS ({_SHOP_TIME_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

ALIGN_FORECAST = f"""
SELECT shop_id, interval_start, row_number() OVER ({_SHOP_TIME_WINDOW}) AS step, forecast, lower_bound, upper_bound,
    n_purchase AS actual, actual - forecast AS residual,
    CASE WHEN lower_bound + upper_bound IS NOT NULL THEN actual BETWEEN lower_bound AND upper_bound END AS is_covered
FROM ({FORECASTS}) LEFT JOIN ({PURCHASES}) USING (shop_id, interval_start)"""

FORECAST_TIMELINE = f"""
SELECT shop_id, 'forecast' AS segment, interval_start, forecast AS purchases, lower_bound, upper_bound
FROM ({FORECASTS})
UNION ALL
SELECT shop_id, if(interval_start >= origin, 'test', 'history'), interval_start, n_purchase, NULL, NULL
FROM ({PURCHASES})
LEFT JOIN (SELECT shop_id, min(interval_start) AS origin FROM past_forecasts GROUP BY shop_id) USING (shop_id)"""
