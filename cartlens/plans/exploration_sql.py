"""DuckDB SQL reference queries for the exact results of ``exploration``."""

from cartlens.plans.cleaning_sql import FILLED_EVENTS

_PRICES = "SELECT price FROM shop_events WHERE isfinite(price)"


def _frequency_rank_sql(column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS n_events, CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INT) AS place
    FROM ({FILLED_EVENTS}) WHERE {column} IS NOT NULL GROUP BY {column}"""


def _iqr_fences_sql(events_sql: str, group_key: str) -> str:
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (
        SELECT *, quantile_cont(price, 0.25) OVER w AS q1, quantile_cont(price, 0.5) OVER w AS median,
            quantile_cont(price, 0.75) OVER w AS q3
        FROM ({events_sql}) WHERE isfinite(price) AND {group_key} IS NOT NULL WINDOW w AS (PARTITION BY {group_key})
    )"""


def _box_stats_sql(events_sql: str, group_key: str) -> str:
    return f"""
    SELECT {group_key}, count(*) AS n_prices, q1, median, q3,
        min(price) FILTER (price >= low) AS whisker_low, max(price) FILTER (price <= high) AS whisker_high,
        count(*) FILTER (price NOT BETWEEN low AND high) AS n_outliers
    FROM ({_iqr_fences_sql(events_sql, group_key)}) GROUP BY ALL"""


def _numeric_summary_sql(column: str) -> str:
    value_expr, stddev_expr = (
        ("epoch(event_time)", "NULL")
        if column == "event_time"
        else (column, "stddev_samp(x)")
    )
    return f"""
    SELECT '{column}' AS column_name, count(x) AS n_values, avg(x) AS mean, {stddev_expr} AS deviation, min(x) AS minimum,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM (SELECT CAST({value_expr} AS DOUBLE) AS x FROM ({FILLED_EVENTS})) WHERE isfinite(x)"""


DESCRIBE_NUMERIC = " UNION ALL ".join(
    map(
        _numeric_summary_sql,
        ("product_id", "category_id", "price", "user_id", "hour", "event_time"),
    )
)

DESCRIBE_CATEGORICAL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, CAST(coalesce(sum(n_events), 0) AS BIGINT) AS n_values,
        count(*) AS n_distinct, arg_min({column}, place) AS top_value, max(n_events) AS top_count
    FROM ({_frequency_rank_sql(column)})"""
    for column in ("event_type", "category_code", "brand", "user_session")
)

EVENT_TYPE_COUNTS = """
SELECT *, CAST(sum(n_events) OVER (PARTITION BY label) AS BIGINT) AS n_in_class,
    sum(n_events) OVER (PARTITION BY label) / sum(n_events) OVER () AS class_share
FROM (
    SELECT event_type, count(*) AS n_events, CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS label
    FROM shop_events GROUP BY event_type
)
QUALIFY event_type IS NOT NULL"""

TOP_BRAND_EVENTS = f"""
SELECT event_no, brand, place AS brand_place, event_type, price
FROM ({FILLED_EVENTS}) JOIN ({_frequency_rank_sql("brand")}) USING (brand) WHERE place <= 10"""

EVENTS_BY_TOP_CATEGORY = f"""
SELECT event_type, category_code, count(*) AS n_events, t.place AS type_place, c.place AS category_place
FROM ({FILLED_EVENTS})
JOIN ({_frequency_rank_sql("event_type")}) t USING (event_type)
JOIN ({_frequency_rank_sql("category_code")}) c USING (category_code)
WHERE c.place <= 10 GROUP BY ALL"""

PRICE_HISTOGRAM = f"""
WITH spanned AS (
    SELECT price, least - margin AS lo, greatest + margin AS hi
    FROM (
        SELECT price, min(price) OVER () AS least, max(price) OVER () AS greatest,
            CASE WHEN least = greatest THEN 0.5 ELSE 0 END AS margin
        FROM ({_PRICES})
    )
), counts AS (
    SELECT least(floor(50 * (price - lo) / (hi - lo)), 49) AS bin_no, count(*) AS n_prices FROM spanned GROUP BY ALL
)
SELECT CAST(bin_no AS INT) AS bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, coalesce(n_prices, 0) AS n_prices
FROM (SELECT lo, hi, unnest(range(50)) AS bin_no FROM (SELECT DISTINCT lo, hi FROM spanned))
LEFT JOIN counts USING (bin_no)"""

PRICE_DENSITY = f"""
SELECT CAST(point_no AS INT) AS point_no, point AS price,
    CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density, density * n * span / 50 AS scaled_count
FROM (
    SELECT point_no, lo + point_no * span / 199 AS point, n, span,
        avg(exp(-pow((lo + point_no * span / 199 - price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM (
        SELECT price, min(price) OVER () AS lo, max(price) OVER () - lo AS span, count(*) OVER () AS n,
            stddev_samp(price) OVER () * pow(n, -0.2) AS bandwidth, unnest(range(200)) AS point_no
        FROM ({_PRICES})
    )
    WHERE span > 0 GROUP BY ALL
)"""

PRICE_BOX_BY_EVENT_TYPE = _box_stats_sql(FILLED_EVENTS, "event_type")

PRICE_BOX_BY_TOP_BRAND = _box_stats_sql(TOP_BRAND_EVENTS, "brand")

PRICE_OUTLIER_EVENTS = f"""
SELECT event_no, event_type, price, CASE WHEN price < low THEN 'low' ELSE 'high' END AS side,
    CASE WHEN price < low THEN low ELSE high END AS fence
FROM ({_iqr_fences_sql(FILLED_EVENTS, "event_type")}) WHERE price NOT BETWEEN low AND high"""

EXPLORE_EVENT_LOG = f"""
SELECT 'event_type' AS chart, event_type AS item, n_events, place FROM ({_frequency_rank_sql("event_type")})
UNION ALL SELECT 'top_category', * FROM ({_frequency_rank_sql("category_code")}) WHERE place <= 10
UNION ALL SELECT 'top_brand', * FROM ({_frequency_rank_sql("brand")}) WHERE place <= 10
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), n_events, CAST(row_number() OVER (ORDER BY hour) AS INT)
FROM ({_frequency_rank_sql("hour")})"""
