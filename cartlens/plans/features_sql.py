"""DuckDB SQL reference queries for the exact results of ``features``."""

from cartlens.plans.cleaning_sql import FILLED_EVENTS
from cartlens.plans.ingestion_sql import CSV_EVENTS


def _scaled(column: str) -> str:
    from_clause = f"FROM shop_events WHERE isfinite(CAST({column} AS DOUBLE))"
    stddev_sql = f"SELECT coalesce(nullif(stddev_pop({column}), 0), 1) {from_clause}"
    return f"({column} - (SELECT avg({column}) {from_clause})) / ({stddev_sql})"


def _one_hot_levels_sql(column: str, column_index: int) -> str:
    return f"""(
    SELECT {column_index}, '{column}_' || {column}, count(*) FROM ({FILLED_EVENTS})
    GROUP BY {column} ORDER BY {column} OFFSET 1)"""


LEARN_FEATURE_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY column_no, name) - 1 AS feature_no, name, n_events
FROM (
    SELECT 0 AS column_no, 'price' AS name, count(*) AS n_events FROM shop_events WHERE isfinite(price)
    UNION ALL {_one_hot_levels_sql("brand", 1)}
    UNION ALL {_one_hot_levels_sql("category_code", 2)}
)"""

PREPARE_PURCHASE_FEATURES = f"""
WITH vocabulary AS ({LEARN_FEATURE_VOCABULARY})
SELECT event_no, CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS label,
    CASE WHEN isfinite(price) THEN {_scaled("price")} END AS price_scaled,
    b.feature_no AS brand_feature, c.feature_no AS category_feature
FROM ({FILLED_EVENTS})
LEFT JOIN vocabulary b ON b.name = 'brand_' || brand
LEFT JOIN vocabulary c ON c.name = 'category_code_' || category_code"""

STANDARD_SCALE = f"""
SELECT line_no, {_scaled("product_id")} AS product_scaled, {_scaled("category_id")} AS category_scaled,
    {_scaled("price")} AS price_scaled
FROM ({CSV_EVENTS})"""
