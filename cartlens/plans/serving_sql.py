"""DuckDB SQL equivalents of the ``serving`` queries that are based on the stored classifier."""

from cartlens.plans.cleaning_sql import FILLED_EVENTS

_FROM_LATEST_MODEL = "FROM svm_models ORDER BY model_no DESC LIMIT 1"

LOAD_FEATURE_NAMES = """
SELECT feature_no, name,
    CASE WHEN name = 'price' THEN 'price' WHEN starts_with(name, 'brand_') THEN 'brand'
         WHEN starts_with(name, 'category_code_') THEN 'category_code' END AS source_column,
    CASE WHEN source_column <> 'price' THEN name[length(source_column) + 2:] END AS level,
    feature_no > min(feature_no) OVER (PARTITION BY name) AS is_repeat
FROM (SELECT feature_no, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS name FROM feature_names)
WHERE name <> ''"""

PARSE_REQUESTS = """
WITH bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM predict_requests
), lists AS (
    SELECT request_id, CASE json_type(body) WHEN 'OBJECT' THEN [json(body)]
        WHEN 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM bodies
), good AS (
    SELECT * FROM lists WHERE list_bool_and([json_type(item) IS NOT DISTINCT FROM 'OBJECT' FOR item IN items])
), objects AS (
    SELECT *, CASE WHEN json_type(item, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(item ->> 'price' AS DOUBLE) END AS price
    FROM (SELECT request_id, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS item FROM good)
)
SELECT request_id, CAST(coalesce(item_no, 0) AS INT) AS item_no,
    CASE WHEN item IS NULL THEN 'bad_body' WHEN isfinite(price) THEN 'ok' ELSE 'bad_price' END AS status,
    CASE WHEN isfinite(price) THEN price END AS price, item ->> 'brand' AS brand, item ->> 'category' AS category
FROM bodies LEFT JOIN objects USING (request_id)"""

_OFFERS = f"""
SELECT request_id, item_no, status, price, lower(coalesce(brand, 'desconocido')) AS brand,
    lower(coalesce(category, 'desconocido')) AS category_code
FROM ({PARSE_REQUESTS})"""


def _encode_sql(source_sql: str) -> str:
    return f"""
    WITH vocabulary AS (SELECT * FROM ({LOAD_FEATURE_NAMES}) WHERE NOT is_repeat)
    SELECT r.*, b.feature_no AS brand_feature, c.feature_no AS category_feature,
        CASE WHEN isfinite(price) THEN (price - (SELECT price_mean {_FROM_LATEST_MODEL})) / (SELECT price_scale {_FROM_LATEST_MODEL}) END
            AS price_scaled
    FROM ({source_sql}) r
    LEFT JOIN vocabulary b ON b.name = 'brand_' || lower(brand)
    LEFT JOIN vocabulary c ON c.name = 'category_code_' || lower(category_code)"""


def _score_sql(source_sql: str) -> str:
    one_hot_terms = " + ".join(
        f"CASE WHEN {column} IS NULL THEN 0 ELSE 1 - 2 * coalesce(v.amounts[list_position(v.feature_nos, {column})], 0) END"
        for column in ("brand_feature", "category_feature")
    )
    return f"""
    WITH encoded AS ({_encode_sql(source_sql)}), margins AS (
        SELECT price_scaled, brand_feature, category_feature,
            (SELECT intercept {_FROM_LATEST_MODEL}) + sum(v.coef * exp(-(SELECT gamma {_FROM_LATEST_MODEL}) * (
                pow(price_scaled - v.price, 2) + coalesce(list_sum([a * a FOR a IN v.amounts]), 0) + {one_hot_terms}
            ))) AS margin
        FROM (
            SELECT *, unnest((SELECT vectors {_FROM_LATEST_MODEL})) AS v
            FROM (SELECT DISTINCT price_scaled, brand_feature, category_feature FROM encoded)
        )
        GROUP BY price_scaled, brand_feature, category_feature
    )
    SELECT e.*, margin, CAST(margin > 0 AS INT) AS prediction
    FROM encoded e LEFT JOIN margins m ON e.price_scaled = m.price_scaled
        AND e.brand_feature IS NOT DISTINCT FROM m.brand_feature
        AND e.category_feature IS NOT DISTINCT FROM m.category_feature"""


ENCODE_REQUESTS = f"""
SELECT request_id, item_no, price_scaled, brand_feature, category_feature
FROM ({_encode_sql(_OFFERS)}) WHERE status <> 'bad_body'"""

UNSEEN_REQUEST_LEVELS = f"""
SELECT source_column, level, count(*) AS n_objects, count(DISTINCT request_id) AS n_requests,
    min(received_at) AS first_seen
FROM (
    SELECT request_id, unnest(['brand', 'category_code']) AS source_column, unnest([brand, category_code]) AS level
    FROM ({_OFFERS}) WHERE status <> 'bad_body'
)
JOIN (SELECT DISTINCT request_id, received_at FROM predict_requests) USING (request_id)
WHERE source_column || '_' || level NOT IN (SELECT name FROM ({LOAD_FEATURE_NAMES}))
GROUP BY ALL"""

ANSWER_PREDICTION_REQUESTS = f"""
SELECT request_id, min(status) AS status,
    CASE WHEN min(status) = 'ok'
         THEN '{{"predictions":[' || string_agg(prediction, ',' ORDER BY item_no) || ']}}' END AS response
FROM ({_score_sql(_OFFERS)}) GROUP BY request_id"""

STORED_SVM_SCORE_EVENTS = (
    f"SELECT event_no, margin, prediction FROM ({_score_sql(FILLED_EVENTS)})"
)

STORED_SVM_QUALITY_BY_CATEGORY = f"""
SELECT category_code,
    count(*) FILTER (bought AND margin > 0) AS true_pos, count(*) FILTER (NOT bought AND margin > 0) AS false_pos,
    count(*) FILTER (bought AND margin <= 0) AS false_neg, count(*) FILTER (NOT bought AND margin <= 0) AS true_neg,
    true_pos / greatest(true_pos + false_pos, 1) AS purchase_precision,
    true_pos / greatest(true_pos + false_neg, 1) AS purchase_recall
FROM (SELECT *, event_type IS NOT DISTINCT FROM 'purchase' AS bought FROM ({_score_sql(FILLED_EVENTS)}))
WHERE isfinite(price) GROUP BY category_code"""
