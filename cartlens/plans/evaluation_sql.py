"""DuckDB reference queries for the exact results of ``evaluation``."""

from cartlens.plans.series_sql import ALIGN_FORECAST

_SCORES = """
SELECT run_id, label, score, CAST(score > 0 AS INT) AS prediction
FROM holdout_scores WHERE label IN (0, 1) AND isfinite(score)"""

_THRESHOLDS = f"""
SELECT *, CAST(sum(ones) OVER falling AS BIGINT) AS true_pos, CAST(sum(zeros) OVER falling AS BIGINT) AS false_pos,
    nullif(sum(ones) OVER run, 0) AS positives, nullif(sum(zeros) OVER run, 0) AS negatives,
    row_number() OVER falling > 1 AND ones = lead(ones) OVER falling AND zeros = lead(zeros) OVER falling AS straight
FROM (SELECT run_id, score AS threshold, sum(label) AS ones, sum(1 - label) AS zeros FROM ({_SCORES}) GROUP BY ALL)
WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY threshold DESC)"""

_FORECAST_ACTUAL_PAIRS = f"SELECT * FROM ({ALIGN_FORECAST}) WHERE residual IS NOT NULL"

CONFUSION_MATRIX = f"""
SELECT run_id, label, prediction, count(score) AS n_rows
FROM (
    SELECT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT run_id FROM ({_SCORES}))
)
LEFT JOIN ({_SCORES}) USING (run_id, label, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (label = class AND prediction = class) AS correct,
        correct / greatest(count(*) FILTER (prediction = class), 1) AS p, correct / greatest(support, 1) AS r,
        CASE WHEN correct = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM ({_SCORES})) GROUP BY run_id, class
)
SELECT run_id, CAST(class AS VARCHAR) AS entry, p AS precision_value, r AS recall_value, f AS f1_value, support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), CAST(sum(support) AS BIGINT) FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    CAST(sum(support) AS BIGINT)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(correct) / sum(support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY run_id"""

ROC_CURVE = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
    threshold, false_pos, true_pos, false_pos / negatives AS fpr, true_pos / positives AS tpr
FROM (
    SELECT run_id, threshold, false_pos, true_pos, negatives, positives FROM ({_THRESHOLDS}) WHERE straight IS NOT TRUE
    UNION
    SELECT run_id, NULL, 0, 0, negatives, positives FROM ({_THRESHOLDS})
)"""

ROC_AUC = f"""
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score) + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2
        AS mid_rank
    FROM ({_SCORES})
)
GROUP BY run_id"""

PRECISION_RECALL_CURVE = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold NULLS LAST) - 1 AS point_no,
    threshold, precision_value, recall_value
FROM (
    SELECT run_id, threshold, true_pos / (true_pos + false_pos) AS precision_value,
        coalesce(true_pos / positives, 0) AS recall_value
    FROM ({_THRESHOLDS})
    UNION
    SELECT run_id, NULL, 1, 0 FROM ({_SCORES})
)"""

FORECAST_ERRORS = f"""
SELECT shop_id, count(*) AS n_pairs, avg(abs(residual)) AS mae, avg(residual * residual) AS mse, sqrt(mse) AS rmse,
    100 * avg(abs(residual) / greatest(abs(actual), pow(2, -52))) AS mape,
    count(*) FILTER (actual = 0) AS n_zero_actuals
FROM ({_FORECAST_ACTUAL_PAIRS}) GROUP BY shop_id"""

RELATIVE_ERRORS = f"""
SELECT shop_id, mean_actual, 100 * mae / nullif(mean_actual, 0) AS mae_pct,
    100 * mse / nullif(mean_actual * mean_actual, 0) AS mse_pct, 100 * rmse / nullif(mean_actual, 0) AS rmse_pct,
    printf('%.2f%%', rmse_pct) AS rmse_label
FROM ({FORECAST_ERRORS})
JOIN (SELECT shop_id, avg(actual) AS mean_actual FROM ({_FORECAST_ACTUAL_PAIRS}) GROUP BY shop_id) USING (shop_id)"""

RESIDUAL_HISTOGRAM = f"""
WITH spans AS (
    SELECT shop_id, CASE WHEN min(residual) = max(residual) THEN 0.5 ELSE 0 END AS margin,
        min(residual) - margin AS lo, max(residual) + margin AS hi
    FROM ({_FORECAST_ACTUAL_PAIRS}) GROUP BY shop_id
), counts AS (
    SELECT shop_id, least(floor(30 * (residual - lo) / (hi - lo)), 29) AS bin_no, count(*) AS n_residuals
    FROM ({_FORECAST_ACTUAL_PAIRS}) JOIN spans USING (shop_id) GROUP BY ALL
)
SELECT shop_id, CAST(bin_no AS INT) AS bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end, coalesce(n_residuals, 0) AS n_residuals
FROM (SELECT *, unnest(range(30)) AS bin_no FROM spans) LEFT JOIN counts USING (shop_id, bin_no)"""

DURBIN_WATSON = f"""
SELECT shop_id, count(*) AS n_pairs,
    coalesce(sum(change * change), 0) / nullif(sum(residual * residual), 0) AS statistic
FROM (SELECT *, residual - lag(residual) OVER (PARTITION BY shop_id ORDER BY interval_start) AS change FROM ({_FORECAST_ACTUAL_PAIRS}))
GROUP BY shop_id"""
