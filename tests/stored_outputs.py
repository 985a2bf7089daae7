"""Assertions on the additional outputs each job writes to its output directory. Each function is named after its job."""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from cartlens.operators.rollups import count_events
from cartlens.plans import (
    cleaning_sql,
    exploration_sql,
    features_sql,
    reduction_sql,
    series_sql,
)
from cartlens.sources.store import Store
from tests import brute_force
from tests.support import assert_rows, frame_of, run_sql


def clean_event_log(store: Store, result: pa.Table, data_dir: str) -> None:
    missing_after_fill = (
        "if(column_name IN ('brand', 'category_code'), 0, n_missing) AS n_missing"
    )
    expected = {
        "missing_before": cleaning_sql.NULL_COUNTS,
        "missing_after": f"SELECT * REPLACE ({missing_after_fill}) FROM ({cleaning_sql.NULL_COUNTS})",
        "repeats": f"SELECT n_rows, n_repeats FROM ({cleaning_sql.DUPLICATE_COUNT})",
    }
    for name, sql in expected.items():
        assert_rows(store.read(name), run_sql(data_dir, sql))


def reduce_log_to_sample(store: Store, result: pa.Table, data_dir: str) -> None:
    assert store.notes == {"sample_size": len(result)}


def explore_event_log(store: Store, result: pa.Table, data_dir: str) -> None:
    expected = {
        "numeric_summary": exploration_sql.DESCRIBE_NUMERIC,
        "categorical_summary": exploration_sql.DESCRIBE_CATEGORICAL,
        "price_histogram": exploration_sql.PRICE_HISTOGRAM,
        "price_density": exploration_sql.PRICE_DENSITY,
        "types_by_top_category": exploration_sql.EVENTS_BY_TOP_CATEGORY,
        "price_by_event_type": exploration_sql.PRICE_BOX_BY_EVENT_TYPE,
        "price_by_top_brand": exploration_sql.PRICE_BOX_BY_TOP_BRAND,
    }
    for name, sql in expected.items():
        assert_rows(store.read(name), run_sql(data_dir, sql))


def prepare_purchase_features(store: Store, result: pa.Table, data_dir: str) -> None:
    scaler_sql = "SELECT 'price', avg(price), stddev_pop(price) FROM shop_events WHERE isfinite(price)"
    assert_rows(store.read("scalers"), run_sql(data_dir, scaler_sql))
    assert store.read("feature_list").count() == len(
        run_sql(data_dir, features_sql.LEARN_FEATURE_VOCABULARY)
    )


def train_purchase_classifier(store: Store, result: pa.Table, data_dir: str) -> None:
    sizes = np.bincount(result["label"])
    test_pdf = frame_of(store.read("scores").where("split = 'test'"))
    assert_rows(
        store.read("class_sizes"),
        [(label, size, sizes.max()) for label, size in enumerate(sizes)],
    )
    assert store.notes == {"settled": True}
    assert len(test_pdf) == -(-3 * 2 * sizes.max() // 10)
    confusion_counts = test_pdf.value_counts(["label", "prediction"]).reset_index()
    assert_rows(
        store.read("confusion_matrix").where("n_rows > 0"),
        confusion_counts.itertuples(index=False),
    )
    report = frame_of(store.read("classification_report")).set_index("entry")
    assert_allclose(
        report.f1_value["accuracy"], (test_pdf.label == test_pdf.prediction).mean()
    )
    curve = frame_of(store.read("roc_curve"), "point_no")
    aucs = [np.trapezoid(curve.tpr, curve.fpr), store.read("roc_area").first().auc]
    assert_allclose(aucs, brute_force.roc_area(test_pdf.label, test_pdf.margin))
    assert store.read("precision_recall_curve").count() == test_pdf.margin.nunique() + 1


def svm_on_components(store: Store, result: pa.Table, data_dir: str) -> None:
    assert 0.5 < frame_of(store.read("explained_variance")).cumulative_ratio.max() <= 1


def _get_segment_sizes(store: Store) -> dict[str, int]:
    return frame_of(store.read("timeline")).segment.value_counts().to_dict()


def _assert_error_metrics(store: Store, actual: pd.Series, forecast: pd.Series) -> None:
    metrics = store.read("errors").first()
    rmse = np.sqrt(np.mean((actual - forecast) ** 2))
    expected = [np.mean(np.abs(actual - forecast)), rmse, 100 * rmse / actual.mean()]
    assert_allclose([metrics.mae, metrics.rmse, metrics.rmse_pct], expected)


def forecast_mean_price(store: Store, result: pa.Table, data_dir: str) -> None:
    test_pdf = frame_of(result)
    n_points = len(run_sql(data_dir, series_sql.MEAN_PRICE_SERIES))
    _assert_error_metrics(store, test_pdf.actual, test_pdf.forecast)
    assert _get_segment_sizes(store) == {
        "train": n_points - len(test_pdf),
        "test": len(test_pdf),
        "forecast": len(test_pdf),
    }


def search_price_model_orders(store: Store, result: pa.Table, data_dir: str) -> None:
    best = frame_of(result).query("is_best").iloc[0]
    order = "({},{},{})({},{},{})".format(*best.iloc[1:7])
    assert store.notes == {
        "winner": {"candidate_no": best.candidate_no, "order": order, "aic": best.aic}
    }


def sarima_select_and_forecast(store: Store, result: pa.Table, data_dir: str) -> None:
    best_orders = frame_of(result).groupby("shop_id").best_order.first()
    for shop_id, candidates in frame_of(
        store.read("candidates"), "aic", "candidate_no"
    ).groupby("shop_id"):
        assert len(candidates) == 64
        assert best_orders[shop_id] == "({},{},{})({},{},{})".format(
            *candidates.order.iloc[0]
        )


def _assert_trained(store: Store) -> None:
    losses = frame_of(store.child("training").read("losses"), "epoch")
    assert losses.epoch.tolist() == list(range(1, 41)) and losses.notna().all(axis=None)
    assert losses.loss.iloc[-1] < losses.loss.iloc[0]
    assert store.read("weights").count() == 8


def forecast_purchases(store: Store, result: pa.Table, data_dir: str) -> None:
    _assert_trained(store)
    predictions = frame_of(result, "interval_start")
    test_pdf, future_pdf = (
        predictions[predictions.segment == segment] for segment in ("test", "future")
    )
    _assert_error_metrics(store, test_pdf.actual, test_pdf.predicted)
    residuals = test_pdf.actual - test_pdf.predicted
    durbin_watson = np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2)
    assert_rows(store.read("durbin_watson"), [(len(test_pdf), durbin_watson)])
    bins = frame_of(store.read("residual_histogram"))
    assert (len(bins), bins.n_residuals.sum()) == (30, len(test_pdf))
    assert _get_segment_sizes(store) == {
        "history": min(store.read("counts").count(), 576),
        "forecast": 288,
    }
    assert_rows(
        store.read("forecast"),
        zip(future_pdf.interval_start.dt.tz_localize(None), future_pdf.predicted),
    )


def lstm_train_all_shops(store: Store, result: pa.Table, data_dir: str) -> None:
    _assert_trained(store)
    scalers_sql = f"SELECT DISTINCT shop_id, series_min, series_range FROM ({series_sql.MINMAX_SCALE_COUNTS})"
    assert_rows(store.read("scalers"), run_sql(data_dir, scalers_sql))


def stream_closed_intervals(store: Store, result: pa.Table, data_dir: str) -> None:
    remaining_counts = [
        store.read("open_intervals").drop("latest"),
        count_events(store.read("late_events")),
    ]
    total_counts = (
        pd.concat(map(frame_of, [result, *remaining_counts]))
        .groupby("interval_start")
        .sum()
    )
    assert_rows(
        total_counts.itertuples(), run_sql(data_dir, reduction_sql.EVENT_COUNTS_5MIN)
    )


def event_counts_by_interval(store: Store, result: pa.Table, data_dir: str) -> None:
    assert_rows(store.read("counts").fillna(""), result)


def ingest_clean_explore(store: Store, result: pa.Table, data_dir: str) -> None:
    assert (
        store.read("components").count() == 9
        and store.child("explored").read("price_histogram").count() == 50
    )


def retrain_and_compare_classifier(
    store: Store, result: pa.Table, data_dir: str
) -> None:
    scores = frame_of(result)
    margin_cols = ("stored_margin", "new_margin")
    aucs = [
        (name, brute_force.roc_area(scores.label, scores[name])) for name in margin_cols
    ]
    assert_rows(store.read("roc_area").select("model", "auc"), aucs)
    assert_rows(
        store.read("confusion_matrix").groupBy("model").sum("n_rows"),
        [(name, len(scores)) for name in margin_cols],
    )
