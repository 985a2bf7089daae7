"""Assertions for queries with no SQL equivalent, based on brute-force results, error bounds and held-out accuracy.

Each public function is named after the query it validates and takes the query result and the input data directory.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from cartlens.plans import (
    chains_sql,
    evaluation_sql,
    ingestion_sql,
    reduction_sql,
    series_sql,
    serving_sql,
)
from cartlens.plans.cleaning_sql import FILLED_EVENTS
from cartlens.plans.components_sql import KMO_ADEQUACY
from tests import brute_force
from tests.support import assert_rows, frame_of, run_sql

BOUNDED = ["forecast", "lower_bound", "upper_bound"]
COEFFICIENTS = ["ar1", "ar2", "ma1", "sar1", "sma1"]
FIVE_MINUTES = pd.Timedelta(minutes=5)


def _assert_sampled_from(sample: pa.Table, source: pa.Table) -> None:
    id_column = source.column_names[0]
    assert_rows(
        sample.select(source.column_names),
        source.join(sample.select([id_column]), id_column, join_type="left semi"),
    )


def _assert_hourly_sample(sample: pa.Table, data_dir: str, events: str) -> None:
    source = run_sql(
        data_dir,
        f"SELECT *, hour(event_time) AS hour FROM ({events}) WHERE event_time IS NOT NULL",
    )
    _assert_sampled_from(sample, source)
    quotas = {
        hour: round(size / 100)
        for hour, size in frame_of(source).hour.value_counts().items()
    }
    assert frame_of(sample).hour.value_counts().to_dict() == {
        hour: quota for hour, quota in quotas.items() if quota
    }


def stratified_hour_sample(result: pa.Table, data_dir: str) -> None:
    _assert_hourly_sample(result, data_dir, "FROM shop_events")


def early_stop_block_sample(result: pa.Table, data_dir: str) -> None:
    stratified_hour_sample(result, data_dir)
    assert set(result["block_no"].to_pylist()) <= {0}


def reduce_log_to_sample(result: pa.Table, data_dir: str) -> None:
    _assert_hourly_sample(
        result,
        data_dir,
        f"SELECT * EXCLUDE (file_name) FROM ({ingestion_sql.CSV_EVENTS})",
    )


def exact_size_sample(result: pa.Table, data_dir: str) -> None:
    events = run_sql(data_dir, "FROM shop_events")
    assert len(result) == min(len(events), 25_000)
    _assert_sampled_from(result, events)


def random_split(result: pa.Table, data_dir: str) -> None:
    labels_sql = "SELECT event_no, CAST(event_type IS NOT DISTINCT FROM 'purchase' AS INT) FROM shop_events"
    assert_rows(result.select(["event_no", "label"]), run_sql(data_dir, labels_sql))
    n_test = -(-3 * len(result) // 10)
    assert sorted(result["split"].to_pylist()) == ["test"] * n_test + ["train"] * (
        len(result) - n_test
    )


def approx_price_quartiles(result: pa.Table, data_dir: str) -> None:
    result_df = frame_of(result, "brand").set_index("brand")
    prices_by_brand = brute_force.load_priced_events(data_dir).groupby("brand").price
    assert list(result_df.index) == list(prices_by_brand.groups)
    for brand, prices in prices_by_brand:
        row, n = result_df.loc[brand], len(prices)
        assert (row.n_prices, row.minimum, row.maximum) == (
            n,
            prices.min(),
            prices.max(),
        )
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (prices < row[name]).sum() <= (quantile + 0.005) * n + 1
            assert (prices <= row[name]).sum() >= (quantile - 0.005) * n - 1


def approx_distinct_counts(result: pa.Table, data_dir: str) -> None:
    exact_sql = " UNION ALL ".join(
        f"""SELECT if(grouping(day) = 1, 'all', day) AS period, '{name}' AS column_name, count({name}) AS n_values,
            count(DISTINCT {name}) AS n_distinct
        FROM (SELECT *, strftime(event_time, '%Y-%m-%d') AS day FROM ({FILLED_EVENTS}))
        GROUP BY ROLLUP (day) HAVING period IS NOT NULL"""
        for name in ("user_session", "user_id", "product_id", "brand", "category_code")
    )
    result_df, expected = (
        frame_of(table, "period", "column_name")
        for table in (result, run_sql(data_dir, exact_sql))
    )
    assert result_df.iloc[:, :3].equals(expected.iloc[:, :3])
    assert (
        (result_df.approx_distinct - expected.n_distinct).abs()
        <= np.maximum(0.05 * expected.n_distinct, 2)
    ).all()


def approx_frequent_values(result: pa.Table, data_dir: str) -> None:
    result_df = frame_of(result, "place")
    n_rows = len(run_sql(data_dir, "SELECT event_no FROM shop_events"))
    for name in ("brand", "category_code", "product_id"):
        counts = frame_of(
            run_sql(data_dir, f"SELECT {name}::VARCHAR AS v FROM ({FILLED_EVENTS})")
        ).v.value_counts()
        top = result_df[result_df.column_name == name]
        assert top.place.tolist() == list(range(1, min(len(counts), 10) + 1))
        assert list(zip(-top.approx_count, top["item"])) == sorted(
            set(zip(-top.approx_count, top["item"]))
        )
        assert (
            np.abs(top.approx_count.to_numpy() - counts[top["item"]]) <= n_rows / 1000
        ).all()
        assert (
            counts.drop(top["item"]) <= counts[top["item"]].min() + n_rows / 500
        ).all()


def approx_roc_auc(result: pa.Table, data_dir: str) -> None:
    result_df = frame_of(result, "run_id")
    expected = frame_of(run_sql(data_dir, evaluation_sql.ROC_AUC), "run_id")
    assert result_df.iloc[:, :3].equals(expected.iloc[:, :3])
    assert_allclose(result_df.approx_auc, expected.auc, atol=0.003)


def _compute_reference_svd(data_dir: str):
    """Return the standardised complete rows with their component variances and loadings, computed by SVD.

    Return None if any column has fewer than two distinct values.
    """
    sql = """SELECT event_no, product_id::DOUBLE AS product_id, category_id::DOUBLE AS category_id, price
    FROM shop_events WHERE isfinite(price)"""
    features = (
        frame_of(run_sql(data_dir, sql), "event_no").set_index("event_no").dropna()
    )
    if (features.nunique() < 2).any():
        return None
    standardised = (features - features.mean()) / features.std(ddof=0)
    _, singular_values, loadings = np.linalg.svd(standardised, full_matrices=False)
    loadings *= np.sign([row[np.abs(row).argmax()] for row in loadings])[:, None]
    return standardised, singular_values**2 / len(features), loadings


def analyse_components(result: pa.Table, data_dir: str) -> None:
    expected = []
    if svd := _compute_reference_svd(data_dir):
        features, variances, loadings = svd
        kmo = run_sql(
            data_dir, f"SELECT kmo FROM ({KMO_ADEQUACY}) WHERE variable = 'overall'"
        )["kmo"][0].as_py()
        expected = [
            (
                f"PC{i + 1}",
                name,
                loadings[i, j],
                variances[i] / 3,
                variances[: i + 1].sum() / 3,
                kmo,
            )
            for i in range(3)
            for j, name in enumerate(features.columns)
        ]
    assert_rows(result, expected)


def analyse_chosen_columns(result: pa.Table, data_dir: str) -> None:
    expected = []
    shared_columns = "product_id, category_id, price, hour"
    for analysis, columns in {
        "by_position": shared_columns,
        "by_name": f"{shared_columns}, user_id",
    }.items():
        sql = f"SELECT COLUMNS(*)::DOUBLE FROM (SELECT {columns} FROM ({FILLED_EVENTS}) WHERE isfinite(price))"
        features = frame_of(run_sql(data_dir, sql)).dropna()
        if (features.nunique() < 2).any():
            continue
        corr = np.corrcoef(features.T)
        (_, variances, loadings), inverse = np.linalg.svd(corr), np.linalg.inv(corr)
        partial_corr = inverse / np.sqrt(
            np.outer(inverse.diagonal(), inverse.diagonal())
        )
        kmo = 1 / (1 + np.triu(partial_corr**2, 1).sum() / np.triu(corr**2, 1).sum())
        for i, row in enumerate(loadings):
            variance_ratios = variances[i] / len(row), variances[: i + 1].sum() / len(
                row
            )
            signed = row * np.sign(row[np.abs(row).argmax()])
            expected += [
                (analysis, f"PC{i + 1}", *pair, *variance_ratios, kmo)
                for pair in zip(features.columns, signed)
            ]
    assert_rows(result, expected)


def pca_project_events(result: pa.Table, data_dir: str) -> None:
    svd = _compute_reference_svd(data_dir)
    assert_rows(result, (svd[0] @ svd[2].T).itertuples() if svd else [])


def pca_of_encoded_features(result: pa.Table, data_dir: str) -> None:
    events = brute_force.load_priced_events(data_dir)
    expected = []
    if len(events.drop(columns="label").drop_duplicates()) > 1:
        covariance = np.atleast_2d(
            np.cov(brute_force.build_dense_features(events).to_numpy(float).T, ddof=0)
        )
        eigvals = np.linalg.eigvalsh(covariance)[::-1][:20]
        expected = zip(
            range(1, 21),
            eigvals,
            eigvals / covariance.trace(),
            eigvals.cumsum() / covariance.trace(),
        )
    assert_rows(result, expected)


def _lookup_distances(
    distances: pd.DataFrame, left_ids: pd.Series, right_ids: pd.Series
) -> np.ndarray:
    assert (
        left_ids.isin(distances.index).all() and right_ids.isin(distances.index).all()
    )
    return distances.to_numpy()[
        distances.index.get_indexer(left_ids), distances.index.get_indexer(right_ids)
    ]


def purchase_neighbours(
    result: pa.Table, data_dir: str, tolerance: float = 0.0
) -> None:
    events = brute_force.load_priced_events(data_dir)
    result_df = frame_of(result, "event_no", "place")
    distances = brute_force.pairwise_distances(
        brute_force.build_dense_features(events)[events.label == 1]
    )
    k = min(5, max(len(distances) - 1, 0))
    assert list(zip(result_df.event_no, result_df.place)) == [
        (event_no, i + 1) for event_no in distances.index for i in range(k)
    ]
    assert not result_df.duplicated(["event_no", "neighbour_no"]).any()
    assert_allclose(
        result_df.distance,
        _lookup_distances(distances, result_df.event_no, result_df.neighbour_no),
        atol=1e-9,
    )
    assert_allclose(
        result_df.distance,
        np.sort(distances, axis=1)[:, :k].ravel(),
        rtol=tolerance,
        atol=1e-9,
    )


def approx_purchase_neighbours(result: pa.Table, data_dir: str) -> None:
    purchase_neighbours(result, data_dir, tolerance=0.01)


def smote_oversample(result: pa.Table, data_dir: str) -> None:
    events = brute_force.load_priced_events(data_dir)
    synthetic = frame_of(result, "new_no")
    class_counts = np.bincount(events.label, minlength=2)
    assert synthetic.new_no.tolist() == list(
        range(np.ptp(class_counts) if class_counts.min() >= 6 else 0)
    )
    if synthetic.empty:
        return
    assert (
        synthetic.label == class_counts.argmin()
    ).all() and synthetic.weight.between(0, 1, "left").all()
    assert abs(synthetic.weight.mean() - 0.5) < 1.5 / math.sqrt(len(synthetic))
    features = brute_force.build_dense_features(events)[
        events.label == class_counts.argmin()
    ].astype(float)
    distances = brute_force.pairwise_distances(features)
    kth_distance = pd.Series(np.sort(distances, axis=1)[:, 4], distances.index)
    assert (
        _lookup_distances(distances, synthetic.base_no, synthetic.neighbour_no)
        <= kth_distance[synthetic.base_no] + 1e-9
    ).all()
    vectors = dict(zip(features.index, features.to_numpy()))
    flag_names = features.columns.to_numpy()[1:]
    for row in synthetic.itertuples():
        base = vectors[row.base_no]
        neighbour = vectors[row.neighbour_no]
        price, flags = np.split(base + row.weight * (neighbour - base), [1])
        assert list(row.flag_names) == list(flag_names[flags != 0])
        assert (
            np.abs(
                [row.price_scaled - price[0], *(row.flag_values - flags[flags != 0])]
            ).max()
            < 1e-9
        )


def _assert_classifier(
    result: pa.Table, data_dir: str, allowed_loss: float, split_first: bool
) -> None:
    events = brute_force.load_priced_events(data_dir)
    result_df = frame_of(result, "event_no").set_index("event_no")
    assert (
        result_df.label.equals(events.label)
        and result_df.split.isin(["train", "test"]).all()
    )
    scored = events.join(result_df.drop(columns="label"))
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert not split_first or len(test) == -(-3 * len(scored) // 10)
    if np.bincount((train if split_first else scored).label, minlength=2).min() < 6:
        assert scored.margin.isna().all() and scored.prediction.isna().all()
        return
    assert (
        np.isfinite(scored.margin).all()
        and (scored.prediction == (scored.margin > 0)).all()
    )
    assert (
        scored.groupby(["price", "brand", "category_code"]).margin.nunique() == 1
    ).all()
    assert brute_force.roc_area(train.label, train.margin) > 0.6
    if scored.label.sum() >= 1000:
        baseline = test.category_code.map(
            train.groupby("category_code").label.mean()
        ).fillna(train.label.mean())
        assert (
            brute_force.roc_area(test.label, test.margin)
            >= brute_force.roc_area(test.label, baseline) - allowed_loss
        )


def train_purchase_classifier(result: pa.Table, data_dir: str) -> None:
    _assert_classifier(result, data_dir, allowed_loss=0.07, split_first=False)


def svm_holdout_scores(result: pa.Table, data_dir: str) -> None:
    _assert_classifier(result, data_dir, allowed_loss=0.05, split_first=True)


def svm_on_components(result: pa.Table, data_dir: str) -> None:
    _assert_classifier(result, data_dir, allowed_loss=0.07, split_first=True)


def train_then_serve(result: pa.Table, data_dir: str) -> None:
    events = brute_force.load_priced_events(data_dir)
    result_df = frame_of(result, "request_id", "item_no")
    valid_requests_sql = f"FROM ({serving_sql.PARSE_REQUESTS}) WHERE status = 'ok'"
    requests = frame_of(run_sql(data_dir, valid_requests_sql), "request_id", "item_no")
    assert result_df.iloc[:, :2].equals(requests.iloc[:, :2])
    known_levels = []
    for name, column in {"brand": "brand", "category": "category_code"}.items():
        levels = requests[name].map(
            lambda level: "desconocido" if level is None else level.lower()
        )
        assert (
            result_df[f"{name}_known"] == levels.isin(sorted(set(events[column]))[1:])
        ).all()
        known_levels.append(levels.where(result_df[f"{name}_known"]))
    if np.bincount(events.label, minlength=2).min() < 6:
        assert result_df.margin.isna().all() and result_df.prediction.isna().all()
    else:
        assert (result_df.prediction == (result_df.margin > 0)).all()
        assert (
            result_df.groupby(
                [requests.price, *known_levels], dropna=False
            ).margin.nunique()
            == 1
        ).all()


def retrain_and_compare_classifier(result: pa.Table, data_dir: str) -> None:
    sql = f"""{chains_sql.WITH_INGESTED_EVENTS}
    SELECT event_no, (event_type IS NOT DISTINCT FROM 'purchase')::INT AS label, margin, price, brand, category_code
    FROM ({FILLED_EVENTS}) JOIN ({serving_sql.STORED_SVM_SCORE_EVENTS}) USING (event_no)
    WHERE event_time IS NOT NULL AND price IS NOT NULL ORDER BY event_time, event_no"""
    events = frame_of(run_sql(data_dir, sql))
    train = events[: 7 * len(events) // 10]
    test = events[7 * len(events) // 10 :]
    assert_rows(
        result.drop_columns("new_margin"), test.iloc[:, :3].itertuples(index=False)
    )
    margins = test.event_no.map(frame_of(result).set_index("line_no").new_margin)
    if np.bincount(train.label, minlength=2).min() < 6:
        assert margins.isna().all()
        return
    assert (
        margins.groupby([test.price, test.brand, test.category_code]).nunique() == 1
    ).all()
    if train.label.sum() >= 2000:
        baseline = test.category_code.map(
            train.groupby("category_code").label.mean()
        ).fillna(train.label.mean())
        assert (
            brute_force.roc_area(test.label, margins)
            >= brute_force.roc_area(test.label, baseline) - 0.07
        )


def _split_chronologically(series: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return series[: 4 * len(series) // 5], series[4 * len(series) // 5 :]


def _assert_forecast_bounds(steps: pd.DataFrame, max_first_half_width: float) -> None:
    half_width = steps.upper_bound - steps.forecast
    assert steps.step.tolist() == list(range(1, len(steps) + 1)) and np.isfinite(
        steps[BOUNDED]
    ).all(axis=None)
    assert_allclose(steps.forecast - steps.lower_bound, half_width, atol=1e-9)
    assert (np.diff(half_width) > -1e-9).all() and 0 <= half_width.iloc[
        0
    ] <= max_first_half_width


def forecast_mean_price(result: pa.Table, data_dir: str) -> None:
    series = frame_of(run_sql(data_dir, series_sql.MEAN_PRICE_SERIES), "pos")
    result_df = frame_of(result, "step")
    if len(series) < 75:
        assert result_df.empty
        return
    train, test = _split_chronologically(series)
    assert result_df.event_time.tolist() == test.event_time.tolist()
    assert_allclose(result_df.actual, test.mean_price)
    _assert_forecast_bounds(
        result_df, 2.2 * train.mean_price.std() if len(series) >= 2000 else math.inf
    )
    assert (
        result_df.actual.between(result_df.lower_bound, result_df.upper_bound).mean()
        >= 0.85
    )


def forecast_price_with_best_order(result: pa.Table, data_dir: str) -> None:
    forecast_mean_price(result, data_dir)


def search_price_model_orders(result: pa.Table, data_dir: str) -> None:
    prices = frame_of(run_sql(data_dir, series_sql.MEAN_PRICE_SERIES), "pos").mean_price
    result_df = frame_of(result, "candidate_no")
    assert (
        (result_df.iloc[:, 1:7] @ 3 ** np.arange(5, -1, -1)).tolist()
        == result_df.candidate_no.tolist()
        == list(range(729))
    )
    assert (
        result_df.n_params
        == result_df.p + result_df.q + result_df.seasonal_p + result_df.seasonal_q + 1
    ).all()
    assert (result_df.n_used == max(len(prices) - 52, 0)).all()
    assert_allclose(result_df.aic, 2 * (result_df.n_params - result_df.log_likelihood))
    assert result_df.candidate_no[result_df.is_best].tolist() == (
        [result_df.aic.idxmin()] if result_df.aic.notna().any() else []
    )

    def mean_log_likelihood(variance: float) -> float:
        return -(math.log(2 * math.pi * variance) + 1) / 2

    for row in result_df[result_df.n_params == 1].dropna().itertuples():
        differencing, _ = brute_force.sarima_polynomials(
            d=row.d, seasonal_d=row.seasonal_d
        )
        residuals = np.convolve(prices, differencing)[52 : len(prices)]
        assert_allclose(
            row.log_likelihood, row.n_used * mean_log_likelihood(np.mean(residuals**2))
        )
    if len(prices) >= 2000:
        assert result_df.aic.notna().mean() > 0.95
        assert (result_df.log_likelihood / result_df.n_used)[
            result_df.is_best
        ].item() >= mean_log_likelihood(prices.var()) - 0.02


def sarima_fit_by_category(result: pa.Table, data_dir: str) -> None:
    def is_stationary_and_invertible(ar1, ar2, *others) -> bool:
        return abs(ar1) < 1 - ar2 and max(map(abs, (ar2, *others))) < 1

    def residual_variance(coefficients: np.ndarray, prices: pd.Series) -> float:
        residuals = brute_force.sarima_residuals(
            *brute_force.default_sarima_polynomials(*coefficients), prices, 14
        )
        return np.mean(residuals[14:] ** 2)

    result_df = frame_of(result, "category_code").set_index("category_code")
    series = brute_force.load_category_series(data_dir)
    assert list(result_df.index) == list(series)
    for category, model in result_df.iterrows():
        prices = series[category].price
        status = (
            "too_short"
            if len(prices) < 60
            else "constant" if np.ptp(prices) < 1e-6 else "fitted"
        )
        assert (model.n_points, model.status) == (len(prices), status)
        if status != "fitted":
            assert model[[*COEFFICIENTS, "sigma2"]].isna().all()
            continue
        coefficients = model[COEFFICIENTS].to_numpy(float)
        assert is_stationary_and_invertible(*coefficients)
        assert_allclose(model.sigma2, residual_variance(coefficients, prices))
        for perturbed in coefficients + 0.05 * np.vstack([np.eye(5), -np.eye(5)]):
            assert (
                not is_stationary_and_invertible(*perturbed)
                or residual_variance(perturbed, prices) >= 0.99 * model.sigma2
            )


def stored_sarima_forecast(
    result: pa.Table, data_dir: str, models: pa.Table | None = None
) -> None:
    models = frame_of(
        run_sql(data_dir, "FROM sarima_models") if models is None else models
    ).set_index("category_code")
    expected = []
    for category, series in brute_force.load_category_series(data_dir).items():
        if category in models.index:
            polynomials = brute_force.default_sarima_polynomials(
                *models.loc[category, COEFFICIENTS]
            )
            steps = brute_force.forecast_sarima(
                *polynomials, models.sigma2[category], series.price, 24
            )
            last_hour = series.hour_start.max()
            expected += [
                (category, step, last_hour + pd.Timedelta(hours=step), *row)
                for step, row in enumerate(steps, 1)
            ]
    assert_rows(result, expected)


def sarima_fit_then_forecast(result: pa.Table, data_dir: str) -> None:
    parameters = [*COEFFICIENTS, "sigma2"]
    models = result.group_by(["category_code", *parameters]).aggregate([])
    stored_sarima_forecast(result.drop_columns(parameters), data_dir, models)
    series = {
        name: df.price
        for name, df in brute_force.load_category_series(data_dir).items()
    }
    expected_categories = [
        name
        for name, prices in series.items()
        if len(prices) >= 60 and np.ptp(prices) >= 1e-6
    ]
    assert sorted(models["category_code"].to_pylist()) == expected_categories
    for category, *coefficients, sigma2 in frame_of(models).itertuples(index=False):
        residuals = brute_force.sarima_residuals(
            *brute_force.default_sarima_polynomials(*coefficients), series[category], 14
        )
        assert_allclose(sigma2, np.mean(residuals[14:] ** 2))


def stored_sarima_backtest(result: pa.Table, data_dir: str) -> None:
    models = frame_of(run_sql(data_dir, "FROM sarima_models")).set_index(
        "category_code"
    )
    expected = []
    for category, series in brute_force.load_category_series(data_dir).items():
        if category in models.index and len(series) > 1:
            history, actual = _split_chronologically(series.price)
            polynomials = brute_force.default_sarima_polynomials(
                *models.loc[category, COEFFICIENTS]
            )
            forecast, *bounds = brute_force.forecast_sarima(
                *polynomials, models.sigma2[category], history, len(actual)
            ).T
            errors = np.array(
                [
                    np.abs(actual - forecast).mean(),
                    *_rms(actual - forecast) ** np.array([2, 1]),
                ]
            )
            relative_errors = (
                100 * errors / actual.mean() ** np.array([1, 2, 1])
                if actual.mean()
                else [None] * 3
            )
            expected.append(
                (
                    category,
                    len(actual),
                    *errors,
                    *relative_errors,
                    actual.between(*bounds).mean(),
                )
            )
    assert_rows(result, expected)


def sarima_select_and_forecast(result: pa.Table, data_dir: str) -> None:
    result_df = frame_of(result, "shop_id", "step")
    for shop, series in brute_force.load_shop_series(data_dir).items():
        (train, test), steps = (
            _split_chronologically(series),
            result_df[result_df.shop_id == shop],
        )
        if len(train) < 100 or train.n_purchase.nunique() == 1:
            assert steps.empty
            continue
        assert list(zip(steps.interval_start, steps.actual)) == list(
            zip(test.interval_start, test.n_purchase)
        )
        assert (
            steps.best_order.nunique() == 1
            and steps.best_order.str.fullmatch(r"(\([01],[01],[01]\)){2}").all()
        )
        _assert_forecast_bounds(steps, 2.5 * _rms(np.diff(train.n_purchase)))


def _rms(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def forecast_purchases(result: pa.Table, data_dir: str) -> None:
    counts = frame_of(
        run_sql(data_dir, reduction_sql.EVENT_COUNTS_5MIN), "interval_start"
    )
    result_df = frame_of(result, "interval_start")
    if len(counts) < 60:
        assert result_df.empty
        return
    test_start = 12 + 4 * (len(counts) - 12) // 5
    test = result_df[result_df.segment == "test"]
    future = result_df[result_df.segment == "future"]
    assert test.interval_start.tolist() == counts.interval_start[test_start:].tolist()
    assert test.actual.tolist() == counts.n_purchase[test_start:].tolist()
    assert (
        (future.interval_start - counts.interval_start.max()) / FIVE_MINUTES
    ).tolist() == list(range(1, 289))
    assert future.actual.isna().all() and np.isfinite(result_df.predicted).all()
    if len(counts) >= 2000:
        assert _rms(test.actual - test.predicted) <= 1.1 * _rms(
            test.actual - counts.n_purchase[12:test_start].mean()
        )


def lstm_train_all_shops(result: pa.Table, data_dir: str) -> None:
    sql = f"FROM ({series_sql.SLIDING_SEQUENCES}) NATURAL JOIN ({series_sql.MINMAX_SCALE_COUNTS})"
    sequences, result_df = (
        frame_of(table, "shop_id", "interval_start")
        for table in (run_sql(data_dir, sql), result)
    )
    train, test = (
        sequences[sequences.split == split].reset_index() for split in ("train", "test")
    )
    assert_rows(
        result.drop_columns("predicted"),
        zip(test.shop_id, test.interval_start, test.n_purchase),
    )
    assert np.isfinite(result_df.predicted).all()
    if len(train) >= 5000:
        scaled_errors = (result_df.predicted - result_df.actual) / test.series_range
        assert _rms(scaled_errors) < 0.8 * _rms(test.target - train.target.mean())


def lstm_train_then_forecast(result: pa.Table, data_dir: str) -> None:
    result_df = frame_of(result, "shop_id", "step")
    shop_series = [
        series
        for series in brute_force.load_shop_series(data_dir).values()
        if len(series) >= 12
    ]
    last_rows = [series.iloc[-1] for series in shop_series]
    expected_keys = [
        (row.shop_id, step, row.interval_start + step * FIVE_MINUTES)
        for row in last_rows
        for step in range(1, 289)
    ]
    assert_rows(result.drop_columns("predicted_purchases"), expected_keys)
    assert np.isfinite(result_df.predicted_purchases).all()
    targets = frame_of(
        run_sql(
            data_dir, f"FROM ({series_sql.SLIDING_SEQUENCES}) WHERE split = 'train'"
        )
    ).target
    if len(shop_series) >= 50 and len(targets) >= 5000:
        recent_means = np.array([series.scaled[-12:].mean() for series in shop_series])
        first_forecasts = result_df.predicted_purchases[::288]
        scaled = [
            (forecast - row.series_min) / row.series_range
            for forecast, row in zip(first_forecasts, last_rows)
        ]
        assert _rms(scaled - recent_means) < 0.8 * _rms(targets.mean() - recent_means)


def stored_lstm_predict(result: pa.Table, data_dir: str) -> None:
    tensors = brute_force.load_lstm_tensors(data_dir)
    expected = []
    for series in brute_force.load_shop_series(data_dir).values():
        if len(series) > 12:
            target_rows = series[12:]
            predictions = brute_force.lstm_predictions(tensors, series)
            expected += zip(
                target_rows.shop_id,
                target_rows.interval_start,
                target_rows.n_purchase,
                predictions,
            )
    assert_rows(result, expected)


def stored_lstm_forecast(result: pa.Table, data_dir: str) -> None:
    tensors = brute_force.load_lstm_tensors(data_dir)
    expected = []
    for shop, series in brute_force.load_shop_series(data_dir).items():
        scaled = series.scaled.tolist()
        last_row = series.iloc[-1]
        for step in range(1, 289 if len(series) >= 12 else 0):
            scaled.append(
                brute_force.lstm_forward(tensors, np.array([scaled[-12:]]))[0]
            )
            purchases = scaled[-1] * last_row.series_range + last_row.series_min
            expected.append(
                (shop, step, last_row.interval_start + step * FIVE_MINUTES, purchases)
            )
    assert_rows(result, expected)


def stream_next_purchases(result: pa.Table, data_dir: str) -> None:
    tensors = brute_force.load_lstm_tensors(data_dir)
    expected = []
    for shop, series in brute_force.load_shop_series(data_dir).items():
        prediction = (
            brute_force.lstm_predictions(tensors, series)[-1]
            if len(series) >= 12
            else None
        )
        expected.append(
            (shop, len(series), series.interval_start.max() + FIVE_MINUTES, prediction)
        )
    assert_rows(result, expected)


def compare_purchase_forecasters(result: pa.Table, data_dir: str) -> None:
    result_df = frame_of(result, "shop_id").set_index("shop_id")
    tensors = brute_force.load_lstm_tensors(data_dir)
    shop_series = {
        shop: series
        for shop, series in brute_force.load_shop_series(data_dir).items()
        if len(series) >= 100
    }
    assert list(result_df.index) == list(shop_series)
    for shop, series in shop_series.items():
        row = result_df.loc[shop]
        counts = series.n_purchase.to_numpy()
        n_train = 4 * len(series) // 5
        lstm_predictions = brute_force.lstm_predictions(tensors, series)[
            n_train - 12 : -1
        ]
        expected = [
            len(counts) - n_train,
            _rms(np.diff(counts[n_train - 1 :])),
            _rms(counts[n_train:] - lstm_predictions),
        ]
        assert_allclose([row.n_test, row.rmse_last, row.rmse_lstm], expected)
        assert pd.isna(row.rmse_sarima) == (np.ptp(counts[:n_train]) == 0)
        assert (
            f"rmse_{row.winner}"
            == row[["rmse_last", "rmse_lstm", "rmse_sarima"]].astype(float).idxmin()
        )
    rmse_ratios = (result_df.rmse_sarima / result_df.rmse_last)[
        result_df.n_test >= 100
    ].dropna()
    assert rmse_ratios.empty or rmse_ratios.median() <= 1.1


def stream_closed_intervals(result: pa.Table, data_dir: str) -> None:
    closed_intervals_sql = f"""FROM ({reduction_sql.EVENT_COUNTS_5MIN}) WHERE interval_start + INTERVAL 65 MINUTE
    <= (SELECT max(event_time) FROM shop_events WHERE event_type IS NOT NULL)"""
    result_df, batch_df = (
        frame_of(table).set_index("interval_start")
        for table in (result, run_sql(data_dir, closed_intervals_sql))
    )
    assert result_df.index.is_unique and (
        result_df <= batch_df.loc[result_df.index]
    ).all(axis=None)
    assert result_df.to_numpy().sum() >= 0.9 * batch_df.to_numpy().sum()
