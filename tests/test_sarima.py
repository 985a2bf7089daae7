import re

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cartlens.models.sarima.fitting import select_best_fits, fit_orders, format_order
from cartlens.models.sarima.forecasting import forecast_ahead, forecast_one_step
from cartlens.models.sarima.holdout import forecast_held_out, build_training_segments
from cartlens.models.sarima.least_squares import fit_segment
from cartlens.models.sarima.process import (
    Factor,
    Order,
    divide,
    multiply,
    order_grid,
    continue_inverse_filter,
)
from cartlens.models.sarima.segments import split_into_segments
from cartlens.plans.prices import store_price_forecast
from cartlens.sources.store import Store
from cartlens.workspace import create_small_dataframe
from tests import brute_force
from tests.support import assert_rows, at, frame_of

FORECAST_COLUMNS = ["forecast", "lower_bound", "upper_bound"]
PRICES_SCHEMA = "event_time timestamp, price double"


def _points(spark, **series):
    rows = [
        (key, pos, len(values), value)
        for key, values in series.items()
        for pos, value in enumerate(values)
    ]
    return create_small_dataframe(
        spark, rows, "key string, pos bigint, n_points bigint, value double"
    )


def _simulate_series(length: int, **terms) -> np.ndarray:
    shocks = np.random.default_rng(5).normal(0, 2, length)
    return brute_force.simulate_sarima(*brute_force.sarima_polynomials(**terms), shocks)


def test_divide_is_inverse_of_multiply():
    series = np.random.default_rng(0).normal(size=(2, 500))
    factors = [Factor([-1.2, 0.5], 1), Factor([-1.0], 12)]
    assert_allclose(multiply(divide(series, factors), factors), series, atol=1e-10)


def test_inverse_filter_skips_polynomial_multiplication_for_single_term_factors(
    monkeypatch,
):
    series = np.random.default_rng(0).normal(size=5000)
    factors = [Factor([-0.99], 1), Factor([0.9], 12)]
    inputs, calls = multiply(series, factors), []
    monkeypatch.setattr(
        "cartlens.models.sarima.process.multiply",
        lambda *args: calls.append(1) or multiply(*args),
    )
    assert_allclose(
        continue_inverse_filter(np.zeros(0), factors, inputs), series, atol=1e-10
    )
    assert not calls and np.array_equal(inputs, multiply(series, factors))


@pytest.mark.parametrize(
    "spectral", [False, True], ids=["least squares", "pooled spectrum"]
)
def test_fit_recovers_true_coefficients_and_isolates_invalid_series(
    spark, monkeypatch, spectral
):
    monkeypatch.setattr("cartlens.models.sarima.segments.SEGMENT_POINTS", 600)
    simulated = _simulate_series(
        6000, ar=[1.1, -0.4], ma=[0.5], seasonal_ar=[0.7], seasonal_ma=[-0.3]
    )
    points = _points(
        spark,
        planted=simulated,
        huge=simulated * 1e200,
        short=simulated[:16],
        undefined=np.full(100, np.nan),
    )
    segments = split_into_segments(
        points, ["key"], "value", 14, prefer_whole=not spectral
    )
    fits = frame_of(
        fit_orders(segments, [Order(2, 0, 1, 1, 0, 1)], spectral)
    ).set_index("key")
    for key, scale in {"planted": 1, "huge": 1e200}.items():
        assert_allclose(fits.coefficients[key], [1.1, -0.4, 0.5, 0.7, -0.3], atol=0.07)
        assert_allclose(
            (fits.sigma[key] / scale) ** 2, 4, rtol=0.15 if spectral else 0.03
        )
    assert (
        fits.n_used["planted"] == 5986
        and fits.settled["planted"]
        and fits.aic[["short", "undefined"]].isna().all()
    )


def test_least_squares_fit_is_independent_of_segmentation(spark, monkeypatch):
    simulated = _simulate_series(
        900, ar=[1.1, -0.4], ma=[0.5], seasonal_ar=[0.7], seasonal_ma=[-0.3]
    )
    points = _points(spark, long=simulated, short=simulated[:300])
    orders = [Order(2, 0, 1, 1, 0, 1), Order(0, 1, 0, 0, 0, 0)]
    unsegmented_fits = fit_orders(
        split_into_segments(points, ["key"], "value", 14), orders
    )
    monkeypatch.setattr("cartlens.models.sarima.segments.MAX_WHOLE_POINTS", 300)
    monkeypatch.setattr("cartlens.models.sarima.segments.SEGMENT_POINTS", 40)
    assert_rows(
        fit_orders(split_into_segments(points, ["key"], "value", 14), orders),
        unsegmented_fits,
    )


def test_fit_reports_non_convergence_at_iteration_limit(monkeypatch):
    monkeypatch.setattr("cartlens.models.sarima.estimation._MAX_STEPS", 1)
    assert (
        fit_segment(
            Order(2, 0, 1, 1, 0, 1), _simulate_series(300, ar=[0.9]), 14
        ).settled
        is False
    )


def test_order_selection_recovers_true_terms_regardless_of_held_out_values(spark):
    prices = 500 + _simulate_series(2000, ma=[0.6], seasonal_ar=[-0.5], d=1)
    selected_models = []
    for series in (prices, np.append(prices[:1600], _simulate_series(400) * 1000)):
        events = create_small_dataframe(
            spark,
            [(at(seconds=i), price) for i, price in enumerate(series)],
            PRICES_SCHEMA,
        )
        store_price_forecast(events, store := Store(spark), order_grid(1))
        selected_models.append(
            store.read("model").select(format_order(), "coefficients").first()
        )
    assert selected_models[0] == selected_models[1] and re.fullmatch(
        r"\(.,1,1\)\(1,0,.\)", selected_models[0][0]
    )


def test_grid_search_recovers_true_terms(spark):
    points = _points(
        spark, planted=_simulate_series(1500, ma=[0.6], seasonal_ar=[-0.5], d=1)
    )
    best_fits = select_best_fits(
        fit_orders(split_into_segments(points, ["key"], "value", 26), order_grid(1)),
        ["key"],
    )
    assert best_fits.where(format_order().rlike(r"\(.,1,1\)\(1,0,.\)")).count() == 1


def test_select_best_fits_breaks_ties_by_candidate_order_and_excludes_failed_fits(
    spark,
):
    rows = [("a", 0, None), ("a", 2, 5.0), ("a", 1, 5.0), ("b", 0, None)]
    fits = create_small_dataframe(
        spark, rows, "key string, candidate_no int, aic double"
    )
    assert_rows(select_best_fits(fits, ["key"]), [("a", 1, 5.0)])


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("start_level", [None, 0.0])
def test_segmented_forecasts_match_sequential_recursion(
    spark, monkeypatch, start_level
):
    monkeypatch.setattr("cartlens.models.sarima.segments.SEGMENT_POINTS", 36)
    model_specs = {
        "long memory": (
            Order(2, 0, 1, 1, 0, 1),
            {
                "ar": [0.6, 0.3],
                "ma": [-0.99],
                "seasonal_ar": [0.5],
                "seasonal_ma": [-0.98],
            },
        ),
        "differenced": (Order(0, 1, 2, 0, 1, 0), {"ma": [-0.4, 0.2]}),
        "white noise": (Order(0, 0, 0, 0, 0, 0), {}),
    }
    values = 50 + _simulate_series(300, ar=[0.9])
    segments = split_into_segments(
        _points(spark, **dict.fromkeys(model_specs, values)), ["key"], "value", 14
    )
    models = create_small_dataframe(
        spark,
        [
            (key, list(order), sum(terms.values(), []), 2.0, start_level)
            for key, (order, terms) in model_specs.items()
        ],
        "key string, order array<int>, coefficients array<double>, sigma double, start_level double",
    )
    multi_step = frame_of(forecast_ahead(segments, models, F.lit(70)), "step")
    one_step = frame_of(forecast_one_step(segments, models), "pos")
    burn_in = 14 if start_level is None else 0
    for key, (order, terms) in model_specs.items():
        polynomials = brute_force.sarima_polynomials(
            **terms, d=order.d, seasonal_d=order.seasonal_d
        )
        expected = brute_force.forecast_sarima(*polynomials, 4.0, values, 70, burn_in)
        assert_allclose(
            multi_step[multi_step.key == key][FORECAST_COLUMNS], expected, atol=1e-9
        )
        residuals = brute_force.sarima_residuals(*polynomials, values, burn_in)
        assert_allclose(
            one_step[one_step.key == key].forecast, (values - residuals)[14:], atol=1e-9
        )


@pytest.mark.parametrize("spectral", [False, True])
def test_constant_series_has_constant_forecast(spark, spectral):
    points = _points(spark, zero=np.zeros(2500), level=np.full(2500, 9.99))
    orders = [Order(2, 0, 1, 1, 0, 1)]
    segments = build_training_segments(points, ["key"], "value", orders)
    forecasts = frame_of(
        forecast_held_out(points, segments, fit_orders(segments, orders, spectral))
    )
    assert_allclose(
        forecasts[FORECAST_COLUMNS].sub(forecasts.value, axis=0), 0, atol=0.1
    )


def test_forecast_is_finite_with_extreme_price_outlier(spark):
    events = spark.range(100).selectExpr(
        "timestamp_seconds(id) AS event_time", "if(id = 40, 1e200, id % 7) AS price"
    )
    forecast = frame_of(store_price_forecast(events, Store(spark)), "step")
    assert forecast.step.tolist() == list(range(1, 21)) and np.isfinite(
        forecast[FORECAST_COLUMNS]
    ).all(axis=None)


def test_held_out_values_do_not_leak_into_forecast(spark):
    values = 50 + _simulate_series(500, ar=[0.9])
    orders = [Order(2, 0, 1, 1, 0, 1)]
    points = _points(
        spark, plain=values, changed=np.append(values[:400], np.zeros(100))
    )
    segments = build_training_segments(points, ["key"], "value", orders)
    models = fit_orders(segments, orders, spectral=True)
    forecasts = frame_of(forecast_held_out(points, segments, models), "key", "step")
    assert len(forecasts) == 200
    assert_allclose(
        forecasts[FORECAST_COLUMNS][:100], forecasts[FORECAST_COLUMNS][100:]
    )
