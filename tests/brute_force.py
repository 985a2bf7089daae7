"""Brute-force reference implementations of the models, written directly from their definitions."""

import numpy as np
import pandas as pd

from cartlens.plans.cleaning_sql import FILLED_EVENTS
from cartlens.plans.series_sql import MINMAX_SCALE_COUNTS
from tests.support import frame_of, run_sql


def load_priced_events(data_dir: str) -> pd.DataFrame:
    sql = f"""
    SELECT event_no, CAST(event_type IS NOT DISTINCT FROM 'purchase' AS INT) AS label, price, brand, category_code
    FROM ({FILLED_EVENTS}) WHERE isfinite(price)"""
    return frame_of(run_sql(data_dir, sql), "event_no").set_index("event_no")


def build_dense_features(events: pd.DataFrame) -> pd.DataFrame:
    """Build a feature matrix of standardized price and one-hot encoded brand and category."""
    features = pd.get_dummies(
        events[["price", "brand", "category_code"]], drop_first=True
    )
    price_std = events.price.std(ddof=0) if events.price.nunique() > 1 else 1
    return features.assign(price=(events.price - events.price.mean()) / price_std)


def pairwise_distances(features: pd.DataFrame) -> pd.DataFrame:
    """Return the pairwise Euclidean distance matrix with the diagonal set to infinity."""
    price = features.price.to_numpy()
    one_hot = features.drop(columns="price").to_numpy(np.float32)
    n_active = one_hot.sum(axis=1)
    distances = np.sqrt(
        (price[:, None] - price) ** 2
        + (n_active[:, None] + n_active - 2 * one_hot @ one_hot.T)
    )
    np.fill_diagonal(distances, np.inf)
    return pd.DataFrame(distances, features.index, features.index)


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def load_shop_series(data_dir: str) -> dict[int, pd.DataFrame]:
    points = frame_of(
        run_sql(data_dir, MINMAX_SCALE_COUNTS), "shop_id", "interval_start"
    )
    return {
        shop_id: series.reset_index(drop=True)
        for shop_id, series in points.groupby("shop_id")
    }


def load_category_series(data_dir: str) -> dict[str, pd.DataFrame]:
    sql = f"""
    SELECT category_code, date_trunc('hour', event_time) AS hour_start, avg(price) AS price
    FROM ({FILLED_EVENTS}) WHERE isfinite(price) AND event_time IS NOT NULL GROUP BY ALL"""
    return dict(
        list(frame_of(run_sql(data_dir, sql), "hour_start").groupby("category_code"))
    )


def load_lstm_tensors(data_dir: str) -> dict[str, np.ndarray]:
    rows = run_sql(data_dir, "FROM lstm_weights").to_pylist()
    return {
        row["tensor"]: np.reshape(row["cells"], (row["n_rows"], row["n_cols"]))
        for row in rows
    }


def lstm_forward(tensors: dict[str, np.ndarray], histories: np.ndarray) -> np.ndarray:
    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    inputs = [column[:, None] for column in histories.T]
    for layer in ("layer1", "layer2"):
        h = c = np.zeros((len(histories), len(tensors[f"{layer}_recurrent"])))
        outputs = []
        for x in inputs:
            z = (
                x @ tensors[f"{layer}_input"]
                + h @ tensors[f"{layer}_recurrent"]
                + tensors[f"{layer}_bias"]
            )
            i, f, g, o = np.split(z, 4, axis=1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        inputs = outputs
    return (h @ tensors["dense_weight"] + tensors["dense_bias"])[:, 0]


def lstm_predictions(
    tensors: dict[str, np.ndarray], series: pd.DataFrame
) -> np.ndarray:
    """Predict purchases from the 13th point of a series through one step past its end."""
    histories = np.lib.stride_tricks.sliding_window_view(series.scaled.to_numpy(), 12)
    return (
        lstm_forward(tensors, histories) * series.series_range[0] + series.series_min[0]
    )


def sarima_polynomials(ar=(), ma=(), seasonal_ar=(), seasonal_ma=(), d=0, seasonal_d=0):
    """Return the expanded AR (including differencing) and MA lag polynomials as coefficients of B^0, B^1, etc."""

    def expand_seasonal(coeffs):
        return np.concatenate([[1], *[[0] * 11 + [coeff] for coeff in coeffs]])

    ar_poly = np.convolve(
        [1, *np.negative(ar)], expand_seasonal(np.negative(seasonal_ar))
    )
    for factor in [[1, -1]] * d + [expand_seasonal([-1])] * seasonal_d:
        ar_poly = np.convolve(ar_poly, factor)
    return ar_poly, np.convolve([1, *ma], expand_seasonal(seasonal_ma))


def default_sarima_polynomials(ar1, ar2, ma1, sar1, sma1):
    return sarima_polynomials([ar1, ar2], [ma1], [sar1], [sma1])


def _lagged_sum(polynomial: np.ndarray, history: list[float]) -> float:
    return sum(coeff * value for coeff, value in zip(polynomial[1:], reversed(history)))


def sarima_residuals(
    ar_poly: np.ndarray, ma_poly: np.ndarray, values, burn_in: int = 0
) -> np.ndarray:
    history, errors = [], []
    for t, value in enumerate(values):
        errors.append(
            0.0
            if t < burn_in
            else value + _lagged_sum(ar_poly, history) - _lagged_sum(ma_poly, errors)
        )
        history.append(value)
    return np.array(errors)


def simulate_sarima(
    ar_poly: np.ndarray, ma_poly: np.ndarray, new_errors, past_values=(), past_errors=()
) -> np.ndarray:
    values = list(past_values)
    errors = list(past_errors)
    for error in new_errors:
        values.append(
            error + _lagged_sum(ma_poly, errors) - _lagged_sum(ar_poly, values)
        )
        errors.append(error)
    return np.array(values[len(past_values) :])


def forecast_sarima(
    ar_poly, ma_poly, sigma2: float, values, steps: int, burn_in: int = 0
) -> np.ndarray:
    """Return one row per step: the forecast and the lower and upper bounds of its 95% prediction interval."""
    forecast = simulate_sarima(
        ar_poly,
        ma_poly,
        np.zeros(steps),
        values,
        sarima_residuals(ar_poly, ma_poly, values, burn_in),
    )
    margin = 1.959964 * np.sqrt(
        sigma2 * np.cumsum(simulate_sarima(ar_poly, ma_poly, np.eye(1, steps)[0]) ** 2)
    )
    return np.column_stack([forecast, forecast - margin, forecast + margin])
