"""SARIMA orders and the lag polynomial filters that a task applies to a single segment.

A model is ``AR(B) y = MA(B) e``, where B is the backshift operator and both sides are products of low-order factors.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

SEASONAL_PERIOD = 12
_NEGLIGIBLE = 1e-17


class Order(NamedTuple):
    """Non-seasonal and seasonal AR, differencing and MA orders, plus the seasonal period."""

    p: int
    d: int
    q: int
    seasonal_p: int
    seasonal_d: int
    seasonal_q: int
    season: int = SEASONAL_PERIOD

    @property
    def lookback(self) -> int:
        """Number of lagged values needed to compute one residual."""
        return self.p + self.d + self.season * (self.seasonal_p + self.seasonal_d)

    @property
    def sizes(self) -> tuple[int, int, int, int]:
        """Coefficient counts in storage order: AR, MA, seasonal AR, seasonal MA."""
        return self.p, self.q, self.seasonal_p, self.seasonal_q


def order_grid(max_order: int, season: int = SEASONAL_PERIOD) -> list[Order]:
    """Return all orders whose six components range from 0 to ``max_order`` inclusive, sorted lexicographically."""
    return [
        Order(*components, season)
        for components in product(range(max_order + 1), repeat=6)
    ]


class Factor(NamedTuple):
    """The lag polynomial 1 + terms[0] B^stride + terms[1] B^(2 stride) + ..."""

    terms: Sequence[float]
    stride: int


def differencing_factors(d: int, seasonal_d: int, season: int) -> list[Factor]:
    """Return the factors for non-seasonal and seasonal differencing."""
    return [Factor([-1.0], 1)] * d + [Factor([-1.0], season)] * seasonal_d


def degree(factors: Sequence[Factor]) -> int:
    """Return the degree (maximum lag) of the product of the factors."""
    return sum(len(terms) * stride for terms, stride in factors)


def multiply(series: np.ndarray, factors: Sequence[Factor]) -> np.ndarray:
    """Apply the factors along the last axis, treating presample values as zero."""
    for terms, stride in factors:
        source = series
        series = series.copy() if len(terms) else series
        for power, term in enumerate(terms, 1):
            series[..., power * stride :] += term * source[..., : -power * stride]
    return series


def divide(series: np.ndarray, factors: Sequence[Factor]) -> np.ndarray:
    """Invert ``multiply`` in about log2(n) array operations, compared with n for the naive recursion.

    p(B) p(-B) has only even powers, so multiplying by p(-B) doubles the divisor's stride. For a single-term factor
    this just squares the coefficient, so the iterations can run in place.
    """
    length = series.shape[-1]
    for terms, stride in factors:
        if len(terms) == 1:
            term, series = -terms[0], series.copy()
            while stride < length and abs(term) > _NEGLIGIBLE:
                tail = series[..., stride:]
                tail += term * series[..., :-stride]
                term, stride = term * term, 2 * stride
        while len(terms) > 1 and stride < length and max(map(abs, terms)) > _NEGLIGIBLE:
            reflected_terms = [
                -term if power % 2 else term for power, term in enumerate(terms, 1)
            ]
            series = multiply(series, [(reflected_terms, stride)])
            terms, stride = (
                np.convolve([1, *terms], [1, *reflected_terms])[2::2].tolist(),
                2 * stride,
            )
    return series


def compute_lag_contribution(
    history: np.ndarray, factors: Sequence[Factor], length: int
) -> np.ndarray:
    """Return the contribution of ``history`` to the next ``length`` outputs of ``multiply``."""
    padded = np.concatenate([history, np.zeros((*history.shape[:-1], length))], axis=-1)
    return multiply(padded, factors)[..., history.shape[-1] :]


def continue_inverse_filter(
    history: np.ndarray, factors: Sequence[Factor], inputs: np.ndarray
) -> np.ndarray:
    """Apply the inverse of ``multiply`` to ``inputs``, using ``history`` as the preceding outputs."""
    return divide(
        (
            inputs - compute_lag_contribution(history, factors, inputs.shape[-1])
            if history.size
            else inputs
        ),
        factors,
    )


def latest(length: int, *arrays: np.ndarray) -> np.ndarray:
    """Return the last ``length`` values of the concatenated arrays, left-padded with zeros if needed."""
    padded = np.concatenate([np.zeros(length), *arrays])
    return padded[len(padded) - length :]


def build_ar_ma_factors(
    order: Sequence[int], coefficients: np.ndarray
) -> tuple[list[Factor], list[Factor]]:
    """Return the factors of AR(B), including differencing, and the factors of MA(B)."""
    order = Order(*map(int, order))
    ar, ma, seasonal_ar, seasonal_ma = np.split(
        coefficients, np.cumsum(order.sizes)[:-1]
    )
    ar_factors = [
        Factor(-ar, 1),
        Factor(-seasonal_ar, order.season),
        *differencing_factors(order.d, order.seasonal_d, order.season),
    ]
    return ar_factors, [Factor(ma, 1), Factor(seasonal_ma, order.season)]
