"""The search for one order's coefficients: by conditional least squares, or on a pooled spectrum.

Each factor is steered by its partial autocorrelations, kept between -1 and 1 by a tanh, so every model
tried is stationary and invertible (Jones, 1980).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from cartlens.models.sarima.process import Factor, Order

_PARAMETER_BOUND = 9.0
_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-6
# Variance floor that keeps the likelihood of a perfect fit finite.
_MIN_VARIANCE = 1e-30

# Initial values for the first unconstrained parameter of each factor: white noise, then a slowly drifting
# level modelled by either the non-seasonal or the seasonal factors.
_INITIAL_GUESSES = ((0, 0, 0, 0), (-6, -2, 0, -1), (-2, -1.5, -6, -3))


class FitResult(NamedTuple):
    """Result of a fit. All fields are None on failure. ``settled`` is False if it hit the iteration limit."""

    coefficients: np.ndarray | None = None
    sigma2: float | None = None
    log_likelihood: float | None = None
    settled: bool | None = None


class _ObjectiveEvaluation(NamedTuple):
    """A model's loss (half the log generalised variance) and a callable for its gradient and approximate Hessian."""

    loss: float
    sigma2: float
    slopes: Callable[[], tuple[np.ndarray, np.ndarray]]


def fit_least_squares(
    order: Order, n_obs: int, compute_gram: Callable[[Sequence[Factor]], np.ndarray]
) -> FitResult:
    """Minimise the sum of squares of ``n_obs`` residuals.

    ``compute_gram`` maps a model's factors to the Gram matrix of its residuals and their per-term derivatives.
    """

    def objective(*factors: Factor) -> _ObjectiveEvaluation:
        gram = compute_gram(factors)
        sigma2 = max(gram[0, 0] / n_obs, _MIN_VARIANCE)
        scaled_gram = gram / (sigma2 * n_obs)
        return _ObjectiveEvaluation(
            np.log(sigma2) / 2,
            sigma2,
            lambda: (scaled_gram[0, 1:], scaled_gram[1:, 1:]),
        )

    return _fit_multistart(order, objective, n_obs, _INITIAL_GUESSES[:1])


def fit_spectrum(
    order: Order, frequencies: np.ndarray, counts: np.ndarray, periodogram: np.ndarray
) -> FitResult:
    """Maximise the Whittle likelihood, given the mean periodogram in bands of ``counts`` frequencies each.

    The first band (frequency 0) captures the level of the segments. A model without a constant fits it with
    a very narrow peak, so the model spectrum is averaged over that band instead of evaluated at a single point.
    """
    weights = counts / counts.sum()
    edges = np.append(0, np.geomspace(1e-7, 1, 50))
    nodes = (edges[1:] + edges[:-1]) / 2 * np.pi * weights[0]
    widths = np.diff(edges)
    angles = np.append(nodes, frequencies[1:])
    strides = (1, 1, order.season, order.season)
    lags = [
        stride * np.arange(1, size + 1) for size, stride in zip(order.sizes, strides)
    ]
    phasors = [np.exp(-1j * np.outer(factor_lags, angles)) for factor_lags in lags]

    def reduce_to_bands(values: np.ndarray) -> np.ndarray:
        zero_band_mean = values[..., : len(nodes)] @ widths
        return np.concatenate(
            [zero_band_mean[..., None], values[..., len(nodes) :]], axis=-1
        )

    def objective(*factors: Factor) -> _ObjectiveEvaluation:
        ar, ma, seasonal_ar, seasonal_ma = responses = [
            1 + np.dot(f.terms, z) for f, z in zip(factors, phasors)
        ]
        gains = np.abs(ma * seasonal_ma / (ar * seasonal_ar)) ** 2
        spectrum = reduce_to_bands(gains)
        sigma2 = max(weights @ (periodogram / spectrum), _MIN_VARIANCE)

        def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
            log_gain_grads = [
                2 * sign * (z / r).real
                for sign, z, r in zip((-1, 1, -1, 1), phasors, responses)
            ]
            scores = reduce_to_bands(np.concatenate(log_gain_grads) * gains) / spectrum
            scores -= (scores @ weights)[:, None]
            ratios = periodogram / spectrum / sigma2
            return (
                scores @ (weights * (1 - ratios)) / 2,
                (scores * weights * (1 + ratios) / 4) @ scores.T,
            )

        return _ObjectiveEvaluation(
            (np.log(sigma2) + weights @ np.log(spectrum)) / 2,
            sigma2,
            compute_derivatives,
        )

    return _fit_multistart(order, objective, counts.sum(), _INITIAL_GUESSES)


def _fit_multistart(
    order: Order,
    objective: Callable[..., _ObjectiveEvaluation],
    n_obs: int,
    starts: Sequence[Sequence[float]],
) -> FitResult:
    if n_obs <= sum(order.sizes) + 1:
        return FitResult()
    is_first = np.concatenate([np.arange(size) == 0 for size in order.sizes])
    distinct_starts = dict.fromkeys(
        tuple(np.repeat(start, order.sizes) * is_first) for start in starts
    )
    try:
        minima = [
            _run_levenberg_marquardt(order, objective, np.array(params, float))
            for params in distinct_starts
        ]
    except np.linalg.LinAlgError:
        return FitResult()
    best, factors, converged = min(minima, key=lambda minimum: minimum[0].loss)
    if not np.isfinite(best.loss):
        return FitResult()
    coefficients = [
        sign * term
        for sign, factor in zip((-1, 1, -1, 1), factors)
        for term in factor.terms
    ]
    log_likelihood = -n_obs * (best.loss + (np.log(2 * np.pi) + 1) / 2)
    return FitResult(
        np.array(coefficients, float), best.sigma2, log_likelihood, converged
    )


def _parameters_to_factors(
    order: Order, params: np.ndarray
) -> tuple[list[Factor], np.ndarray]:
    """Convert unconstrained parameters to the four factors, and return those with the Jacobian of their terms."""
    terms = np.tanh(params)
    jacobian = np.diag(1 / np.cosh(params) ** 2)
    factors, offset = [], 0
    for size, stride in zip(order.sizes, (1, 1, order.season, order.season)):
        for k in range(offset + 1, offset + size):
            previous = slice(offset, k)
            jacobian[previous] += (
                terms[k] * jacobian[previous][::-1]
                + terms[previous][::-1, None] * jacobian[k]
            )
            terms[previous] += terms[k] * terms[previous][::-1]
        factors.append(Factor(terms[offset : offset + size].tolist(), stride))
        offset += size
    return factors, jacobian


def _run_levenberg_marquardt(
    order: Order, objective: Callable[..., _ObjectiveEvaluation], params: np.ndarray
) -> tuple[_ObjectiveEvaluation, list[Factor], bool]:
    """Find a local minimum with Levenberg-Marquardt. Return the best evaluation, its factors and a convergence flag."""
    factors, jacobian = _parameters_to_factors(order, params)
    best = objective(*factors)
    damping = 1e-2
    identity = np.eye(len(params))
    for _ in range(_MAX_STEPS if len(params) and np.isfinite(best.loss) else 0):
        gradient, hessian = best.slopes()
        gradient = gradient @ jacobian
        # The second term accounts for the curvature of tanh, which keeps steps small near the boundary.
        hessian = jacobian.T @ hessian @ jacobian + np.diag(
            np.abs(gradient * np.tanh(params))
        )
        while damping < 1e6:
            step = np.linalg.solve(hessian + damping * identity, gradient)
            trial_params = (params - step).clip(-_PARAMETER_BOUND, _PARAMETER_BOUND)
            trial_factors, trial_jacobian = _parameters_to_factors(order, trial_params)
            trial = objective(*trial_factors)
            if trial.loss <= best.loss:
                break
            damping = max(damping * 8, 1e-6)
        else:
            break
        improvement = best.loss - trial.loss
        params = trial_params
        factors = trial_factors
        jacobian = trial_jacobian
        best = trial
        damping = damping / 8
        if improvement < _CONVERGENCE_TOLERANCE:
            break
    else:
        return best, factors, not len(params)
    return best, factors, True
