"""Conditional least squares over a series of any number of segments, as far as it runs inside tasks.

A step of the search needs the inner products of the errors and their slopes. In a segment these rows are linear in
what the segment before leaves them. So each segment summarises itself as if nothing were left, and the summaries
are chained. The sums equal those over the uncut series, and so does the fit.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from cartlens.models.sarima.estimation import FitResult, fit_least_squares
from cartlens.models.sarima.process import (
    Factor,
    Order,
    degree,
    differencing_factors,
    divide,
    multiply,
    continue_inverse_filter,
)


def _terms_to_factors(order: Order, terms: np.ndarray) -> list[Factor]:
    parts = np.split(terms, np.cumsum(order.sizes)[:-1])
    return [
        Factor(part.tolist(), stride)
        for part, stride in zip(parts, (1, 1, order.season, order.season))
    ]


def _difference_series(order: Order, values: np.ndarray) -> np.ndarray:
    return multiply(
        values, differencing_factors(order.d, order.seasonal_d, order.season)
    )


def _compute_residuals_and_jacobian(
    factors: Sequence[Factor],
    differenced: np.ndarray,
    burn_in: int,
    initial_residuals: np.ndarray,
) -> np.ndarray:
    """Return the residuals after ``burn_in`` in row 0, followed by one row of partial derivatives per term."""
    ar, ma, seasonal_ar, seasonal_ma = factors
    residuals = continue_inverse_filter(
        initial_residuals,
        [ma, seasonal_ma],
        multiply(differenced, [ar, seasonal_ar])[burn_in:],
    )
    negated_residuals = -np.concatenate([initial_residuals, residuals])
    length = len(residuals)
    n_terms = sum(len(factor.terms) for factor in factors)
    inputs = np.zeros((length, n_terms))
    rows = np.empty((1 + n_terms, length))
    columns = iter(inputs.T)
    for factor, paired_factor, series in zip(
        factors,
        (seasonal_ar, seasonal_ma, ar, ma),
        (differenced, negated_residuals) * 2,
    ):
        for power in range(1, len(factor.terms) + 1):
            lagged = multiply(series, [paired_factor])[: -power * factor.stride][
                -length:
            ]
            next(columns)[length - len(lagged) :] = lagged
    # Interleave the derivatives into one series with longer strides so a single call inverse-filters them all.
    jacobian = divide(
        inputs.ravel(),
        [(terms, stride * n_terms) for terms, stride in (ma, seasonal_ma)],
    )
    rows[0], rows[1:] = residuals, jacobian.reshape(length, n_terms).T
    return rows


def _compute_impulse_responses(
    order: Order, factors: Sequence[Factor], length: int
) -> np.ndarray:
    """Return the residual and Jacobian rows of an all-zero segment for a unit initial residual at each MA lag."""
    rows = [
        _compute_residuals_and_jacobian(factors, np.zeros(length), 0, impulse)
        for impulse in np.eye(degree(factors[1::2]))
    ]
    return np.reshape(rows, (-1, length))


def fit_segment(order: Order, values: np.ndarray, burn_in: int) -> FitResult:
    """Fit a single-segment series, treating the residuals of the first ``burn_in`` values as zero."""
    differenced = _difference_series(order, values)
    initial_residuals = np.zeros(0)

    def compute_gram_matrix(factors: Sequence[Factor]) -> np.ndarray:
        rows = _compute_residuals_and_jacobian(
            factors, differenced, burn_in, initial_residuals
        )
        return rows @ rows.T

    return fit_least_squares(order, len(values) - burn_in, compute_gram_matrix)


def summarise_segment(
    order: Order, terms: np.ndarray, values: np.ndarray, burn_in: int
) -> np.ndarray:
    """Pack a segment's length, Gram matrix, impulse response cross products and trailing values into a flat array."""
    factors = _terms_to_factors(order, terms)
    length = len(values) - burn_in
    rows = _compute_residuals_and_jacobian(
        factors, _difference_series(order, values), burn_in, np.zeros(0)
    )
    tails = rows[:, length - degree(factors[1::2]) :]
    return np.append(
        length,
        np.hstack(
            [
                rows @ rows.T,
                rows @ _compute_impulse_responses(order, factors, length).T,
                tails,
            ]
        ),
    )


def chain(order: Order, terms: np.ndarray, summaries: np.ndarray) -> np.ndarray:
    """Combine segment summaries, concatenated in segment order, into the Gram matrix of the full series."""
    factors = _terms_to_factors(order, terms)
    n_rows = len(terms) + 1
    ma_degree = degree(factors[1::2])

    @cache
    def summarise_responses(length: int) -> tuple[np.ndarray, np.ndarray]:
        responses = _compute_impulse_responses(order, factors, length)
        return responses @ responses.T, responses[:, length - ma_degree :]

    gram, state = 0, np.zeros((n_rows, ma_degree))
    for summary in summaries.reshape(
        -1, 1 + n_rows * (n_rows + ma_degree * n_rows + ma_degree)
    ):
        local_gram, cross_products, local_tails = np.split(
            summary[1:].reshape(n_rows, -1), [n_rows, n_rows * (1 + ma_degree)], axis=1
        )
        # Initial residuals affect every row. Initial derivatives affect only their own row, and decay like residuals.
        weights = np.kron(state[0], np.eye(n_rows))
        weights[1:, ::n_rows] = state[1:]
        response_gram, response_tails = summarise_responses(int(summary[0]))
        gram += (
            local_gram
            + cross_products @ weights.T
            + weights @ cross_products.T
            + weights @ response_gram @ weights.T
        )
        state = local_tails + weights @ response_tails
    return gram


class _EvaluationRequired(Exception):
    """Raised with the terms the optimiser needs evaluated in the next pass over the series."""


def replay_optimisation(
    order: Order, n_used: int, evaluations: np.ndarray
) -> tuple[list[float] | None, FitResult]:
    """Replay the optimiser using the evaluations recorded so far.

    Returns the next terms to evaluate and an empty result, or ``None`` and the final fit once finished.
    """
    n_rows = sum(order.sizes) + 1
    recorded_grams = iter(evaluations.reshape(-1, n_rows, n_rows))

    def replay_evaluation(factors: Sequence[Factor]) -> np.ndarray:
        if (gram := next(recorded_grams, None)) is None:
            raise _EvaluationRequired(
                [term for factor in factors for term in factor.terms]
            )
        return gram

    try:
        return None, fit_least_squares(order, n_used, replay_evaluation)
    except _EvaluationRequired as exc:
        return exc.args[0], FitResult()
