"""Distributed training of a kernel SVM.

The model is a weighted sum of kernels centred on a fixed number of landmarks (the Nystroem approximation; Williams
and Seeger, 2001), while every row contributes to the loss. Newton's method requires a smoothed hinge loss
(Chapelle, 2007). The smoothing decays each iteration, so about eleven iterations get within a thousandth of the
unsmoothed minimum, regardless of partitioning. Kernel values are recomputed in each iteration and never cached.
Points that differ only slightly in price share kernel evaluations; see ``runs``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.functions.draws import seeded_uniform
from cartlens.models.svm.machine import (
    TILE_ROWS,
    VECTOR_COLUMNS,
    RbfKernel,
    KernelMachine,
    Points,
)
from cartlens.models.svm.runs import N_CHEBYSHEV_NODES, Runs, arrange_in_runs
from cartlens.models.tasks import distributed_sum, packed, unpack_batches
from cartlens.workspace import materialize, materialize_columns, release_materialized

LANDMARKS = 256

# The hinge max(s, 0) is approximated by (s + hypot(s, smoothing)) / 2, with smoothing decaying from 1 to this minimum.
_LEAST_ROUNDING, _ROUNDING_DECAY = 0.01, 0.6
_CAUTION_DECAY = 0.5
_MAX_PASSES = 50
_SETTLED = 1e-4

# Below this many points, arranging them in runs is not worth the shuffle.
_MIN_ARRANGED_POINTS = 100_000
# Number of points a task searches for runs at a time.
_BLOCK_ROWS = 4096


def fit_svm(
    train_df: DataFrame,
    n_features: int,
    seed: int,
    penalty: float = 1.0,
    gamma: float | None = None,
    landmarks: int = LANDMARKS,
) -> KernelMachine:
    """Fit an RBF-kernel SVM to rows with the ``VECTOR_COLUMNS``, ``label``, ``weight`` and ``example_id``.

    ``penalty`` is the SVM C parameter. ``gamma`` defaults to 1 / (``n_features`` * variance of all feature values).
    """
    label = F.col("label")
    weight = F.col("weight").cast("double")
    deduplicated_df = train_df.groupBy(*VECTOR_COLUMNS).agg(
        F.sum(weight * label).alias("positive"),
        F.sum(weight * (1 - label)).alias("negative"),
        # Weighted sampling: taking the smallest exponential draws selects points in proportion to their weight.
        F.min(-F.log1p(-seeded_uniform(seed, "landmark", "example_id")) / weight).alias(
            "wait"
        ),
    )
    points_df = materialize_columns(deduplicated_df)
    gamma = gamma or _scale_gamma(points_df, n_features)
    landmarks_df = (
        points_df.orderBy("wait")
        .limit(landmarks)
        .agg(collect_ordered(F.struct(*VECTOR_COLUMNS), "wait"))
    )
    vectors = Points.from_rows(landmarks_df.first()[0])
    if points_df.count() >= _MIN_ARRANGED_POINTS:
        unordered_df = points_df
        points_df = materialize(packed(arrange_in_runs(points_df.drop("wait"), gamma)))
        release_materialized(unordered_df)
    solution, converged = _minimise_loss(points_df, vectors, gamma, penalty)
    release_materialized(points_df)
    return KernelMachine(gamma, float(solution[-1]), solution[:-1], vectors, converged)


def _scale_gamma(points_df: DataFrame, n_features: int) -> float:
    weight = F.col("positive") + F.col("negative")

    def raw_moment(power: int) -> Column:
        power_sum = F.aggregate(
            "amounts",
            F.col("price_scaled") ** power,
            lambda acc, amount: acc + amount**power,
        )
        return F.sum(weight * power_sum) / F.sum(weight) / n_features

    variance = points_df.agg(raw_moment(2) - raw_moment(1) ** 2).first()[0]
    return 1 / (n_features * variance) if variance > 0 else 1.0


def _minimise_loss(
    points_df: DataFrame, vectors: Points, gamma: float, penalty: float
) -> tuple[np.ndarray, bool]:
    """Return the landmark coefficients followed by the intercept, and whether Newton's method converged."""
    # In this basis the landmarks' kernel matrix is the identity, so the regulariser is a plain sum of squares.
    eigenvalues, eigenvectors = np.linalg.eigh(RbfKernel(vectors, gamma)(vectors))
    is_nonzero = eigenvalues > eigenvalues[-1] * 1e-10
    basis = np.pad(
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]), (0, 1)
    )
    basis[-1, -1] = 1
    ridge = np.append(np.ones(is_nonzero.sum()), 1e-9)

    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_cost = np.inf
    damping = 1.0
    smoothing = 1.0
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        loss, loss_gradient, curvature = _evaluate_loss(
            points_df, vectors, gamma, basis @ candidate, damping, smoothing
        )
        cost = penalty * loss + ridge @ candidate**2 / 2
        if cost > best_cost:
            step = step / 4
            damping = min(damping / _CAUTION_DECAY**2, 1.0)
            continue
        gradient = penalty * basis.T @ loss_gradient + ridge * candidate
        step = -np.linalg.solve(
            penalty * basis.T @ curvature @ basis + np.diag(ridge), gradient
        )
        weights = candidate
        best_cost = cost
        damping = damping * _CAUTION_DECAY
        if smoothing == _LEAST_ROUNDING and -gradient @ step <= _SETTLED * cost:
            return basis @ weights, True
        smoothing = max(smoothing * _ROUNDING_DECAY, _LEAST_ROUNDING)
    return basis @ weights, False


def _evaluate_loss(
    points_df: DataFrame,
    vectors: Points,
    gamma: float,
    solution: np.ndarray,
    damping: float,
    smoothing: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and curvature matrix of a solution in one pass over the points.

    With ``damping`` 0 the curvature is the Hessian, which overshoots when far from the minimum. With 1 it is that
    of a quadratic upper bound on the loss, so the step cannot increase the objective.
    """
    n_params = len(solution)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = _PartialSums(RbfKernel(vectors, gamma), solution, damping, smoothing)
        for batch in unpack_batches(batches):
            class_weights = np.stack(
                [batch["positive"].to_numpy(), batch["negative"].to_numpy()]
            )
            for row_slice, block in Points.from_arrow(
                *[batch[name] for name in VECTOR_COLUMNS]
            ).tiles(_BLOCK_ROWS):
                sums.add(block, class_weights[:, row_slice])
        return np.concatenate([sums.loss, sums.slope, sums.curvature], axis=None)

    (loss,), gradient, curvature = np.split(
        distributed_sum(points_df, sum_partition), [1, 1 + n_params]
    )
    return loss, gradient, curvature.reshape(n_params, n_params)


class _PartialSums:
    """Running totals of the loss, gradient (``slope``) and damped Hessian (``curvature``) for one partition."""

    def __init__(
        self, kernel: RbfKernel, solution: np.ndarray, damping: float, smoothing: float
    ):
        self.kernel = kernel
        self.solution = solution
        self.caution = damping
        self.rounding = smoothing
        self.loss = 0.0
        self.slope = np.zeros(len(solution))
        self.curvature = np.zeros((len(solution),) * 2)

    def add(self, points: Points, class_weights: np.ndarray) -> None:
        """Accumulate points with their positive and negative weights, per run where possible, otherwise per point."""
        runs = Runs.find(points, self.kernel.gamma)
        if runs.is_member.any():
            self._add_runs(runs, class_weights[:, runs.is_member])
        self._add_singles(
            points.take(~runs.is_member),
            class_weights.compress(~runs.is_member, axis=1),
        )

    def _add_singles(self, points: Points, class_weights: np.ndarray) -> None:
        for row_slice, tile in points.tiles(TILE_ROWS):
            features = self._features(tile)
            neg_grad, hess = self._add_loss(
                features @ self.solution, class_weights[:, row_slice]
            )
            self.slope -= neg_grad @ features
            features *= np.sqrt(hess)[:, None]
            self.curvature += features.T @ features

    def _add_runs(self, runs: Runs, class_weights: np.ndarray) -> None:
        features = self._features(runs.nodes)
        offsets = np.cumsum(runs.sizes) - runs.sizes
        node_margins = np.repeat(
            (features @ self.solution).reshape(-1, N_CHEBYSHEV_NODES),
            runs.sizes,
            axis=0,
        )
        neg_grad, hess = self._add_loss(
            np.einsum("rn,rn->r", runs.shares, node_margins), class_weights
        )
        self.slope -= (
            np.add.reduceat(runs.shares * neg_grad[:, None], offsets).ravel() @ features
        )
        hessians = np.array(
            [
                run.T @ run
                for run in np.split(runs.shares * np.sqrt(hess)[:, None], offsets[1:])
            ]
        )
        self.curvature += features.T @ (
            hessians @ features.reshape(len(hessians), N_CHEBYSHEV_NODES, -1)
        ).reshape(features.shape)

    def _features(self, points: Points) -> np.ndarray:
        """Return each point's kernel values, followed by a 1 for the intercept."""
        features = np.empty((len(points.prices), len(self.solution)))
        features[:, -1] = 1
        for row_slice, tile in points.tiles(TILE_ROWS):
            features[row_slice, :-1] = self.kernel(tile)
        return features

    def _add_loss(
        self, margins: np.ndarray, class_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate the loss and return its negative gradient and damped second derivative at each margin."""
        signs = np.array([[1.0], [-1.0]])
        weights = class_weights / 2
        slack = 1 - signs * margins
        smooth_abs = np.hypot(slack, self.rounding)
        self.loss += (weights * (slack + smooth_abs)).sum()
        neg_grad = (weights * signs * (1 + slack / smooth_abs)).sum(axis=0)
        return neg_grad, (
            weights * (self.rounding**2 + self.caution * slack**2) / smooth_abs**3
        ).sum(axis=0)
