"""Kernel SVM scoring. Input rows must contain ``VECTOR_COLUMNS``; their sparse features are never densified."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_COLUMNS = ("price_scaled", "feature_nos", "amounts")

# The kernel between rows and support vectors is computed in tiles that fit in the CPU cache.
TILE_ROWS = 128
_TILE_VECTORS = 1024


class Points(NamedTuple):
    """Feature vectors, one per row, with sparse feature lists zero-padded to a common length."""

    prices: np.ndarray
    feature_nos: np.ndarray
    amounts: np.ndarray

    @classmethod
    def from_arrow(
        cls, prices: pa.Array, feature_nos: pa.Array, amounts: pa.Array
    ) -> "Points":
        """Build from an Arrow batch of ``VECTOR_COLUMNS``. Null prices become NaN."""
        lengths = feature_nos.value_lengths().to_numpy()
        mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        points = cls(
            prices.to_numpy(zero_copy_only=False),
            np.zeros(mask.shape, np.int64),
            np.zeros(mask.shape),
        )
        points.feature_nos[mask] = feature_nos.flatten().to_numpy()
        points.amounts[mask] = amounts.flatten().to_numpy()
        return points

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence]) -> "Points":
        """Build from local rows of ``VECTOR_COLUMNS``."""
        types = (pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
        return cls.from_arrow(
            *[
                pa.array([row[index] for row in rows], dtype)
                for index, dtype in enumerate(types)
            ]
        )

    def tiles(self, size: int) -> Iterator[tuple[slice, "Points"]]:
        """Yield ``(row_slice, tile)`` pairs for consecutive tiles of at most ``size`` points."""
        for start in range(0, len(self.prices), size):
            row_slice = slice(start, start + size)
            yield row_slice, self.take(row_slice)

    def take(self, indices: slice | np.ndarray) -> "Points":
        """Return the points selected by ``indices``."""
        return Points(*[array[indices] for array in self])

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of consecutive identical points."""
        is_run_start = np.arange(len(self.prices)) == 0
        for array in self.prices[:, None], self.feature_nos, self.amounts:
            is_run_start[1:] |= (array[1:] != array[:-1]).any(axis=1)
        starts = np.flatnonzero(is_run_start)
        return starts, np.diff(starts, append=len(is_run_start))


class RbfKernel:
    """RBF kernel, ``exp(-gamma * squared distance)``, between input points and a fixed set of vectors."""

    def __init__(self, vectors: Points, gamma: float):
        self.gamma, self.prices = gamma, vectors.prices
        self.norms = (vectors.amounts**2).sum(axis=1)
        self.features = np.append(
            np.unique(vectors.feature_nos), np.iinfo(np.int64).max
        )
        self.amounts = np.zeros((len(self.features), len(self.prices)))
        indices = (
            np.searchsorted(self.features, vectors.feature_nos),
            np.arange(len(self.prices))[:, None],
        )
        np.add.at(self.amounts, indices, vectors.amounts)

    def __call__(self, points: Points) -> np.ndarray:
        indices = np.searchsorted(self.features, points.feature_nos)
        matched_amounts = points.amounts * (
            self.features[indices] == points.feature_nos
        )
        sq_distances = (points.prices[:, None] - self.prices) ** 2
        sq_distances += self.norms
        sq_distances += (points.amounts**2).sum(axis=1, keepdims=True)
        sq_distances -= np.einsum(
            "rf,rfv->rv", 2 * matched_amounts, self.amounts[indices]
        )
        sq_distances *= -self.gamma
        return np.exp(sq_distances, out=sq_distances)


@dataclass(frozen=True)
class KernelMachine:
    """Fitted kernel SVM. The margin is the intercept plus a weighted sum of kernel values over the support vectors.

    ``settled`` indicates whether the fit converged; it is ``None`` for a model loaded from storage.
    """

    gamma: float
    intercept: float
    coefficients: np.ndarray
    vectors: Points
    settled: bool | None = None

    @classmethod
    def from_records(
        cls, gamma: float, intercept: float, vectors: Sequence[Sequence]
    ) -> "KernelMachine":
        """Build from stored records, where each vector is (coefficient, price, feature indices, amounts)."""
        coefficients = np.array([vector[0] for vector in vectors])
        return cls(
            gamma,
            intercept,
            coefficients,
            Points.from_rows([vector[1:] for vector in vectors]),
        )

    def to_records(self) -> tuple[float, float, list[tuple]]:
        """Serialise the model to the arguments accepted by ``from_records``."""
        vectors = [
            (coefficient, price, feature_nos[amounts != 0], amounts[amounts != 0])
            for coefficient, price, feature_nos, amounts in zip(
                self.coefficients, *self.vectors
            )
        ]
        return self.gamma, self.intercept, vectors

    def margins(self, points: Points) -> np.ndarray:
        """Compute the margins for one batch within a task. Consecutive duplicate points are scored once."""
        starts, run_lengths = points.repeats()
        deduplicated = points.take(starts)
        margins = np.full(len(starts), self.intercept)
        for vector_slice, vectors in self.vectors.tiles(_TILE_VECTORS):
            kernel = RbfKernel(vectors, self.gamma)
            for row_slice, tile in deduplicated.tiles(TILE_ROWS):
                # Unlike a matrix product, this sum is bitwise identical for equal rows regardless of their position.
                margins[row_slice] += (
                    kernel(tile) * self.coefficients[vector_slice]
                ).sum(axis=1)
        return np.repeat(margins, run_lengths)

    def margin(self) -> Column:
        """Return a column with each row's margin, or null where the price is missing."""

        @F.arrow_udf("double")
        def kernel_margin(
            prices: pa.Array, feature_nos: pa.Array, amounts: pa.Array
        ) -> pa.Array:
            points = Points.from_arrow(prices, feature_nos, amounts)
            with np.errstate(over="ignore"):
                return pa.array(self.margins(points), mask=np.isnan(points.prices))

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF when filtering on the margin.
        return kernel_margin.asNondeterministic()(*VECTOR_COLUMNS)
