"""Principal component analysis (PCA) and sampling adequacy for a small set of numeric columns.

One aggregation computes the correlation matrix. Its size depends only on the column count, so it is solved locally.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import is_finite
from cartlens.operators.scaling import Scaler, scaler_of

# An eigenvalue below this is rounding noise, so the matrix is treated as singular.
_SINGULARITY_TOLERANCE = 1e-12


def leading_eigenvectors(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a covariance matrix and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
    ]
    return np.maximum(eigenvalues, 0), eigenvectors * np.sign(largest_entries)


def _filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(reduce(and_, map(is_finite, columns)))


@dataclass(frozen=True)
class CorrelationStudy:
    """Pearson correlations over rows that are finite in all columns. The matrix is None if any column is constant."""

    n_rows: int
    scalers: dict[str, Scaler]
    correlations: np.ndarray | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CorrelationStudy":
        """Compute the row count, scalers and correlation matrix in a single pass."""
        numeric_cols = [F.col(name).cast("double") for name in columns]
        pairs = list(combinations(range(len(columns)), 2))
        n_rows, all_vary, scalers, covariances = (
            _filter_finite_rows(df, columns)
            .agg(
                F.count("*"),
                reduce(and_, [F.min(col) < F.max(col) for col in numeric_cols]),
                F.array(*map(scaler_of, columns)),
                F.array(
                    *[F.covar_pop(numeric_cols[i], numeric_cols[j]) for i, j in pairs]
                ),
            )
            .first()
        )
        scalers = [Scaler(*stats) for stats in scalers]
        matrix = np.eye(len(columns)) if all_vary else None
        for (i, j), covariance in zip(pairs, covariances if all_vary else []):
            matrix[i, j] = matrix[j, i] = (
                covariance / scalers[i].deviation / scalers[j].deviation
            )
        return cls(n_rows, dict(zip(columns, scalers)), matrix)

    def components(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all component variances in descending order, and their loadings as rows."""
        if self.correlations is None:
            return np.empty(0), np.empty((0, len(self.scalers)))
        variances, eigenvectors = leading_eigenvectors(
            self.correlations, len(self.scalers)
        )
        return variances, eigenvectors.T

    def adequacy(self) -> dict[str, float | None]:
        """Return the Kaiser-Meyer-Olkin (KMO) measure per column and ``overall``, with None where it is undefined."""
        names = [*self.scalers, "overall"]
        if (
            self.correlations is None
            or self.components()[0].min() < _SINGULARITY_TOLERANCE
        ):
            return dict.fromkeys(names)
        inverse = np.linalg.inv(self.correlations)
        off_diagonal = 1 - np.eye(len(inverse))
        corr_sq = (self.correlations**2 * off_diagonal).sum(axis=0)
        partial_corr_sq = (
            inverse**2 / np.outer(inverse.diagonal(), inverse.diagonal()) * off_diagonal
        ).sum(axis=0)
        sums = zip(
            names, [*corr_sq, corr_sq.sum()], [*partial_corr_sq, partial_corr_sq.sum()]
        )
        return {name: float(r / (r + p)) if r + p else None for name, r, p in sums}

    def project(self, df: DataFrame) -> DataFrame:
        """Return the finite rows with component scores ``pc1``, ``pc2``, etc. Empty if there are no components."""
        names = [f"pc{i + 1}" for i in range(len(self.scalers))]
        if self.correlations is None:
            return df.where(F.lit(False)).withColumns(dict.fromkeys(names, F.lit(0.0)))
        standardised = [scaler.apply(name) for name, scaler in self.scalers.items()]
        coordinates = [
            sum(z * weight for z, weight in zip(standardised, row))
            for row in self.components()[1].tolist()
        ]
        return _filter_finite_rows(df, list(self.scalers)).withColumns(
            dict(zip(names, coordinates))
        )
