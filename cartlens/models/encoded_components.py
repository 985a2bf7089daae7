"""PCA of the wide one-hot feature matrix, computed without materializing the matrix.

Events are aggregated by flag combination to get the non-zero entries of the second-moment matrix.
With few features, the eigendecomposition runs on the driver. With many, the entries stay in a DataFrame
and an iterative solver uses joins to multiply them by a tall-skinny basis (LOBPCG; Knyazev, 2001).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.draws import seeded_uniform
from cartlens.functions.values import ColumnLike
from cartlens.models.components import leading_eigenvectors
from cartlens.models.tasks import as_lists, as_matrix, distributed_sum
from cartlens.operators.encoding import FLAG_COLUMNS
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.workspace import materialize, release_materialized, create_small_dataframe

MAX_LOCAL_FEATURES = 2048
_PRICE, _ONE = 0, -1
_N_EXTRA_VECTORS = 10
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class EncodedComponents:
    """Fitted PCA model: component ``variances``, total variance, and a ``loading`` array per ``feature_no``."""

    variances: np.ndarray
    total_variance: float
    loadings: DataFrame

    @classmethod
    def fit(
        cls, encoded: DataFrame, n_features: int, count: int
    ) -> "EncodedComponents":
        """Fit ``count`` principal components to ``Encoder.encode`` output. Flags are centred but not rescaled."""
        moment_sums = materialize(_compute_moment_sums(encoded))
        n_rows = moment_sums.agg(
            F.sum(F.when((F.col("i") == _ONE) & (F.col("j") == _ONE), F.col("sum")))
        ).first()[0]
        moments = moment_sums.where(F.col("i") != _ONE).select(
            "i", "j", (F.col("sum") / (n_rows or 1)).alias("moment")
        )
        moment = F.col("moment")
        variance_term = F.when(F.col("j") == F.col("i"), moment).when(
            F.col("j") == _ONE, -moment * moment
        )
        total_variance = moments.agg(F.sum(variance_term)).first()[0] or 0.0
        n_features = max(n_features, 1)
        solve = (
            _solve_locally if n_features <= MAX_LOCAL_FEATURES else _solve_distributed
        )
        variances, loadings = solve(moments, n_features, min(count, n_features))
        release_materialized(moment_sums)
        return cls(variances, total_variance, loadings)

    def explained_variance(self) -> DataFrame:
        """Return each component's variance, explained variance ratio and cumulative ratio.

        The result is empty if the total variance is zero.
        """
        variances = self.variances if self.total_variance > 0 else np.empty(0)
        ratios = variances / self.total_variance
        rows = zip(
            range(1, len(ratios) + 1), variances, ratios, np.minimum(ratios.cumsum(), 1)
        )
        schema = "component_no int, eigenvalue double, variance_ratio double, cumulative_ratio double"
        return create_small_dataframe(self.loadings.sparkSession, rows, schema)

    def project(self, encoded: DataFrame) -> DataFrame:
        """Add each row's PCA projection as ``coordinates``. Centring is skipped, which does not affect distances."""
        loadings = broadcast_if_small(self.loadings)
        price_loadings = loadings.where(F.col("feature_no") == _PRICE).first().loading
        coordinates = [F.col("price_scaled") * weight for weight in price_loadings]
        joined = encoded
        for flag in FLAG_COLUMNS:
            joined = null_safe_join(
                joined, loadings.toDF(flag, f"_{flag}"), [flag], "left"
            )
            coordinates = [
                c + F.coalesce(F.get(f"_{flag}", idx), F.lit(0.0))
                for idx, c in enumerate(coordinates)
            ]
        return joined.select(
            *encoded.columns, F.array(*coordinates).alias("coordinates")
        )


def _compute_moment_sums(encoded: DataFrame) -> DataFrame:
    """Return the ``sum`` of products per feature pair (``i``, ``j``). A constant feature yields first-order sums."""
    price = F.col("price_scaled")
    power_sums = [F.count("*").cast("double"), F.sum(price), F.sum(price * price)]
    combinations = encoded.groupBy(*FLAG_COLUMNS).agg(
        F.array(*power_sums).alias("by_power")
    )
    features = [
        (F.lit(_ONE), 0),
        (F.lit(_PRICE), 1),
        *[(F.col(flag), 0) for flag in FLAG_COLUMNS],
    ]
    entries = [
        F.struct(
            i.cast("bigint").alias("i"),
            j.cast("bigint").alias("j"),
            F.get("by_power", p + q).alias("sum"),
        )
        for (i, p), (j, q) in product(features, repeat=2)
    ]
    return (
        combinations.select(F.inline(F.array(*entries)))
        .dropna()
        .groupBy("i", "j")
        .agg(F.sum("sum").alias("sum"))
    )


def _solve_locally(
    moments: DataFrame, n_features: int, count: int
) -> tuple[np.ndarray, DataFrame]:
    i, j, moment = (column.to_numpy() for column in moments.toArrow().columns)
    matrix = np.zeros((n_features, n_features + 1))
    matrix[i, j] = moment
    means = matrix[:, _ONE]
    variances, vectors = leading_eigenvectors(
        matrix[:, :_ONE] - np.outer(means, means), count
    )
    return variances, create_small_dataframe(
        moments.sparkSession,
        enumerate(vectors),
        "feature_no bigint, loading array<double>",
    )


def _solve_distributed(
    moments: DataFrame, n_features: int, count: int
) -> tuple[np.ndarray, DataFrame]:
    """Compute the leading eigenpairs of the covariance matrix with distributed LOBPCG.

    Each iteration applies Rayleigh-Ritz to the span of the current vectors, their previous search directions
    and their residuals. ``image`` stores the product of the covariance matrix and each ``basis`` vector.
    Only the residuals (``fresh``) need a new multiplication; the other products are linear combinations
    of existing ones. At most two such DataFrames are materialized at a time.
    """
    block_size = count + _N_EXTRA_VECTORS
    initial_vectors = F.array(
        *[seeded_uniform(idx, "basis", "j") - 0.5 for idx in range(block_size)]
    )
    features = moments.sparkSession.range(n_features).toDF("j")
    vectors = features.withColumns(
        {"fresh": initial_vectors, "basis": F.array(), "image": F.array()}
    )
    n_current = 0
    n_new = block_size
    variances = np.zeros(count)
    for _ in range(_MAX_ITERATIONS):
        subspace = materialize(_extend_basis(moments, vectors, n_new))
        basis_size = 2 * n_current + n_new
        release_materialized(vectors)
        ritz_values, ritz_coeffs = _solve_rayleigh_ritz(
            *_compute_inner_products(subspace, basis_size), block_size
        )
        previous_variances = variances
        variances = ritz_values[:count]
        if (
            np.abs(variances - previous_variances).max()
            <= _CONVERGENCE_TOLERANCE * variances[0]
        ):
            loadings = subspace.select(
                F.col("j").alias("feature_no"),
                _multiply_by_matrix(ritz_coeffs[:, :count], "basis").alias("loading"),
            )
            loadings = materialize(loadings)
            release_materialized(subspace)
            return variances, loadings
        update_matrix = np.hstack(
            [ritz_coeffs, ritz_coeffs * (np.arange(basis_size) >= n_current)[:, None]]
        )
        residuals = _multiply_by_matrix(
            np.vstack([-ritz_coeffs * ritz_values, ritz_coeffs]),
            F.concat("basis", "image"),
        )
        columns = {
            "fresh": residuals,
            "basis": _multiply_by_matrix(update_matrix, "basis"),
            "image": _multiply_by_matrix(update_matrix, "image"),
        }
        vectors = materialize(subspace.withColumns(columns))
        release_materialized(subspace)
        n_current = n_new = len(ritz_values)
    raise ArithmeticError(
        f"The components did not settle in {_MAX_ITERATIONS} iterations."
    )


def _solve_rayleigh_ritz(
    gram: np.ndarray, projected: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values (variances) and the basis coefficients of their Ritz vectors."""
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_independent = eigenvalues > eigenvalues[-1] * 1e-6
    orthonormal = (
        eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
        / norms[:, None]
    )
    variances, rotation = leading_eigenvectors(
        orthonormal.T @ projected @ orthonormal, count
    )
    return variances, orthonormal @ rotation


def _extend_basis(moments: DataFrame, vectors: DataFrame, n_new: int) -> DataFrame:
    """Append the ``fresh`` vectors to ``basis`` and their products with the covariance matrix to ``image``."""
    weighted_sums = F.expr(
        f"array({', '.join(f'sum(moment * fresh[{idx}])' for idx in range(n_new))})"
    )
    new_vectors = vectors.select("j", "fresh")
    means = moments.where(F.col("j") == _ONE).selectExpr("i AS j", "moment")
    mean = F.max(F.when(F.col("j") == _ONE, F.col("moment"))).alias("mean")
    uncentred = (
        null_safe_join(moments, new_vectors, ["j"], "left")
        .groupBy("i")
        .agg(weighted_sums.alias("product"), mean)
    )
    centred = F.zip_with(
        "product", "centre", lambda raw, centre: raw - F.col("mean") * centre
    )
    matrix_products = null_safe_join(
        uncentred, means.join(new_vectors, "j").agg(weighted_sums.alias("centre")), []
    )
    return vectors.join(matrix_products, F.col("i") == F.col("j")).select(
        "j",
        F.concat("basis", "fresh").alias("basis"),
        F.concat("image", centred).alias("image"),
    )


def _compute_inner_products(subspace: DataFrame, basis_size: int) -> np.ndarray:
    def compute_partial_sums(batches) -> np.ndarray:
        sums = np.zeros((2, basis_size, basis_size))
        for batch in batches:
            basis = as_matrix(batch["basis"], basis_size)
            sums += [basis.T @ basis, basis.T @ as_matrix(batch["image"], basis_size)]
        return sums.ravel()

    return distributed_sum(subspace, compute_partial_sums).reshape(
        2, basis_size, basis_size
    )


def _multiply_by_matrix(matrix: np.ndarray, column: ColumnLike) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        return as_lists(as_matrix(rows, len(matrix)) @ matrix)

    return multiply(column)
