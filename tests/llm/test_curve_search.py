import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm.curve_search import nearest_neighbours
from cartlens.llm.hilbert import hilbert_keys
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows, frame_of

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(
    neighbours, matrix: np.ndarray, query_ids, k: int
) -> float:
    """Validate ranks, ordering and scores, and return recall@k against the exact nearest neighbours."""
    result_df = frame_of(neighbours, "query_id", "rank")
    matrix = matrix.astype(np.float64)
    n_hits = 0
    assert list(zip(result_df.query_id, result_df["rank"])) == list(
        product(query_ids, range(1, k + 1))
    )
    for query_id, matches in result_df.groupby("query_id"):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert list(zip(-matches.score, matches.vec_id)) == sorted(
            set(zip(-scores[matches.vec_id], matches.vec_id))
        )
        n_hits += len(set(matches.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return n_hits / len(result_df)


@pytest.mark.parametrize(("n_axes", "n_bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, n_bits):
    cells = np.array(list(product(range(1 << n_bits), repeat=n_axes)))
    keys = hilbert_keys(cells.T.astype(np.uint8), n_bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_clustered_vectors_reach_high_recall_with_small_windows(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 32))[rng.integers(200, size=8000)] + rng.normal(
        0, 0.2, (8000, 32)
    )
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    vectors = create_small_dataframe(spark, enumerate(matrix), EMBEDDINGS_SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), k=10, n_curves=8, sample_queries=100
    )
    recall = validate_and_compute_recall(
        result.neighbours, matrix, range(0, 8000, 20), 10
    )
    assert (
        recall >= 0.9 and abs(recall - result.recall) < 0.05 and result.window_rows < 30
    )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr("cartlens.llm.curve_search.MAX_WINDOW_ROWS", 16)
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.7, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    vectors = create_small_dataframe(spark, enumerate(matrix), EMBEDDINGS_SCHEMA)
    result = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5)
    assert (
        validate_and_compute_recall(result.neighbours, matrix, range(0, 1500, 20), 5)
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [0.0, 2.0]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [9.0]),
        (1, [-1.0, 0.0]),
        (None, [5.0, 5.0]),
    ]
    vectors = create_small_dataframe(
        spark, rows + list(enumerate(invalid_vectors, 10)), EMBEDDINGS_SCHEMA
    )
    vectors = vectors.withColumns(
        dict.fromkeys(["id", "vector", "score", "rank"], F.lit("extra"))
    )
    result_df = nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id >= 10")
    ).neighbours
    assert_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "only the query"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    result_df = nearest_neighbours(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
    ).neighbours
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
