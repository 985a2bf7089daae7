"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Vectors and queries are range-partitioned by their key on each curve, and each ordering is split into windows with
the same number of vectors. Each query searches its own and adjacent windows; candidates from all curves are merged
and ranked by exact inner product. The window width is calibrated against brute-force results for a bounded sample
of queries: the smallest width that reaches the target recall is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.llm.hilbert import Curves
from cartlens.llm.tables import sample_rows
from cartlens.llm.text import positions_within_groups, iter_key_runs
from cartlens.models.tasks import as_lists
from cartlens.operators.joins import null_safe_join
from cartlens.workspace import (
    materialize,
    materialize_columns,
    release_materialized,
    create_small_dataframe,
)

# Wider windows are split into several of at most this size, which bounds the vectors a task keeps in memory.
MAX_WINDOW_ROWS = 8192
_MAX_MATRIX_CELLS = 1 << 21
_MATCH_SCHEMA = "probe bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """The nearest neighbours, the number of vectors per window, and the recall measured on the query sample."""

    neighbours: DataFrame
    window_rows: int
    recall: float


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate to one ``vector`` per non-null ``id``."""
    vector = F.col("embedding")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        F.col("vec_id").isNotNull()
        & ~F.exists(vector, F.isnull)
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return (
        df.where(is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _points(rows: pa.RecordBatch, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), _to_matrix(rows["vector"], n_dims)


def _find_top_k_matches(
    queries: tuple, vectors: tuple, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches per query. Both ``queries`` and ``vectors`` are (ids, matrix) tuples."""
    ids, matrix = vectors
    tolerance = 1e-11 * np.linalg.norm(matrix, axis=1).max()
    batch_size = max(1, _MAX_MATRIX_CELLS // len(ids))
    for start in range(0, len(queries[0]), batch_size):
        query_ids, query_matrix = (
            array[start : start + batch_size] for array in queries
        )
        approx_scores = query_matrix @ matrix.T
        kth = max(0, len(ids) - k)
        thresholds = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.linalg.norm(query_matrix, axis=1)
        rows, columns = np.nonzero(approx_scores >= thresholds[:, None])
        # Rounding in a matrix product varies by position. Sum in a fixed order so each pair's score is deterministic.
        scores = sum(
            query_dim[rows] * vector_dim[columns]
            for query_dim, vector_dim in zip(query_matrix.T, matrix.T)
        )
        top_k = np.lexsort((ids[columns], -scores, rows))[
            positions_within_groups(np.bincount(rows)) < k
        ]
        yield pa.record_batch(
            {
                "probe": query_ids[rows[top_k]],
                "vec_id": ids[columns[top_k]],
                "score": scores[top_k],
            }
        )


def _merge_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches_df.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .drop("rank")
        .distinct()
    )


def _with_curve_positions(
    df: DataFrame, curves: Curves, n_dims: int, n_vectors: int
) -> DataFrame:
    """Add ``positions``: the number of vectors preceding each point on each curve. Queries are not counted."""

    @F.arrow_udf("array<bigint>")
    def get_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        return as_lists(curves.keys(_to_matrix(vectors, n_dims), np.asarray(is_query)))

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            is_vector = ~np.asarray(batch["is_query"])
            numbered_batch = batch.append_column(
                "position", pa.array(offset + np.cumsum(is_vector) - is_vector)
            )
            yield numbered_batch.append_column(
                "part", pa.array(np.full(len(batch), partition_id, np.int32))
            )
            offset += is_vector.sum()

    sort_keys = ["curve", "key", "id", "is_query"]
    keyed_df = df.select(
        "id",
        "is_query",
        F.posexplode_outer(get_keys("vector", "is_query")).alias("curve", "key"),
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("key")
    )
    numbered_df = materialize_columns(
        sorted_df.mapInArrow(
            add_positions, f"{sorted_df.schema.toDDL()}, position long, part int"
        )
    )
    partition_sizes = dict(
        numbered_df.groupBy("part").agg(F.count_if(~F.col("is_query"))).collect()
    )
    offsets = F.lit(
        np.cumsum(
            [0, *(partition_sizes.get(i, 0) for i in range(max(partition_sizes)))]
        )
    )
    position = (
        offsets[F.col("part")]
        + F.col("position")
        - F.col("curve").cast("bigint") * n_vectors
    )
    positions_df = numbered_df.groupBy("id", "is_query").agg(
        collect_ordered(position, "curve").alias("positions")
    )
    indexed_df = materialize_columns(df.join(positions_df, ["id", "is_query"]))
    release_materialized(numbered_df)
    return indexed_df


def _get_window_layout(width: int) -> tuple[int, int]:
    """Return the number of vectors per window and the number of windows to search on each side of a query."""
    radius = math.ceil(width / MAX_WINDOW_ROWS)
    return math.ceil(width / radius), radius


def _calibrate_search_width(
    indexed_df: DataFrame,
    probes: pa.RecordBatch,
    n_dims: int,
    k: int,
    min_recall: float,
) -> tuple[int, float]:
    """Increase the width until the sampled queries reach ``min_recall``, and return that width and its recall."""
    vectors_df = indexed_df.where(~F.col("is_query"))
    queries = _points(probes, n_dims)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(queries, _points(batch, n_dims), k)

    exact_df = _merge_top_k(
        vectors_df.select("id", "vector").mapInArrow(search_exact, _MATCH_SCHEMA), k
    )
    neighbours_df = vectors_df.join(
        F.broadcast(exact_df), F.col("id") == F.col("vec_id")
    ).where(F.col("id") != F.col("probe"))
    pairs = neighbours_df.select("probe", "positions").collect()
    positions_by_probe = dict(
        zip(probes["id"].to_pylist(), probes["positions"].to_pylist())
    )
    query_pos = np.array([positions_by_probe[pair.probe] for pair in pairs])
    match_pos = np.array([pair.positions for pair in pairs])
    width = k
    while pairs:
        n_rows, radius = _get_window_layout(width)
        if (
            recall := (np.abs(query_pos // n_rows - match_pos // n_rows) <= radius)
            .any(1)
            .mean()
        ) >= min_recall:
            return width, float(recall)
        width = math.ceil(1.1 * width)
    return width, 1.0


def _find_window_matches(
    indexed_df: DataFrame, width: int, n_dims: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches in every window it searches."""

    def search_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Vectors sort before queries within a window, so buffer the vectors and stream the queries.
        current_window, buffer = None, []
        for batch in batches:
            windows = batch["window"].to_numpy()
            is_query = np.asarray(batch["is_query"])
            matches = []
            ids, matrix = _points(batch, n_dims)
            for start, end in iter_key_runs(2 * windows + is_query):
                if windows[start] != current_window:
                    current_window, buffer = windows[start], []
                if not is_query[start]:
                    buffer.append((ids[start:end], matrix[start:end]))
                elif buffer:
                    vectors = tuple(map(np.concatenate, zip(*buffer)))
                    matches += _find_top_k_matches(
                        (ids[start:end], matrix[start:end]), vectors, k
                    )
            yield from (
                pa.Table.from_batches(matches).combine_chunks().to_batches()
                if matches
                else []
            )

    n_rows, radius = _get_window_layout(width)
    exploded_df = indexed_df.select(
        "id", "is_query", "vector", F.posexplode("positions").alias("curve", "position")
    )
    window_id = F.shiftleft(F.col("curve").cast("bigint"), 44) + F.floor(
        F.col("position") / n_rows
    )
    span = F.col("is_query").cast("int") * radius
    windowed_df = exploded_df.select(
        "id",
        "is_query",
        "vector",
        F.explode(F.sequence(window_id - span, window_id + span)).alias("window"),
    )
    return (
        windowed_df.repartition("window")
        .sortWithinPartitions("window", "is_query")
        .mapInArrow(search_windows, _MATCH_SCHEMA)
    )


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    n_curves: int = 16,
    min_recall: float = 0.95,
    sample_vectors: int = 4096,
    sample_queries: int = 256,
    seed: int = 42,
) -> SearchResult:
    """Find the ``k`` nearest neighbours of each query, excluding the query's own id.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Both inputs need ``vec_id``
    and ``embedding``; other columns are ignored. The curves are fitted on ``sample_vectors`` rows and the window
    width is calibrated on ``sample_queries`` rows, but the search runs on the full inputs. Ties are broken by the
    smaller id, and all candidates are returned if there are fewer than ``k``. Rows are dropped if the id is null or
    the vector is null, all zeros or contains a null or non-finite value. Duplicate ids keep their first vector in
    sort order. Shorter vectors are zero-padded. Empty input produces an empty result.
    """
    if not (k > 0 and n_curves > 0 and 0 <= min_recall <= 1):
        raise ValueError(
            "The numbers of neighbours and curves must be positive, and the recall from 0 to 1."
        )
    # Search for k + 1 matches, since one may be the query itself. No more copies of a vector can ever be returned,
    # so cap them at that count and deduplicate the queries to keep very frequent vectors from skewing a window.
    n_candidates = k + 1
    valid_queries_df = _select_valid_vectors(queries_df)
    numbered_df = _select_valid_vectors(vectors_df).withColumn(
        "copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    unique_queries_df = (
        valid_queries_df.groupBy("vector")
        .agg(F.min("id").alias("id"))
        .withColumn("is_query", F.lit(True))
    )
    capped_df = numbered_df.where(F.col("copy") <= n_candidates).select(
        "vector", "id", F.lit(False).alias("is_query")
    )
    points_df = materialize_columns(capped_df.union(unique_queries_df))
    is_query = F.col("is_query")

    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = (
        F.count_if(~is_query),
        F.count_if(is_query),
        F.max(F.size("vector")),
        F.max(F.when(~is_query, sq_norm)),
    )
    n_vectors, n_queries, n_dims, max_sq_norm = points_df.agg(*stats).first()
    if not (n_vectors and n_queries):
        return SearchResult(
            create_small_dataframe(vectors_df.sparkSession, [], _RESULT_SCHEMA), 0, 1.0
        )
    sample = (
        sample_rows(points_df.where(~is_query), "id", sample_vectors, seed)
        .toArrow()["vector"]
        .combine_chunks()
    )
    curves = Curves.fit(
        _to_matrix(sample, n_dims), math.sqrt(max_sq_norm), n_curves, seed
    )
    indexed_df = _with_curve_positions(points_df, curves, n_dims, n_vectors)
    probes = (
        sample_rows(indexed_df.where(is_query), "id", sample_queries, seed)
        .toArrow()
        .combine_chunks()
    )
    width, recall = _calibrate_search_width(
        indexed_df, probes.to_batches()[0], n_dims, n_candidates, min_recall
    )

    top_k_df = _merge_top_k(
        _find_window_matches(indexed_df, width, n_dims, n_candidates), n_candidates
    )
    query_to_probe_df = null_safe_join(
        valid_queries_df,
        indexed_df.where(is_query).select("vector", F.col("id").alias("probe")),
        ["vector"],
    )
    matches_df = null_safe_join(query_to_probe_df, top_k_df, ["probe"]).where(
        F.col("id") != F.col("vec_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches_df.select(
        F.col("id").alias("query_id"), rank.alias("rank"), "vec_id", "score"
    )
    neighbours_df = materialize(ranked_df.where(F.col("rank") <= k))
    release_materialized(points_df, indexed_df)
    return SearchResult(neighbours_df, width, recall)
