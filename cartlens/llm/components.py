"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.joins import null_safe_join
from cartlens.workspace import materialize, release_materialized

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1 << 19


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory edge list and their roots (the smallest id in each component)."""
    nodes, edges = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        endpoints = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        yield pa.record_batch(list(find_local_components(*endpoints)), ["node", "root"])


def relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their roots. Nodes without a root are left unchanged."""
    joined_df = null_safe_join(df, roots_df.toDF(column, "_root"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _compress_paths(df: DataFrame) -> DataFrame:
    """Resolve each node's parent pointer to its tree root. Each pointer-jumping iteration halves the depth."""
    df = materialize(df)
    while (
        not df.select("root")
        .distinct()
        .join(df.select(F.col("node").alias("root")), "root")
        .isEmpty()
    ):
        previous_df = df
        df = materialize(relabel(df, "root", df))
        release_materialized(previous_df)
    return df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Edges are partitioned round-robin, about ``LINKS_PER_TASK`` per task, to avoid skew from high-degree nodes.
    Each task computes local components, and each node is assigned the smallest root found by any task. The remaining
    edges between trees are processed recursively; their node count halves at least every two rounds.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    n_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
    stars_df = materialize(
        edges_df.repartition(n_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
    )
    release_materialized(edges_df)
    if n_partitions == 1:
        return stars_df
    trees_df = _compress_paths(
        stars_df.groupBy("node").agg(F.min("root").alias("root"))
    )
    remaining_df = relabel(relabel(stars_df, "node", trees_df), "root", trees_df).where(
        F.col("node") != F.col("root")
    )
    merged_roots_df = connected_components(remaining_df.distinct())
    roots_df = materialize(
        relabel(trees_df, "root", merged_roots_df).unionByName(merged_roots_df)
    )
    release_materialized(stars_df, trees_df, merged_roots_df)
    return roots_df
