"""Share kernel evaluations across runs of points with identical sparse features and similar prices.

Within a run, the kernel is a Gaussian function of price alone. Interpolating from 12 Chebyshev nodes gives its value
at any price in the same price cell to about 1e-14. Every point therefore still contributes individually, but only the
nodes are evaluated against the landmarks.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.models.svm.machine import VECTOR_COLUMNS, Points
from cartlens.models.tasks import estimate_task_count
from cartlens.operators.joins import join_lookup

N_CHEBYSHEV_NODES = 12
_CHEBYSHEV_NODES = chebpts1(N_CHEBYSHEV_NODES)
_INVERSE_VANDERMONDE = np.linalg.inv(
    chebvander(_CHEBYSHEV_NODES, N_CHEBYSHEV_NODES - 1)
)

# Cell width in units of 1 / sqrt(gamma). Together with the node count, this determines interpolation accuracy.
_CELL_WIDTH = 0.4
# Shorter runs are cheaper to evaluate point by point.
_MIN_RUN_LENGTH = 16
# Larger cells are salted across multiple partitions to limit skew.
_MAX_CELL_POINTS = 4096
_POINTS_PER_TASK = 1_000_000


def _cell_width(gamma: float) -> float:
    return _CELL_WIDTH / math.sqrt(gamma)


def arrange_in_runs(points_df: DataFrame, gamma: float) -> DataFrame:
    """Repartition evenly and sort so that rows with the same sparse features and price cell are adjacent."""
    n_partitions = estimate_task_count(points_df, _POINTS_PER_TASK)
    cell_key = F.xxhash64(
        "feature_nos", "amounts", F.rint(F.col("price_scaled") / _cell_width(gamma))
    )
    keyed_df = points_df.withColumn("_cell", cell_key)
    salt_counts_df = keyed_df.groupBy("_cell").agg(
        F.ceil(F.count("*") / _MAX_CELL_POINTS).alias("_parts")
    )
    salt = F.pmod(F.xxhash64("price_scaled"), "_parts")
    partitioned_df = join_lookup(
        keyed_df, salt_counts_df.where(F.col("_parts") > 1), ["_cell"], "left"
    ).repartition(n_partitions, "_cell", salt)
    return partitioned_df.sortWithinPartitions("_cell", *VECTOR_COLUMNS).select(
        points_df.columns
    )


class Runs(NamedTuple):
    """Runs in a batch that are long enough to interpolate.

    Holds a membership mask, the run ``sizes`` and ``N_CHEBYSHEV_NODES`` nodes per run. A member's kernel values are
    interpolated from those at its run's nodes, using the weights in its row of ``shares``.
    """

    is_member: np.ndarray
    sizes: np.ndarray
    nodes: Points
    shares: np.ndarray

    @classmethod
    def find(cls, points: Points, gamma: float) -> "Runs":
        """Find runs of consecutive points. Any row order is valid, but ``arrange_in_runs`` gives the longest runs."""
        width = _cell_width(gamma)
        cells = np.rint(points.prices / width)
        starts, run_lengths = points._replace(prices=cells).repeats()
        is_long = run_lengths >= _MIN_RUN_LENGTH
        is_member = np.repeat(is_long, run_lengths)
        node_run_starts = np.repeat(starts[is_long], N_CHEBYSHEV_NODES)
        node_prices = (
            cells[node_run_starts] + np.tile(_CHEBYSHEV_NODES / 2, is_long.sum())
        ) * width
        nodes = Points(
            node_prices,
            points.feature_nos[node_run_starts],
            points.amounts[node_run_starts],
        )
        cell_offsets = 2 * (points.prices[is_member] / width - cells[is_member])
        return cls(
            is_member,
            run_lengths[is_long],
            nodes,
            chebvander(cell_offsets, N_CHEBYSHEV_NODES - 1) @ _INVERSE_VANDERMONDE,
        )
