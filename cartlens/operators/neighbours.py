"""k-nearest-neighbour search over one numeric and a few one-hot features, without a cross join.

A one-hot feature adds 0 to the squared distance if two rows match, 1 if exactly one of them is null, and 2
otherwise. Candidates can therefore be found by sorting on the numeric value within a few *views* (blocking keys).
For each feature, a view selects rows with the same category, rows with a null category, or all rows. A true
neighbour is among the k nearest by value in the narrowest view that contains it, because no other row in that
view has a greater categorical distance. A view is *wide* if it ignores at least one feature.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.joins import null_safe_join, join_lookup
from cartlens.operators.ordering import by_sorting, group_total, running_sum
from cartlens.workspace import materialize

_OWN, _ANY, _UNSET = "own", "any", "unset"


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    value_col: str,
    flag_cols: Sequence[str],
    k: int,
    scale: float,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return one row per input row and ``neighbour`` (distance, id and point), ranked by ``place`` from 1 to ``k``.

    ``value_col`` is measured in units of ``scale``. Each flag column holds the active one-hot category, or null.
    A non-zero ``tolerance`` searches fewer, downsampled views, and bounds the relative error of each distance.
    """
    with_points = df.withColumn(
        "point", F.struct(F.col(value_col).alias("value"), *flag_cols)
    )
    points = materialize(_deduplicate_points(with_points, id_col, k))
    members = _explode_views(points, flag_cols, [_OWN, _ANY], F.lit(True))
    query_points = _flag_dense_points(points, flag_cols, k, scale)
    if tolerance:
        probes = _select_search_views(query_points, flag_cols, k, scale, tolerance)
        members = _downsample_wide_views(members, probes, k, scale * tolerance)
    else:
        probes = _explode_views(
            query_points, flag_cols, [_OWN, _ANY, _UNSET], ~F.col("is_crowded")
        )

    point, other = F.col("point"), F.col("other")
    gap = F.abs(point["value"] - other["value"])
    squared_distance = (gap / scale) * (gap / scale) + sum(
        _flag_distance(point[flag], other[flag]) for flag in flag_cols
    )
    # Break near-ties on the unscaled gap, so rounding error in the scale does not affect the order.
    candidate = F.struct("distance", "gap", "id", other.alias("point"))
    # Rows at the same point rank first, so only the remainder needs a search. In a large log, that is usually zero.
    n_needed = k + 1 - F.size("ids")
    nearest = (
        _join_adjacent_members(
            probes.select("view", "point", n_needed.alias("reach")), members
        )
        .withColumns({"distance": F.sqrt(squared_distance), "gap": gap})
        .withColumn("id", F.explode("ids"))
        .groupBy("point")
        .agg(F.slice(F.sort_array(F.collect_set(candidate)), 1, k + 1).alias("nearest"))
    )

    # Exclude self-matches: a point's k + 1 nearest rows may include the query row.
    self_rank = F.nullif(F.array_position("nearest.id", F.col(id_col)), F.lit(0)) - 1
    joined = null_safe_join(with_points, nearest, ["point"]).withColumn(
        "_own_rank", F.ifnull(self_rank, F.lit(k))
    )
    ranked = joined.select("*", F.posexplode("nearest").alias("_rank", "neighbour"))
    neighbour_rank = F.col("_rank") + (F.col("_rank") < F.col("_own_rank")).cast("int")
    return ranked.where(F.col("_rank") != F.col("_own_rank")).select(
        *df.columns, neighbour_rank.alias("place"), "neighbour"
    )


def _flag_distance(left: Column, right: Column) -> Column:
    return F.when(left.eqNullSafe(right), 0).otherwise(
        left.isNotNull().cast("int") + right.isNotNull().cast("int")
    )


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per group. Spark also applies the limit before the shuffle, which avoids skew."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_rank")


def _deduplicate_points(df: DataFrame, id_col: str, k: int) -> DataFrame:
    """Return one row per distinct point. Duplicates have identical distances, so k + 1 of their ``ids`` suffice."""
    limited = _limit_per_group(df.select("point", id_col), ["point"], id_col, k + 1)
    return limited.groupBy("point").agg(
        F.sort_array(F.collect_list(id_col)).alias("ids")
    )


def _flag_dense_points(
    points: DataFrame,
    flag_cols: Sequence[str],
    k: int,
    bin_width: float,
    output_col: str = "is_crowded",
) -> DataFrame:
    """Mark points whose bin has over k rows with the same flags. At a scaled width of 1, no wider view has nearer rows."""
    binned = points.withColumn(
        "cell",
        F.struct(
            F.rint(F.col("point.value") / bin_width), *[f"point.{f}" for f in flag_cols]
        ),
    )
    return null_safe_join(
        binned,
        binned.groupBy("cell").agg((F.sum(F.size("ids")) > k).alias(output_col)),
        ["cell"],
    ).drop("cell")


def _select_search_views(
    query_points: DataFrame,
    flag_cols: Sequence[str],
    k: int,
    scale: float,
    tolerance: float,
) -> DataFrame:
    """Select the views to search for each query point.

    Rows found only in a wide view are at least sqrt(2) away. If k rows match a point on all but the first flag and
    are close enough in value, they are within the tolerance of all such rows, so searching their view is sufficient.
    """
    max_gap = math.sqrt(2 * (1 + tolerance) ** 2 - 2) - tolerance
    with_density = materialize(
        _flag_dense_points(
            query_points, flag_cols[1:], k, scale * max_gap, "has_cousins"
        )
    )
    views = _explode_views(
        with_density, flag_cols, [_OWN, _ANY, _UNSET], ~F.col("is_crowded")
    )
    return views.where(~F.col("has_cousins") | (F.col("view.ignored") <= 1))


def _explode_views(
    points: DataFrame,
    flag_cols: Sequence[str],
    match_modes: Sequence[str],
    should_expand: Column,
) -> DataFrame:
    """Return one row per point and ``view``: its exact-match view, plus the others where ``should_expand`` is true."""
    views = []
    for modes in product(match_modes, repeat=len(flag_cols)):
        applies = F.lit(True) if set(modes) == {_OWN} else should_expand
        key_fields = []
        for flag, mode in zip(flag_cols, modes):
            flag_value = F.col(f"point.{flag}")
            key_fields.append(F.when(F.lit(mode == _OWN), flag_value).alias(flag))
            if mode == _UNSET:
                applies &= flag_value.isNotNull()
        ignored_mask = sum(1 << i for i, mode in enumerate(modes) if mode == _ANY)
        views.append(
            F.when(applies, F.struct(F.lit(ignored_mask).alias("ignored"), *key_fields))
        )
    return points.withColumn("view", F.explode(F.array(*views))).where(
        F.isnotnull("view")
    )


def _downsample_wide_views(
    members: DataFrame, probes: DataFrame, k: int, bin_width: float
) -> DataFrame:
    """Keep k + 1 points per bin in probed wide views. The error is small, as rows with other flags are at least 1 away."""
    is_wide = F.col("view.ignored") != 0
    probed = join_lookup(
        members.where(is_wide),
        probes.where(is_wide).select("view").distinct(),
        ["view"],
        "left_semi",
    )
    binned = probed.withColumn("stretch", F.rint(F.col("point.value") / bin_width))
    return members.where(~is_wide).union(
        _limit_per_group(binned, ["view", "stretch"], "ids", k + 1).drop("stretch")
    )


def _join_adjacent_members(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Join each probe to the members within ``reach`` ranks of its position in the sorted view."""
    is_member = F.isnotnull("ids")
    combined = members.unionByName(probes, allowMissingColumns=True)
    ranked = materialize(
        by_sorting(combined, ["view"], "point.value", ~is_member, "point").scan(
            rank=running_sum(is_member.cast("int")),
            n_members=group_total(F.sum, is_member.cast("int")),
        )
    )
    rank, radius = F.col("rank"), F.col("reach")
    ranks = F.sequence(
        F.greatest(rank - radius, F.lit(1)), F.least(rank + radius, "n_members")
    )
    probe_ranks = ranked.where(~is_member & (F.col("n_members") > 0)).select(
        "view", "point", F.explode(ranks).alias("rank")
    )
    candidates = ranked.where(is_member).select(
        "view", "rank", F.col("point").alias("other"), "ids"
    )
    return null_safe_join(probe_ranks, candidates, ["view", "rank"])
