"""Histograms and density curves of a numeric column. Non-finite values are excluded."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import is_finite
from cartlens.operators.frequencies import value_counts
from cartlens.operators.joins import join_lookup
from cartlens.workspace import materialize, create_small_dataframe

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-12


def _count_finite_values(
    df: DataFrame, value_col: str, keys: Sequence[str], weight: str | None
) -> DataFrame:
    counts_df = value_counts(df.where(is_finite(value_col)), [*keys, value_col], weight)
    return materialize(counts_df.withColumnRenamed(value_col, "value"))


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``n_values`` in equal-width bins between each group's minimum and maximum, including empty bins.

    The last bin includes its upper edge. If a group has one distinct value, its range is padded by 0.5 on each side.
    """
    counts_df = _count_finite_values(df, value_col, keys, weight)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = counts_df.groupBy(*keys).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), value_range)),
        F.lit(bins - 1),
    ).cast("int")
    return (
        join_lookup(counts_df, bounds_df, keys)
        .groupBy(*keys, "low", "high", assigned_bin.alias("bin_no"))
        .agg(F.sum("n_events").alias("n_values"))
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n_values"))).alias(
                "filled"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *keys,
            "bin_no",
            (low + bin_no * value_range / bins).alias("bin_start"),
            (low + (bin_no + 1) * value_range / bins).alias("bin_end"),
            F.coalesce(F.try_element_at("filled", bin_no), F.lit(0)).alias("n_values"),
        )
    )


def density_curve(
    df: DataFrame, value_col: str, n_points: int, bins: int, weight: str | None = None
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid from minimum to maximum.

    ``scaled_count`` is the density scaled to overlay a histogram with ``bins`` bins. A constant column yields no rows.
    """
    spark = df.sparkSession
    counts_df = _count_finite_values(df, value_col, [], weight)
    x, frequency = F.col("value"), F.col("n_events")
    n_values, low, high, total = counts_df.agg(
        F.sum(frequency), F.min(x), F.max(x), F.sum(frequency * x)
    ).first()
    if low == high:
        return create_small_dataframe(
            spark,
            [],
            f"point_no int, {value_col} double, density double, scaled_count double",
        )
    sum_of_squares = counts_df.agg(
        F.sum(frequency * (x - total / n_values) ** 2)
    ).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (n_values - 1)) * n_values**-0.2
    spacing = (high - low) / (n_points - 1)

    grid_pos = (x - low) / spacing
    radius = _KERNEL_CUTOFF * bandwidth / spacing
    grid_indices = F.sequence(
        F.greatest(F.floor(grid_pos - radius), F.lit(0)),
        F.least(F.ceil(grid_pos + radius), F.lit(n_points - 1)),
    )
    grid_point = F.when(F.col("point_no") == n_points - 1, high).otherwise(
        low + F.col("point_no") * spacing
    )
    z = (grid_point - x) / bandwidth
    contributions_df = counts_df.withColumn("point_no", F.explode(grid_indices)).select(
        "point_no", frequency * F.exp(-0.5 * z * z)
    )
    grid_df = spark.range(0, n_points, 1, 1).select(
        F.col("id").alias("point_no"), F.lit(0.0).alias("mass")
    )
    density = F.sum("mass") / (n_values * bandwidth * math.sqrt(2 * math.pi))
    return (
        grid_df.union(contributions_df)
        .groupBy("point_no")
        .agg(F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"))
        .select(
            F.col("point_no").cast("int"),
            grid_point.alias(value_col),
            "density",
            (F.col("density") * n_values * (high - low) / bins).alias("scaled_count"),
        )
    )
