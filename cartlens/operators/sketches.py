"""Single-pass approximations of the exploratory statistics, using bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.arrays import sorted_without_nulls
from cartlens.functions.values import is_finite
from cartlens.operators.quantiles import QUARTILES
from cartlens.workspace import create_small_dataframe

# Sketch sizes: ranks within 0.1%, distinct counts within 0.8% (one standard deviation), frequencies within n / 4,000.
QUANTILE_ACCURACY = 1000
DISTINCT_BITS = 14
TRACKED_VALUES = 10_000


def approx_quartiles(rows: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum of each group's finite values."""
    estimates = F.percentile_approx(value, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        rows.where(is_finite(value))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("minimum"),
            *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max(value).alias("maximum"),
        )
    )


def approx_distinct(
    rows: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Estimate each column's distinct count per period, and overall (``all``) by merging the per-period sketches.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect its estimate.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = F.theta_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), DISTINCT_BITS
        )
        return F.struct(F.count(name).alias("n_values"), sketch.alias("sketch")).alias(
            name
        )

    by_period = rows.groupBy(period.cast("string").alias("period")).agg(
        *map(build_sketch, columns)
    )
    column_names = create_small_dataframe(
        rows.sparkSession, zip(columns), "column_name string"
    )
    return (
        by_period.unpivot("period", list(columns), "column_name", "seen")
        .unionByName(column_names, allowMissingColumns=True)
        .withColumn("period", F.explode(sorted_without_nulls("period", F.lit("all"))))
        .groupBy("period", "column_name")
        .agg(
            F.coalesce(F.sum("seen.n_values"), F.lit(0)).alias("n_values"),
            F.theta_sketch_estimate(
                F.theta_union_agg("seen.sketch", DISTINCT_BITS)
            ).alias("approx_distinct"),
        )
    )


def approx_top_values(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent values of each column as strings, with approximate counts, in one scan.

    Values are hashed into ``k`` buckets, each with a frequent-items sketch. A saturated sketch reports only heavy
    hitters, so each bucket also keeps its minimum value as a fallback. If the sketch does not report that value,
    its count is 1 to within the sketch's error bound, and it can pad the top ``k`` of a near-uniform column.
    """
    strings = rows.select(*[F.col(name).cast("string") for name in columns])
    items = strings.unpivot([], list(columns), "column_name", "item").dropna()
    sketch = F.call_function(
        "approx_top_k", F.col("item"), F.lit(k), F.lit(TRACKED_VALUES)
    )
    fallback = F.struct(
        F.min("item").alias("item"), F.lit(1).cast("bigint").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("approx_count"), "item")
    )
    return (
        items.groupBy("column_name", F.pmod(F.xxhash64("item"), F.lit(k)))
        .agg(F.array_append(sketch, fallback).alias("candidates"))
        .select("column_name", F.inline("candidates"))
        .groupBy("column_name", "item")
        .agg(F.max("count").alias("approx_count"))
        .select("column_name", rank.alias("place"), "item", "approx_count")
        .where(F.col("place") <= k)
    )
