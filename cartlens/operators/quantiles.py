"""Exact quartiles, summary statistics and box plot statistics.

Spark's ``percentile`` collects a group's distinct values in one task. This module computes value counts first,
then derives the quartiles from a cumulative count over the sorted values, so the work stays distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike, as_column, is_finite
from cartlens.operators.frequencies import value_counts
from cartlens.operators.joins import join_lookup
from cartlens.operators.ordering import Ordered, by_sorting, group_total, running_sum
from cartlens.workspace import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def _sorted_value_counts(
    df: DataFrame, value_col: str, keys: Sequence[str], weight_col: str | None = None
) -> Ordered:
    counts = value_counts(
        df.where(is_finite(value_col)), [*keys, value_col], weight_col
    )
    return by_sorting(counts.withColumnRenamed(value_col, "value"), keys, "value")


def _interpolate_quartiles(counts: Ordered) -> DataFrame:
    """Interpolate linearly at position p * (n - 1) of each group's sorted values."""
    ranked = counts.scan(
        through=running_sum("n_events"), total=group_total(F.sum, "n_events")
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("through") > rank, F.col("value")))

    def compute_quantile(p: float) -> Column:
        pos = (F.col("total") - 1) * p
        lower = get_value_at(F.floor(pos))
        upper = get_value_at(F.ceil(pos))
        return lower + F.min(pos - F.floor(pos)) * (upper - lower)

    return ranked.groupBy(*counts.keys).agg(
        *[compute_quantile(p).alias(name) for name, p in QUARTILES.items()]
    )


def _iqr_fences() -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def compute_quartiles(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` of each group's finite values. Rows with null keys are excluded."""
    return _interpolate_quartiles(_sorted_value_counts(df, value_col, keys))


def compute_box_stats(
    df: DataFrame, value_col: str, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute each group's count, quartiles, whiskers (min and max within the IQR fences) and outlier count."""
    counts = _sorted_value_counts(df, value_col, keys, weight_col)
    is_inlier = F.col("value").between(*_iqr_fences())
    return (
        join_lookup(counts.rows, _interpolate_quartiles(counts), keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_events").alias("n_values"),
            *[F.min(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n_events"))).alias(
                "n_outliers"
            ),
        )
    )


def find_outliers(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's IQR fences, with the ``side`` and the ``fence`` they crossed."""
    lower_fence, upper_fence = _iqr_fences()
    is_low = F.col(value_col) < lower_fence
    with_quartiles = join_lookup(
        df.where(is_finite(value_col)), compute_quartiles(df, value_col, keys), keys
    )
    return with_quartiles.where(
        ~F.col(value_col).between(lower_fence, upper_fence)
    ).select(
        *df.columns,
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, lower_fence).otherwise(upper_fence).alias("fence"),
    )


def describe_numeric_columns(
    df: DataFrame, columns: Mapping[str, ColumnLike]
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column's finite values."""
    numeric_df = df.select(
        *[
            as_column(column).cast("double").alias(name)
            for name, column in columns.items()
        ]
    )
    counts = _sorted_value_counts(
        numeric_df.unpivot([], list(columns), "column_name", "value"),
        "value",
        ["column_name"],
    )
    names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    # Centring on the median avoids catastrophic cancellation, as it is within one standard deviation of the mean.
    centred = F.col("value") - F.col("median")
    n_values, centred_sum, sum_squares = (
        F.sum(F.col("n_events") * term) for term in (1, centred, centred * centred)
    )
    return (
        join_lookup(counts.rows, _interpolate_quartiles(counts), ["column_name"])
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.coalesce(n_values, F.lit(0)).alias("n_values"),
            (F.min("median") + centred_sum / n_values).alias("mean"),
            F.sqrt(
                F.try_divide(
                    sum_squares - centred_sum * centred_sum / n_values, n_values - 1
                )
            ).alias("deviation"),
            F.min("value").alias("minimum"),
            *[F.min(name).alias(name) for name in QUARTILES],
            F.max("value").alias("maximum"),
        )
    )
