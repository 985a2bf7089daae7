"""Standard and min-max scaling, fitted once and applied to any DataFrame. Constant columns scale to 0.

MLlib differs: ``StandardScaler`` uses the sample standard deviation, and ``MinMaxScaler`` maps constants to 0.5.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike, as_column, finite_or_null
from cartlens.operators.joins import join_lookup
from cartlens.workspace import create_small_dataframe


class Scaler(NamedTuple):
    """A column's mean and population standard deviation. The mean is None if the column had no finite values."""

    mean: float | None
    deviation: float

    def apply(self, value: ColumnLike) -> Column:
        """Standardise ``value``, returning null if it is not finite."""
        return (
            finite_or_null(value) - F.lit(self.mean).cast("double")
        ) / self.deviation


def scaler_of(column: str) -> Column:
    """Build the aggregate that fits a ``Scaler``. Constant columns are detected by min and max, which are exact."""
    value = finite_or_null(F.col(column).cast("double"))
    has_variance = (F.min(value) < F.max(value)) & (F.stddev_pop(value) > 0)
    return F.struct(
        F.when(has_variance, F.avg(value)).otherwise(F.min(value)).alias("mean"),
        F.when(has_variance, F.stddev_pop(value)).otherwise(1.0).alias("deviation"),
    )


def build_moment_aggs(column: str) -> list[Column]:
    """Build the per-group aggregates over finite values that ``fit_scaler_from_moments`` requires."""
    value = finite_or_null(F.col(column).cast("double"))
    agg_funcs = {
        "n_values": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "least": F.min,
        "greatest": F.max,
    }
    return [agg_func(value).alias(name) for name, agg_func in agg_funcs.items()]


def fit_scaler_from_moments(group_stats: DataFrame) -> Scaler:
    """Fit a global scaler from the per-group statistics computed with ``build_moment_aggs``."""

    def weighted_mean(stat: Column) -> Column:
        return F.try_divide(F.sum(F.col("n_values") * stat), F.sum("n_values"))

    mean, min_value, max_value = group_stats.agg(
        weighted_mean(F.col("mean")), F.min("least"), F.max("greatest")
    ).first()
    if min_value == max_value:
        return Scaler(min_value, 1.0)
    return Scaler(
        mean,
        group_stats.agg(
            F.sqrt(weighted_mean(F.col("variance") + (F.col("mean") - mean) ** 2))
        ).first()[0]
        or 1.0,
    )


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit a scaler to each column's finite values in a single pass."""
    stats = df.agg(*[scaler_of(name) for name in columns]).first()
    return {name: Scaler(*params) for name, params in zip(columns, stats)}


def scalers_to_table(spark: SparkSession, scalers: Mapping[str, Scaler]) -> DataFrame:
    """Serialise scalers to a DataFrame with one row per scaled column."""
    rows = [(name, *scaler) for name, scaler in scalers.items()]
    return create_small_dataframe(
        spark, rows, "column_name string, mean double, deviation double"
    )


def scalers_from_table(df: DataFrame) -> dict[str, Scaler]:
    """Deserialise the output of ``scalers_to_table``, which has one row per scaled column."""
    return {row.column_name: Scaler(row.mean, row.deviation) for row in df.collect()}


def minmax_range(min_value: ColumnLike, max_value: ColumnLike) -> Column:
    """Return the range (max - min) of a series, or 1 if it is constant."""
    value_range = as_column(max_value) - as_column(min_value)
    return F.when(value_range == 0, 1).otherwise(value_range)


def to_unit_range(value: ColumnLike) -> Column:
    """Min-max scale ``value`` using the row's ``series_min`` and ``series_range``."""
    return (as_column(value) - F.col("series_min")) / F.col("series_range")


def inverse_minmax_scale(scaled: ColumnLike) -> Column:
    """Invert ``to_unit_range``, without clipping."""
    return as_column(scaled) * F.col("series_range") + F.col("series_min")


def fit_minmax(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``series_min`` and ``series_range`` for each series."""
    min_value, max_value = F.min(value), F.max(value)
    return series.groupBy(*keys).agg(
        min_value.alias("series_min"),
        minmax_range(min_value, max_value).alias("series_range"),
    )


def minmax_scale(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``scaled``, in [0, 1] within each series, and the ``series_min`` and ``series_range`` needed to invert it."""
    return join_lookup(series, fit_minmax(series, keys, value), keys).withColumn(
        "scaled", to_unit_range(value)
    )
