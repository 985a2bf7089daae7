"""Forecast evaluation metrics per key. Only rows where ``actual`` and ``forecast`` are both finite are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import is_finite, format_percent
from cartlens.operators.distributions import histogram
from cartlens.operators.ordering import by_time, previous_value
from cartlens.workspace import materialize

RESIDUAL_BINS = 30

# Lower bound on the MAPE denominator: double-precision machine epsilon.
_MAPE_EPSILON = 2.0**-52


def _with_residuals(df: DataFrame) -> DataFrame:
    valid_df = df.where(is_finite("actual") & is_finite("forecast"))
    return valid_df.withColumn("residual", F.col("actual") - F.col("forecast"))


def compute_error_metrics(
    df: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute MAE, MSE, RMSE and MAPE, plus the first three as percentages of the mean actual (squared for MSE).

    A single zero actual inflates MAPE, so ``n_zero_actuals`` is also reported. ``extra_aggs`` are added to the output.
    """
    abs_error = F.abs("residual")
    mean_actual = F.col("mean_actual")
    metrics_df = (
        _with_residuals(df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(abs_error).alias("mae"),
            F.avg(abs_error * abs_error).alias("mse"),
            F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
            (
                100
                * F.avg(abs_error / F.greatest(F.abs("actual"), F.lit(_MAPE_EPSILON)))
            ).alias("mape"),
            F.count_if(F.col("actual") == 0).alias("n_zero_actuals"),
            F.avg("actual").alias("mean_actual"),
            *extra_aggs,
        )
    )
    relative_errors = {
        "mae_pct": F.try_divide(100 * F.col("mae"), mean_actual),
        "mse_pct": F.try_divide(100 * F.col("mse"), mean_actual * mean_actual),
        "rmse_pct": F.try_divide(100 * F.col("rmse"), mean_actual),
    }
    return metrics_df.withColumns(relative_errors).withColumn(
        "rmse_label", format_percent("rmse_pct")
    )


def residual_histogram(
    df: DataFrame, keys: Sequence[str] = (), bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Compute a histogram of the residuals (actual minus forecast)."""
    return histogram(_with_residuals(df), "residual", bins, keys).withColumnRenamed(
        "n_values", "n_residuals"
    )


def durbin_watson(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Compute the Durbin-Watson statistic: near 2 if residuals have no autocorrelation, and null if all are 0."""
    residuals_df = materialize(_with_residuals(df).select(*keys, time_col, "residual"))
    lagged_df = by_time(residuals_df, keys, time_col).scan(
        previous=previous_value("residual")
    )
    diff = F.coalesce(F.col("residual") - F.col("previous"), F.lit(0.0))
    statistic = F.try_divide(
        F.sum(diff * diff), F.sum(F.col("residual") * F.col("residual"))
    )
    return lagged_df.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"), statistic.alias("statistic")
    )
