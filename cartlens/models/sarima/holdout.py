"""Split indexed series into a training prefix and a holdout set, and forecast the holdout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.models.sarima.forecasting import forecast_ahead
from cartlens.models.sarima.process import Order
from cartlens.models.sarima.segments import Segments, split_into_segments
from cartlens.operators.joins import null_safe_join
from cartlens.operators.sampling import prefix_size


def training_length() -> Column:
    """Return the number of training points in each row's series."""
    return prefix_size("n_points")


def build_training_segments(
    points_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    orders: Sequence[Order],
    prefer_whole: bool = True,
) -> Segments:
    """Split each series' training prefix into segments with enough lookback for every order."""
    lookback = max(order.lookback for order in orders)
    return split_into_segments(
        points_df.withColumn("n_points", training_length()),
        keys,
        value_column,
        lookback,
        prefer_whole,
    )


def held_out(points_df: DataFrame) -> DataFrame:
    """Return the points after the training prefix, with a 1-based ``step`` column."""
    return points_df.withColumn("step", F.col("pos") - training_length() + 1).where(
        F.col("step") > 0
    )


def forecast_held_out(
    points_df: DataFrame, segments: Segments, models_df: DataFrame
) -> DataFrame:
    """Join holdout points to forecasts and bounds made from the last training point; null for series with no fit."""
    keys = segments.keys
    horizons_df = held_out(points_df).groupBy(*keys).agg(F.max("step").alias("horizon"))
    forecasts_df = forecast_ahead(
        segments, null_safe_join(models_df, horizons_df, keys), "horizon"
    )
    return held_out(points_df).join(forecasts_df, [*keys, "step"], "left")
