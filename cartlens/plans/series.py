"""Time series preparation for forecasting: mean prices from the event log, and per-shop counts and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import to_utc_timestamp_ntz
from cartlens.inputs import read_forecasts, read_purchases
from cartlens.models.lstm.network import HISTORY
from cartlens.operators import series
from cartlens.operators.cleaning import fill_unknown
from cartlens.operators.joins import join_lookup
from cartlens.operators.ordering import by_time, number_rows, position
from cartlens.operators.rollups import TYPE_COUNT_COLUMNS, mean_prices, merge_counts
from cartlens.operators.sampling import assign_sequential_split
from cartlens.operators.scaling import minmax_scale
from cartlens.schema import FORECAST_COLUMNS, SHOP_KEYS, TIME_COLUMN
from cartlens.sources.tables import read_table
from cartlens.workspace import materialize

# Length of the history shown with a forecast: two days of 5-minute intervals.
TAIL_POINTS = 576


def mean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per distinct timestamp, numbered in chronological order."""
    points = number_rows(
        mean_prices(read_table(spark, data_dir, "shop_events")), [], "event_time"
    )
    return points.select(
        to_utc_timestamp_ntz("event_time").alias("event_time"),
        "pos",
        "mean_price",
        "n_prices",
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's mean price series chronologically: the first 80% for training, the rest for testing."""
    keys = ["category_code"]
    events = fill_unknown(read_table(spark, data_dir, "shop_events"))
    points = number_rows(mean_prices(events, keys), keys, "event_time")
    return points.select(
        *keys,
        "event_time",
        "pos",
        "mean_price",
        assign_sequential_split("pos", "n_points").alias("split"),
    )


def merge_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial counts of overlapping chunks into one series per shop."""
    return merge_counts(
        read_table(spark, data_dir, "chunk_counts"), SHOP_KEYS, TYPE_COUNT_COLUMNS
    )


def fill_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing intervals in each shop's count series, so that twelve points always span an hour."""
    return series.fill_gaps(
        read_table(spark, data_dir, "chunk_counts"),
        SHOP_KEYS,
        TIME_COLUMN,
        TYPE_COUNT_COLUMNS,
    )


def minmax_scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each shop's purchase counts to [0, 1], keeping the parameters for the inverse transform."""
    return minmax_scale(
        materialize(read_purchases(spark, data_dir)), SHOP_KEYS, "n_purchase"
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-shop sliding windows of twelve scaled purchase counts and the next value, split chronologically."""
    sequences = series.sliding_sequences(
        read_purchases(spark, data_dir), SHOP_KEYS, TIME_COLUMN, "n_purchase", HISTORY
    )
    split = assign_sequential_split("sequence_no", "n_sequences")
    return sequences.select(
        *SHOP_KEYS, TIME_COLUMN, "history", "target", split.alias("split")
    )


def series_tail(
    spark: SparkSession, data_dir: str, length: int = TAIL_POINTS
) -> DataFrame:
    """Return the latest ``length`` points of each shop's purchase series."""
    return series.tail(read_purchases(spark, data_dir), SHOP_KEYS, TIME_COLUMN, length)


def repair_forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each shop's forecasts and bounds by linear interpolation."""
    return series.interpolate(
        by_time(read_forecasts(spark, data_dir), SHOP_KEYS, TIME_COLUMN),
        FORECAST_COLUMNS,
    )


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to actual purchase counts, and compute residuals and interval coverage."""
    forecasts = by_time(read_forecasts(spark, data_dir), SHOP_KEYS, TIME_COLUMN).scan(
        step=position(first=1)
    )
    actual = F.col("n_purchase")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    return forecasts.join(
        read_purchases(spark, data_dir), [*SHOP_KEYS, TIME_COLUMN], "left"
    ).select(
        *SHOP_KEYS,
        TIME_COLUMN,
        "step",
        *FORECAST_COLUMNS,
        actual.alias("actual"),
        (actual - F.col("forecast")).alias("residual"),
        F.when(
            lower.isNotNull() & upper.isNotNull(), actual.between(lower, upper)
        ).alias("is_covered"),
    )


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each shop's history, test and forecast segments. The test period starts at the shop's first forecast."""
    forecasts = read_forecasts(spark, data_dir)
    origins = forecasts.groupBy(*SHOP_KEYS).agg(F.min(TIME_COLUMN).alias("origin"))
    observed = join_lookup(
        read_purchases(spark, data_dir), origins, SHOP_KEYS, "left"
    ).select(
        *SHOP_KEYS,
        F.when(F.col(TIME_COLUMN) >= F.col("origin"), "test")
        .otherwise("history")
        .alias("segment"),
        TIME_COLUMN,
        F.col("n_purchase").cast("double").alias("purchases"),
    )
    predicted = series.timeline(
        forecast=forecasts.withColumnRenamed("forecast", "purchases")
    )
    return observed.unionByName(predicted, allowMissingColumns=True)
