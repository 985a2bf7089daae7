"""Aggregate events into time series. Rollups with a fixed schema are plain aggregations and also support streaming."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.times import DAY, FIVE_MINUTES, HOUR, floor_time
from cartlens.functions.values import is_finite
from cartlens.operators.cleaning import fill_unknown
from cartlens.operators.joins import join_lookup
from cartlens.schema import COUNTED_TYPES
from cartlens.workspace import materialize

TYPE_COUNT_COLUMNS = tuple(f"n_{name}" for name in COUNTED_TYPES)
ALL_COUNT_COLUMNS = (*TYPE_COUNT_COLUMNS, "n_other")


def has_time_and_type() -> Column:
    """Return a predicate for events with a non-null time and type."""
    return F.isnotnull("event_time") & F.isnotnull("event_type")


def build_type_count_aggs(event_types: Sequence[str] = COUNTED_TYPES) -> list[Column]:
    """Build one count aggregate per given event type, plus ``n_other`` for the remaining types."""
    event_type = F.col("event_type")
    count_aggs = [
        F.count_if(event_type == name).alias(f"n_{name}") for name in event_types
    ]
    return [*count_aggs, F.count_if(~event_type.isin(*event_types)).alias("n_other")]


def count_events(
    events: DataFrame,
    keys: Sequence[str] = (),
    interval_seconds: int = FIVE_MINUTES,
    event_types: Sequence[str] = COUNTED_TYPES,
) -> DataFrame:
    """Count events per type and interval. Events with a null time or type are excluded; empty intervals have no row."""
    interval_start = floor_time("event_time", interval_seconds).alias("interval_start")
    return (
        events.where(has_time_and_type())
        .groupBy(*keys, interval_start)
        .agg(*build_type_count_aggs(event_types))
    )


def count_by_interval(events: DataFrame, interval_minutes: Sequence[int]) -> DataFrame:
    """Compute ``n_events`` per observed type in every non-empty interval of each length, filling absent types with 0.

    Intervals are tumbling windows aligned to midnight on the day of the earliest event. The log is scanned once
    and pre-aggregated at a granularity that divides every requested length.
    """
    if not interval_minutes or min(interval_minutes) < 1:
        raise ValueError("Intervals must last a minute or more.")
    base_start = F.unix_seconds(
        floor_time(
            "event_time", math.gcd(DAY, *(60 * length for length in interval_minutes))
        )
    )
    base_counts = materialize(
        events.dropna(subset="event_time")
        .groupBy(base_start.alias("second"), "event_type")
        .count()
    )
    origin = (base_counts.agg(F.min("second")).first()[0] or 0) // DAY * DAY
    exploded = base_counts.dropna().withColumn(
        "interval_minutes", F.explode(F.lit(sorted(set(interval_minutes))))
    )
    start = F.col("second") - (F.col("second") - origin) % (
        F.col("interval_minutes").cast("bigint") * 60
    )
    bucketed = exploded.withColumn("interval_start", F.timestamp_seconds(start))
    interval_keys = ["interval_minutes", "interval_start"]
    event_types = exploded.select("interval_minutes", "event_type").distinct()
    zero_counts = join_lookup(
        bucketed.select(interval_keys).distinct(), event_types, ["interval_minutes"]
    ).withColumn("count", F.lit(0))
    zero_filled = zero_counts.union(bucketed.select(zero_counts.columns))
    return zero_filled.groupBy(*interval_keys, "event_type").agg(
        F.sum("count").alias("n_events")
    )


def merge_counts(
    partial_counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum the ``n_chunks`` partial counts of each interval, treating null as 0."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    return partial_counts.groupBy(*keys, "interval_start").agg(
        *sums, F.count("*").alias("n_chunks")
    )


def aggregate_shop_purchases(partial_counts: DataFrame) -> DataFrame:
    """Sum ``n_purchase`` per shop and interval. Missing intervals are not filled."""
    return merge_counts(partial_counts, ["shop_id"], ["n_purchase"]).drop("n_chunks")


def mean_prices(
    events: DataFrame, keys: Sequence[str] = (), time_col: str = "event_time"
) -> DataFrame:
    """Compute ``mean_price`` and ``n_prices`` over the finite prices at each distinct timestamp."""
    valid_events = events.where(F.isnotnull(time_col) & is_finite("price"))
    return valid_events.groupBy(*keys, time_col).agg(
        F.count("*").alias("n_prices"), F.avg("price").alias("mean_price")
    )


def aggregate_hourly_category_prices(events: DataFrame) -> DataFrame:
    """Compute the mean price per category and UTC hour."""
    hourly = fill_unknown(events).withColumn(
        "hour_start", floor_time("event_time", HOUR)
    )
    return mean_prices(hourly, ["category_code"], "hour_start")
