"""Streaming aggregations of event counts and mean prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.times import FIVE_MINUTES, HOUR, floor_time
from cartlens.operators.ordering import by_time, group_total, running_sum
from cartlens.operators.rollups import (
    ALL_COUNT_COLUMNS,
    count_events,
    build_type_count_aggs,
    aggregate_hourly_category_prices,
    has_time_and_type,
)
from cartlens.sources.event_log import parse_events
from cartlens.sources.store import Store
from cartlens.streaming.sink import write_stream
from cartlens.workspace import materialize, release_materialized

# A timestamp is plausible if at least this fraction and count of the events in open intervals are no more than
# MAX_LEAD seconds older than it.
WITNESS_SHARE, MIN_WITNESSES = 0.01, 3
MAX_LEAD = 6 * HOUR


def start_event_count_stream(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert event counts into ``counts``. There is no watermark, so the state retains one row per interval."""
    counts = count_events(events)
    keys = ["interval_start"]
    return write_stream(
        counts,
        "update",
        store,
        lambda batch_df: store.upsert("counts", batch_df, keys),
        every,
    )


def start_mean_price_stream(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert hourly mean prices per category into ``mean_prices`` from raw CSV lines, skipping malformed lines."""
    means = aggregate_hourly_category_prices(parse_events(lines))
    keys = ["category_code", "hour_start"]
    return write_stream(
        means,
        "update",
        store,
        lambda batch_df: store.upsert("mean_prices", batch_df, keys),
        every,
    )


def _max_plausible_event_time(intervals: DataFrame) -> int | None:
    """Return the latest event time (epoch seconds) in the open intervals, ignoring far-future outliers."""
    counts = intervals.withColumn("size", sum(map(F.col, ALL_COUNT_COLUMNS)))
    totals = by_time(counts, [], "interval_start").scan(
        so_far=running_sum("size"), total=group_total(F.sum, "size")
    )
    n_at_or_after = F.col("total") - F.col("so_far") + F.col("size")
    has_min_support = n_at_or_after >= F.greatest(
        F.col("total") * WITNESS_SHARE, F.lit(MIN_WITNESSES)
    )
    max_supported_time = totals.where(has_min_support).agg(F.max("latest")).scalar()
    return (
        intervals.where(F.col("latest") <= max_supported_time + MAX_LEAD)
        .agg(F.max("latest"))
        .first()[0]
    )


def publish_closed_intervals(
    events: DataFrame, store: Store, delay_seconds: int = HOUR, every: str | None = None
) -> StreamingQuery:
    """Append each interval to ``closed_intervals`` exactly once, when event time is ``delay_seconds`` past its end.

    All state lives in ``open_intervals``. Events arriving for closed intervals go to ``late_events``, so every event
    is accounted for in exactly one of the three tables. Spark's watermark is not used because it tracks the maximum
    event time: one event from a skewed clock would close every interval. Here, that event's interval just stays open.
    """

    def process_batch(batch_df: DataFrame) -> None:
        closed_until = store.notes.get("closed_until")
        event_seconds = F.unix_seconds("event_time")
        is_late = F.lit(False) if closed_until is None else event_seconds < closed_until
        on_time_groups = batch_df.where(~is_late).groupBy(
            floor_time("event_time").alias("interval_start")
        )
        counts = on_time_groups.agg(
            *build_type_count_aggs(), F.max(event_seconds).alias("latest")
        )
        if "open_intervals" in store:
            merge_aggs = [
                *(F.sum(name).alias(name) for name in ALL_COUNT_COLUMNS),
                F.max("latest").alias("latest"),
            ]
            counts = (
                counts.unionByName(store.read("open_intervals"))
                .groupBy("interval_start")
                .agg(*merge_aggs)
            )
        intervals = materialize(counts)
        if (max_event_time := _max_plausible_event_time(intervals)) is not None:
            watermark = (max_event_time - delay_seconds) // FIVE_MINUTES * FIVE_MINUTES
            closed_until = (
                watermark if closed_until is None else max(closed_until, watermark)
            )
        is_closed = (
            F.lit(False) if closed_until is None else F.col("latest") < closed_until
        )
        store.append("closed_intervals", intervals.where(is_closed).drop("latest"))
        store.replace("open_intervals", intervals.where(~is_closed))
        store.append("late_events", batch_df.where(is_late))
        store.note(closed_until=closed_until)
        release_materialized(intervals)

    return write_stream(
        events.where(has_time_and_type()), "append", store, process_batch, every
    )
