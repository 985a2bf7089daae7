"""Backfills that replay stored tables through the streaming jobs.

A table is written to a landing directory in a few batches. After each batch, the stream restarts from its checkpoint
and stops once it has caught up. Rerunning a backfill with the same output directory processes only new rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.values import ColumnLike
from cartlens.inputs import (
    find_raw_log_dir,
    read_classifier,
    read_log_lines,
    read_network,
)
from cartlens.sources.deliveries import LandingZone, split_into_batches
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.sources.text_files import stream_lines
from cartlens.streaming.rollups import (
    start_event_count_stream,
    start_mean_price_stream,
    publish_closed_intervals,
)
from cartlens.streaming.scoring import (
    CHUNK_KEYS,
    start_response_stream,
    start_purchase_forecast_stream,
)

NUM_BATCHES = 3


def _backfill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnLike,
    store: Store,
    start_query: Callable[..., StreamingQuery],
) -> None:
    landing = LandingZone(store.spark, f"{store.folder}/landing", keys)
    for batch in split_into_batches(landing.missing(df), order_by, NUM_BATCHES):
        landing.land(batch)
        start_query(
            store.spark.readStream.schema(df.schema).parquet(landing.pattern)
        ).awaitTermination()


def stream_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log in arrival order into a table of 5-minute counts, including late-arriving events."""
    store = Store(spark, output_dir)
    log = read_table(spark, data_dir, "shop_events").select(
        "event_no", "event_time", "event_type"
    )
    _backfill(
        log,
        ["event_no"],
        "event_no",
        store,
        lambda events: start_event_count_stream(events, store),
    )
    return store.read("counts")


def stream_closed_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log and return the intervals that have closed; the last hour is still open."""
    store = Store(spark, output_dir)
    log = read_table(spark, data_dir, "shop_events")
    _backfill(
        log,
        ["event_no"],
        "event_no",
        store,
        lambda events: publish_closed_intervals(events, store),
    )
    return store.read("closed_intervals")


def stream_csv_mean_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw log as CSV files and compute the hourly mean price per category."""
    store = Store(spark, output_dir)
    if raw_log_dir := find_raw_log_dir(spark, data_dir):
        start_mean_price_stream(
            stream_lines(spark, raw_log_dir), store
        ).awaitTermination()
    else:
        landing = LandingZone(spark, f"{store.folder}/landing", ["line_no"], "line")
        for batch in split_into_batches(
            landing.missing(read_log_lines(spark, data_dir)), "line_no", NUM_BATCHES
        ):
            landing.land(batch)
            start_mean_price_stream(
                stream_lines(spark, landing.pattern), store
            ).awaitTermination()
    return store.read("mean_prices")


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction requests in arrival order, and respond to each exactly once."""
    store = Store(spark, output_dir)
    classifier = read_classifier(spark, data_dir)
    requests = read_table(spark, data_dir, "predict_requests")
    arrival_time = F.unix_micros("received_at")
    _backfill(
        requests,
        ["request_id"],
        arrival_time,
        store,
        lambda stream: start_response_stream(stream, classifier, store),
    )
    return store.read("responses")


def stream_next_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the partial counts in chunk order and predict each shop's purchases for the next 5 minutes."""
    store = Store(spark, output_dir)
    weights = read_network(spark, data_dir)
    chunks = read_table(spark, data_dir, "chunk_counts")
    _backfill(
        chunks,
        CHUNK_KEYS,
        "chunk_no",
        store,
        lambda counts: start_purchase_forecast_stream(counts, weights, store),
    )
    return store.read("predictions")
