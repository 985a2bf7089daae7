"""Data reduction for the event log: exact-size sampling and aggregation into 5-minute counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import hour_of_day
from cartlens.inputs import find_raw_log_dir, read_log_lines
from cartlens.operators.joins import join_lookup
from cartlens.operators.rollups import (
    ALL_COUNT_COLUMNS,
    count_by_interval,
    count_events,
    merge_counts,
)
from cartlens.operators.sampling import (
    block_sample,
    capped_stratified_sample,
    exact_sample,
    stratified_sample,
)
from cartlens.sources.deliveries import split_into_batches
from cartlens.sources.event_log import parse_events
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.sources.text_files import read_lines
from cartlens.workspace import materialize

# Sampling fraction per hour of the day, maximum sample size, and random seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SIZE = 25_000
SAMPLE_SEED = 1

CHUNK_ROWS = 1_000_000

# Five minutes, an hour, a day and a week.
INTERVAL_MINUTES = (5, 60, 1440, 10080)


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", hour_of_day("event_time"))


def store_sample(events: DataFrame, id_column: str, store: Store) -> DataFrame:
    """Write a capped ``sample`` stratified by hour as CSV, and record ``sample_size`` in the store's metadata."""
    sampled_events = capped_stratified_sample(
        _with_hour(events),
        id_column,
        ["hour"],
        SAMPLE_FRACTION,
        SAMPLE_SIZE,
        SAMPLE_SEED,
    )
    with store.transaction():
        sample = store.replace("sample", sampled_events, "csv")
        store.note(sample_size=sample.count())
    return sample


def store_counts(events: DataFrame, store: Store) -> DataFrame:
    """Write the 5-minute ``counts`` as CSV, in time order."""
    return store.replace(
        "counts", count_events(events).orderBy("interval_start"), "csv"
    )


def merge_chunks(events: DataFrame, store: Store) -> None:
    """Merge events into ``counts`` if they are above their chunk's high-water mark in ``merged_chunks``.

    The merge is idempotent, so a chunk can be reprocessed, even after it has grown. All chunks are counted in a
    single job, and both tables are updated atomically.
    """
    if "merged_chunks" in store:
        high_water_marks = (
            store.read("merged_chunks")
            .groupBy("chunk_no")
            .agg(F.max("last_event_no").alias("last_event_no"))
        )
        is_new = F.isnull("last_event_no") | (
            F.col("event_no") > F.col("last_event_no")
        )
        events = join_lookup(events, high_water_marks, ["chunk_no"], "left").where(
            is_new
        )
    chunk_aggs = F.max("event_no").alias("last_event_no"), F.count("*").alias(
        "n_events"
    )
    counts = count_events(events, ["chunk_no"]).drop("chunk_no")
    if "counts" in store:
        counts = materialize(counts)
        counts = counts.unionByName(
            store.read("counts").join(counts, "interval_start", "left_semi")
        )
    with store.transaction():
        store.upsert(
            "counts",
            merge_counts(counts, [], ALL_COUNT_COLUMNS).drop("n_chunks"),
            ["interval_start"],
        )
        store.append("merged_chunks", events.groupBy("chunk_no").agg(*chunk_aggs))


def event_counts_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, carts, purchases and other events per 5-minute interval."""
    return count_events(read_table(spark, data_dir, "shop_events"))


def event_counts_by_interval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minutes: Sequence[int] = INTERVAL_MINUTES,
) -> DataFrame:
    """Count each observed event type per interval, for each interval length, and write the ``counts`` as CSV."""
    counts = count_by_interval(read_table(spark, data_dir, "shop_events"), minutes)
    Store(spark, output_dir).replace("counts", counts, "csv")
    return counts


def reduce_log_to_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the raw CSV files into stored 5-minute counts. A table of lines is first staged as CSV files."""
    store = Store(spark, output_dir)
    paths = find_raw_log_dir(spark, data_dir)
    if not paths:
        store.replace("raw_log", read_log_lines(spark, data_dir).select("line"), "text")
        paths = store.paths("raw_log")
    return store_counts(parse_events(read_lines(spark, paths)), store)


def reduce_log_in_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, waves: int = 3
) -> DataFrame:
    """Merge the log's chunks into stored 5-minute counts in ``waves`` batches, resuming from any previous run."""
    store = Store(spark, output_dir)
    events = read_table(spark, data_dir, "shop_events")
    if "chunk_bits" not in store.notes:
        # A chunk is a range of event numbers. These are unique, so the range width bounds the chunk's row count.
        min_event_no, max_event_no = (
            events.agg(F.min("event_no"), F.max("event_no")).fillna(0).first()
        )
        store.note(
            chunk_bits=max(
                min((max_event_no - min_event_no + 1) // waves, CHUNK_ROWS).bit_length()
                - 1,
                0,
            )
        )
    chunk_bits = store.notes["chunk_bits"]
    for batch in split_into_batches(events, "event_no", waves, unit=1 << chunk_bits):
        merge_chunks(
            batch.withColumn("chunk_no", F.shiftright("event_no", chunk_bits)), store
        )
    if (
        store.read("merged_chunks").agg(F.sum("n_events")).first()[0] or 0
    ) < events.count():
        raise ValueError(
            "The log has gained events below numbers that were already merged; count it anew."
        )
    return store.read("counts")


def reduce_log_to_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sample of the raw log, proportionally stratified by hour of the day."""
    events = parse_events(read_log_lines(spark, data_dir).drop("file_name"))
    return store_sample(events, "line_no", Store(spark, output_dir))


def stratified_hour_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 1% of the events in each hour of the day."""
    events = _with_hour(read_table(spark, data_dir, "shop_events"))
    return stratified_sample(events, "event_no", ["hour"], SAMPLE_FRACTION, SAMPLE_SEED)


def exact_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 25,000 events from the whole log."""
    return exact_sample(
        read_table(spark, data_dir, "shop_events"), "event_no", SAMPLE_SIZE, SAMPLE_SEED
    )


def early_stop_block_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the log in blocks of a million events, stratified by hour, and stop once 25,000 are sampled."""
    events = _with_hour(read_table(spark, data_dir, "shop_events"))
    sample = block_sample(
        events,
        "event_no",
        ["hour"],
        SAMPLE_FRACTION,
        SAMPLE_SIZE,
        CHUNK_ROWS,
        SAMPLE_SEED,
    )
    return sample.select(*events.drop("hour").columns, "block_no", "hour")
