"""Ingestion of raw CSV lines into typed event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.text import parse_decimal_number
from cartlens.functions.times import (
    floor_time,
    hour_of_day,
    parse_instant,
    parse_timestamp_ntz,
)
from cartlens.inputs import find_raw_log_dir, read_log_lines
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.operators.selection import take_first_filtered_rows
from cartlens.schema import LOG_COLUMNS
from cartlens.sources.deliveries import split_into_batches
from cartlens.sources.event_log import (
    validate_lines,
    field_texts,
    infer_column_types,
    parse_events,
)
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.sources.text_files import list_new_files, read_numbered_lines

PRICE_SCAN_LIMIT = 5_000_000


def ingest_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Validate and parse the lines in a single pass, and overwrite the ``log`` table.

    The table is partitioned by status: ``event`` holds typed events, and ``rejected`` holds quarantined raw lines.
    """
    validated = validate_lines(lines).withColumn(
        "line", F.when(F.col("status") == "rejected", F.col("line"))
    )
    return store.replace("log", validated, partition_by=["status"])


def read_ingested_events(store: Store) -> DataFrame:
    """Read the typed events written by ``ingest_lines``."""
    return (
        store.read("log")
        .where(F.col("status") == "event")
        .select("line_no", *LOG_COLUMNS)
    )


def read_rejected_lines(store: Store) -> DataFrame:
    """Read the lines quarantined by ``ingest_lines``, with their file name and raw text."""
    return (
        store.read("log")
        .where(F.col("status") == "rejected")
        .select("line_no", "file_name", "line")
    )


def append_files(lines: DataFrame, store: Store) -> None:
    """Append files not yet listed in ``loaded_files`` to ``events``, updating both tables atomically."""
    if "loaded_files" in store:
        lines = null_safe_join(
            lines,
            broadcast_if_small(store.read("loaded_files")),
            ["file_name"],
            "left_anti",
        )
    events = (
        parse_events(lines)
        .withColumnRenamed("line_no", "origin_no")
        .withColumn("origin", F.lit("csv"))
    )
    with store.transaction():
        store.append("events", events)
        store.append(
            "loaded_files",
            lines.groupBy("file_name").agg(F.max("line_no").alias("last_line_no")),
        )


def append_folder(folder: str, store: Store) -> None:
    """Run ``append_files`` on a folder, reading only new files. Line numbers continue from the last loaded line."""
    paths, first_line_no = [folder], 0
    if "loaded_files" in store:
        loaded = store.read("loaded_files")
        paths = list_new_files(store.spark, folder, loaded)
        first_line_no = loaded.agg(F.max("last_line_no") + 1).first()[0]
    if paths:
        append_files(read_numbered_lines(store.spark, paths, first_line_no or 0), store)


def ingest_event_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw log into a typed table, quarantine malformed lines, and return every line with its status."""
    log = ingest_lines(read_log_lines(spark, data_dir), Store(spark, output_dir))
    return log.select("line_no", "status", *LOG_COLUMNS)


def append_new_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Initialise ``events`` from ``shop_events`` if needed, then append each CSV file exactly once."""
    store = Store(spark, output_dir)
    if "events" not in store:
        initial_events = read_table(spark, data_dir, "shop_events").withColumnRenamed(
            "event_no", "origin_no"
        )
        store.replace("events", initial_events.withColumn("origin", F.lit("stored")))
    if folder := find_raw_log_dir(spark, data_dir):
        append_folder(folder, store)
    else:
        for batch in split_into_batches(
            read_log_lines(spark, data_dir), F.xxhash64("file_name"), n_batches
        ):
            append_files(batch, store)
    return store.read("events").select("origin", "origin_no", "file_name", *LOG_COLUMNS)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift."""
    return infer_column_types(read_log_lines(spark, data_dir, numbered=False))


def scan_first_prices(
    spark: SparkSession, data_dir: str, count: int = PRICE_SCAN_LIMIT
) -> DataFrame:
    """Read only the wall-clock timestamp and price from the first ``count`` data lines of the raw log."""
    return take_first_filtered_rows(
        read_log_lines(spark, data_dir), "line_no", count, field_texts
    ).select(
        "line_no",
        parse_timestamp_ntz("event_time").alias("event_time"),
        parse_decimal_number("price").alias("price"),
    )


def parse_event_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse raw event times into instants, wall-clock timestamps, hours of the day and interval starts.

    If ``strict`` is set, unparseable values raise an error.
    """
    raw_times = field_texts(read_log_lines(spark, data_dir)).selectExpr(
        "line_no", "event_time AS time_text"
    )
    instant = parse_instant("time_text", strict)
    wall_clock = parse_timestamp_ntz("time_text")
    parsed = raw_times.withColumns({"event_time": instant, "wall_clock": wall_clock})
    if strict:
        # Parse every timestamp eagerly, since downstream filters or column pruning could skip invalid values.
        parsed.agg(F.count("event_time")).first()
    return parsed.withColumns(
        {"hour": hour_of_day("event_time"), "interval_start": floor_time("event_time")}
    )
