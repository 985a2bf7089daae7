"""Data quality checks and cleaning for the typed event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import hour_of_day
from cartlens.operators.cleaning import (
    unpivot_missing_counts,
    count_missing,
    count_duplicates,
    fill_unknown,
    flag_duplicates,
    aggregate_missing_counts,
)
from cartlens.operators.ordering import number_rows
from cartlens.schema import CATEGORICAL_COLUMNS, LOG_COLUMNS
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.workspace import materialize


def first_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first events in arrival order."""
    return read_table(spark, data_dir, "shop_events").orderBy("event_no").limit(count)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each log column."""
    return count_missing(read_table(spark, data_dir, "shop_events"), LOG_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that duplicate an earlier event across all log columns."""
    return count_duplicates(read_table(spark, data_dir, "shop_events"), LOG_COLUMNS)


def event_time_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers in event time order, with null timestamps last."""
    event_times = read_table(spark, data_dir, "shop_events").select(
        "event_no", "event_time"
    )
    return number_rows(
        event_times, [], F.asc_nulls_last("event_time"), "event_no"
    ).drop("n_points")


def clean_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log with missing categoricals filled and duplicates flagged, plus reports on both. Keeps all rows."""
    store = Store(spark, output_dir)
    events = read_table(spark, data_dir, "shop_events")
    flagged = fill_unknown(flag_duplicates(events, LOG_COLUMNS, "event_no"))
    with store.transaction():
        hour = hour_of_day("event_time").alias("hour")
        cleaned = store.replace(
            "events", flagged.select(*events.columns, hour, "is_repeat")
        )
        totals = materialize(
            aggregate_missing_counts(
                cleaned, LOG_COLUMNS, F.count_if("is_repeat").alias("n_repeats")
            )
        )
        if any(totals.select(*CATEGORICAL_COLUMNS).first()):
            raise ValueError("Brands or categories are still missing after filling.")
        store.replace_all(
            missing_before=count_missing(events, LOG_COLUMNS),
            missing_after=unpivot_missing_counts(totals, LOG_COLUMNS),
            repeats=totals.select("n_rows", "n_repeats"),
        )
    return cleaned
