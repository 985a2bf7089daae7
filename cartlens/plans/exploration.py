"""Tables for the exploratory data analysis report. A missing brand or category is ranked as the unknown level."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import hour_of_day, to_utc_timestamp_ntz
from cartlens.functions.values import purchase_label
from cartlens.operators.cleaning import fill_unknown
from cartlens.operators.distributions import density_curve, histogram
from cartlens.operators.frequencies import (
    describe_text,
    keep_top_values,
    rank_by_frequency,
    top_values,
    value_counts,
)
from cartlens.operators.joins import null_safe_join
from cartlens.operators.ordering import WindowFrames
from cartlens.operators.quantiles import (
    compute_box_stats,
    describe_numeric_columns,
    find_outliers,
)
from cartlens.operators.sketches import (
    approx_distinct,
    approx_quartiles,
    approx_top_values,
)
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.workspace import materialize

# Number of brands or categories per chart, and the resolution of the price distribution plots.
TOP_N = 10
PRICE_BINS = 50
DENSITY_POINTS = 200

TEXT_COLUMNS = ("event_type", "category_code", "brand", "user_session")


def _read_filled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events, fill missing brands and categories, and add ``hour`` and ``n_events``.

    The chart helpers weight rows by ``n_events``, so they accept individual events or pre-aggregated counts.
    """
    events = fill_unknown(read_table(spark, data_dir, "shop_events"))
    return events.withColumns({"hour": hour_of_day("event_time"), "n_events": F.lit(1)})


def _rename_count_to_n_prices(summary: DataFrame) -> DataFrame:
    return summary.withColumnRenamed("n_values", "n_prices")


def _price_histogram(events: DataFrame) -> DataFrame:
    return _rename_count_to_n_prices(
        histogram(events, "price", PRICE_BINS, weight="n_events")
    )


def _price_density(events: DataFrame) -> DataFrame:
    return density_curve(events, "price", DENSITY_POINTS, PRICE_BINS, "n_events")


def _box_stats_by_event_type(events: DataFrame) -> DataFrame:
    return _rename_count_to_n_prices(
        compute_box_stats(events, "price", ["event_type"], "n_events")
    )


def _box_stats_by_top_brand(events: DataFrame) -> DataFrame:
    return _rename_count_to_n_prices(
        compute_box_stats(
            keep_top_values(events, "brand", TOP_N, "n_events"),
            "price",
            ["brand"],
            "n_events",
        )
    )


def _aggregate_event_counts(events: DataFrame, *group_columns: str) -> DataFrame:
    return materialize(
        events.groupBy(*group_columns).agg(F.sum("n_events").alias("n_events"))
    )


def _count_types_by_category(events: DataFrame) -> DataFrame:
    counts = _aggregate_event_counts(events, "event_type", "category_code")
    type_ranks = rank_by_frequency(counts, "event_type", "n_events").select(
        "event_type", F.col("place").alias("type_place")
    )
    top_counts = null_safe_join(
        keep_top_values(counts, "category_code", TOP_N, "n_events"),
        type_ranks,
        ["event_type"],
    )
    return top_counts.select(
        *counts.columns, "type_place", F.col("place").alias("category_place")
    )


def _build_frequency_charts(event_counts: DataFrame, events: DataFrame) -> DataFrame:
    hourly_counts = value_counts(events, ["hour"]).withColumn(
        "place", F.row_number().over(WindowFrames([], "hour").ordered())
    )
    charts = {
        "event_type": rank_by_frequency(event_counts, "event_type", "n_events"),
        "hour": hourly_counts.withColumn("hour", F.col("hour").cast("string")),
        "top_category": top_values(event_counts, "category_code", TOP_N, "n_events"),
        "top_brand": top_values(event_counts, "brand", TOP_N, "n_events"),
    }
    chart_dfs = [df.select(F.lit(name), "*") for name, df in charts.items()]
    return reduce(DataFrame.union, chart_dfs).toDF("chart", "item", "n_events", "place")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column with exact quartiles. Times are epoch seconds with a null standard deviation."""
    columns = {
        name: name for name in ("product_id", "category_id", "price", "user_id", "hour")
    }
    summary = describe_numeric_columns(
        _read_filled_events(spark, data_dir),
        columns | {"event_time": F.unix_micros("event_time") / 1e6},
    )
    return summary.withColumn(
        "deviation", F.when(F.col("column_name") != "event_time", F.col("deviation"))
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each categorical column."""
    return describe_text(_read_filled_events(spark, data_dir), TEXT_COLUMNS)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and report the class balance of the purchase label."""
    type_counts = _aggregate_event_counts(
        _read_filled_events(spark, data_dir), "event_type"
    ).withColumn("label", purchase_label())
    totals = type_counts.agg(
        F.sum("n_events"), F.sum(F.col("n_events") * F.col("label"))
    ).toDF("n_rows", "n_purchases")
    n_in_class = F.when(F.col("label") == 1, F.col("n_purchases")).otherwise(
        F.col("n_rows") - F.col("n_purchases")
    )
    return null_safe_join(type_counts.dropna(), totals, []).select(
        *type_counts.columns,
        n_in_class.alias("n_in_class"),
        (n_in_class / F.col("n_rows")).alias("class_share")
    )


def top_brand_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the ten most frequent brands."""
    filtered_events = keep_top_values(
        _read_filled_events(spark, data_dir), "brand", TOP_N
    )
    return filtered_events.select(
        "event_no", "brand", F.col("place").alias("brand_place"), "event_type", "price"
    )


def events_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event type within the ten most frequent categories."""
    return _count_types_by_category(_read_filled_events(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 50 equal-width bins."""
    return _price_histogram(_read_filled_events(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) that overlays the price histogram."""
    return _price_density(_read_filled_events(spark, data_dir))


def price_box_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for each event type."""
    return _box_stats_by_event_type(_read_filled_events(spark, data_dir))


def price_box_by_top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for each of the ten most frequent brands."""
    return _box_stats_by_top_brand(_read_filled_events(spark, data_dir))


def price_outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose price falls outside the IQR fences for their event type."""
    return find_outliers(
        _read_filled_events(spark, data_dir).select("event_no", "event_type", "price"),
        "price",
        ["event_type"],
    )


def explore_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all report tables and return the data for the four frequency charts. Most tables reuse one aggregation."""
    store = Store(spark, output_dir)
    events = _read_filled_events(spark, data_dir)
    event_counts = _aggregate_event_counts(
        events, "event_type", "category_code", "brand", "price"
    )
    store.replace_all(
        numeric_summary=lambda: describe_numeric(spark, data_dir),
        categorical_summary=lambda: describe_categorical(spark, data_dir),
        frequencies=lambda: _build_frequency_charts(event_counts, events),
        price_histogram=lambda: _price_histogram(event_counts),
        price_density=lambda: _price_density(event_counts),
        types_by_top_category=lambda: _count_types_by_category(event_counts),
        price_by_event_type=lambda: _box_stats_by_event_type(event_counts),
        price_by_top_brand=lambda: _box_stats_by_top_brand(event_counts),
    )
    return store.read("frequencies")


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles for each brand without sorting."""
    return _rename_count_to_n_prices(
        approx_quartiles(_read_filled_events(spark, data_dir), "price", ["brand"])
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sessions, users, products, brands and categories, per UTC day and overall."""
    columns = ("user_session", "user_id", "product_id", "brand", "category_code")
    return approx_distinct(
        _read_filled_events(spark, data_dir),
        columns,
        to_utc_timestamp_ntz("event_time").cast("date"),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent brands, categories and products in bounded memory."""
    return approx_top_values(
        _read_filled_events(spark, data_dir),
        ("brand", "category_code", "product_id"),
        TOP_N,
    )
