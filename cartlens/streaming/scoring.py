"""Streaming inference with saved models. The caller loads each model once, and every micro-batch reuses it."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.arrays import last_elements, collect_ordered
from cartlens.functions.times import DAY, floor_time, add_intervals
from cartlens.models.classifier import PurchaseClassifier
from cartlens.models.lstm.forecasting import predict_next
from cartlens.models.lstm.network import HISTORY
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.operators.rollups import aggregate_shop_purchases
from cartlens.operators.scaling import minmax_range, to_unit_range
from cartlens.sources.requests import deduplicate_requests
from cartlens.sources.store import Store
from cartlens.streaming.sink import write_stream
from cartlens.workspace import materialize, release_materialized

CHUNK_KEYS = ("shop_id", "chunk_no", "interval_start")


def start_response_stream(
    requests: DataFrame,
    classifier: PurchaseClassifier,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row per request to ``responses``, deduplicating redeliveries no matter how late they arrive.

    The stream is stateless. Each batch is anti-joined against the stored responses, reading only its ID range.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_requests = deduplicate_requests(batch_df)
        if "responses" in store:
            in_range = F.col("request_id").between(
                *batch_df.agg(F.min("request_id"), F.max("request_id")).first()
            )
            new_requests = new_requests.join(
                store.read("responses").where(in_range), "request_id", "left_anti"
            )
        store.append("responses", classifier.answer(new_requests))

    return write_stream(requests, "append", store, process_batch, every)


def start_purchase_forecast_stream(
    partial_counts: DataFrame,
    weights: np.ndarray,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each shop's forecast into ``predictions`` as its partial counts arrive, in any order.

    The stream is stateless: ``chunks`` stores the deduplicated partial counts. Late data can change a series' min
    and max, and therefore its scaling. To avoid a full scan, only the days affected by a batch are re-aggregated
    into ``days``, and predictions are computed from that table.
    """
    day = floor_time("interval_start", DAY).alias("day")

    def process_batch(batch_df: DataFrame) -> None:
        chunks = batch_df.select(*CHUNK_KEYS, "n_purchase").dropDuplicates(
            list(CHUNK_KEYS)
        )
        shop_days = materialize(
            store.upsert("chunks", chunks, CHUNK_KEYS).select("shop_id", day).distinct()
        )
        affected = broadcast_if_small(shop_days)
        first_day = F.timestamp_seconds(
            F.lit(affected.agg(F.min(F.unix_seconds("day"))).first()[0]).cast("bigint")
        )
        recent = aggregate_shop_purchases(
            store.read("chunks").where(F.col("interval_start") >= first_day)
        ).select("*", day)
        store.upsert(
            "days",
            _aggregate_daily_stats(
                null_safe_join(recent, affected, affected.columns, "left_semi")
            ),
            affected.columns,
        )
        daily_stats = null_safe_join(
            store.read("days"), affected.select("shop_id"), ["shop_id"], "left_semi"
        )
        store.upsert(
            "predictions", _predict_from_daily_stats(daily_stats, weights), ["shop_id"]
        )
        release_materialized(shop_days)

    return write_stream(partial_counts, "append", store, process_batch, every)


def _aggregate_daily_stats(series: DataFrame) -> DataFrame:
    return series.groupBy("shop_id", "day").agg(
        F.count("*").alias("n_points"),
        F.min("n_purchase").alias("least"),
        F.max("n_purchase").alias("greatest"),
        F.max("interval_start").alias("latest"),
        last_elements(collect_ordered("n_purchase", "interval_start"), HISTORY).alias(
            "tail"
        ),
    )


def _predict_from_daily_stats(daily_stats: DataFrame, weights: np.ndarray) -> DataFrame:
    # Every stored day has at least one point, so the latest HISTORY days contain the latest HISTORY points.
    is_recent = (
        F.row_number().over(Window.partitionBy("shop_id").orderBy(F.desc("day")))
        <= HISTORY
    )
    recent_tails = daily_stats.withColumn(
        "recent", F.when(is_recent, F.struct("day", "tail"))
    )
    shop_stats = recent_tails.groupBy("shop_id").agg(
        F.sum("n_points").alias("n_points"),
        add_intervals(F.max("latest"), F.lit(1)).alias("next_interval"),
        F.min("least").alias("series_min"),
        minmax_range(F.min("least"), F.max("greatest")).alias("series_range"),
        F.flatten(F.sort_array(F.collect_list("recent"))["tail"]).alias("tails"),
    )
    padded = F.concat(F.array_repeat(F.lit(0), HISTORY), "tails")
    history = F.transform(last_elements(padded, HISTORY), to_unit_range)
    scored_df = predict_next(shop_stats.withColumn("history", history), weights)
    prediction = F.when(F.col("n_points") >= HISTORY, F.col("predicted"))
    return scored_df.select(
        "shop_id", "n_points", "next_interval", prediction.alias("predicted_purchases")
    )
