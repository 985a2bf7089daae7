"""Transformations for keyed time series. A series has one row per key and ``time``, aligned to fixed intervals.

Empty ``keys`` mean a single series. No operator here requires a whole series to fit in one partition.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.arrays import last_elements, collect_ordered
from cartlens.functions.times import FIVE_MINUTES
from cartlens.functions.values import finite_or_null, is_finite
from cartlens.operators.ordering import (
    WindowFrames,
    Ordered,
    by_time,
    group_size,
    forward_fill,
    backward_fill,
    position,
)
from cartlens.operators.scaling import minmax_range, to_unit_range
from cartlens.workspace import materialize

_INTERVALS_PER_CHUNK = 2048
_INTERVALS_PER_TASK = 250_000


def add_series_positions(
    series: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Add the zero-based position in time order, ``pos``, and the series length, ``n_points``."""
    return by_time(series, keys, time).scan(pos=position(), n_points=group_size())


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    count_cols: Sequence[str],
    seconds: int = FIVE_MINUTES,
) -> DataFrame:
    """Add the missing intervals within each series' time range, with zero counts and ``is_filled`` set.

    The intervals are counted up front to choose the partition count. Adaptive query execution sees only the few
    rows that exist before the explode, and would coalesce them into one partition.
    """
    epoch_seconds = F.unix_seconds(time)
    chunk_seconds = seconds * _INTERVALS_PER_CHUNK
    bounds = series.groupBy(*keys).agg(
        F.min(epoch_seconds).alias("_first"), F.max(epoch_seconds).alias("_last")
    )
    n_intervals = (
        bounds.agg(F.sum((F.col("_last") - F.col("_first")) / seconds + 1)).first()[0]
        or 0
    )
    n_partitions = max(
        series.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_intervals / _INTERVALS_PER_TASK),
    )
    chunk_end = F.least(F.col("_start") + (chunk_seconds - seconds), "_last")
    intervals = (
        bounds.withColumn(
            "_start", F.explode(F.sequence("_first", "_last", F.lit(chunk_seconds)))
        )
        .repartition(n_partitions, *keys, "_start")
        .withColumn("_mark", F.explode(F.sequence("_start", chunk_end, F.lit(seconds))))
        .select(*keys, F.timestamp_seconds("_mark").alias(time))
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    # Few rows share an interval, so map-side aggregation would save little and hold a whole file split in memory.
    combined = series.unionByName(intervals, allowMissingColumns=True).repartition(
        n_partitions, *keys, time
    )
    return combined.groupBy(*keys, time).agg(
        *sums, (F.count("*") == 1).alias("is_filled")
    )


def tail(series: DataFrame, keys: Sequence[str], time: str, length: int) -> DataFrame:
    """Return the last ``length`` points of each series; ``from_end`` is 1 for the latest."""
    from_end = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(time)))
    if length <= int(
        series.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold Spark also applies the limit before the shuffle, so no task receives a whole long series.
        return series.withColumn("from_end", from_end).where(
            F.col("from_end") <= length
        )
    from_end = F.col("n_points") - F.col("pos")
    latest = add_series_positions(series, keys, time).where(from_end <= length)
    return latest.select(*series.columns, from_end.cast("int").alias("from_end"))


def with_history(
    series: DataFrame, keys: Sequence[str], time: str, value: str, length: int
) -> DataFrame:
    """Return each point with its min-max scaled ``target`` and a ``history`` of up to ``length`` prior scaled values.

    Also adds ``pos`` and ``n_points``, plus ``series_min`` and ``series_range`` for inverting the scaling. Each time
    block is collected into one array with its lookback values prepended, and histories are sliced from that array.
    """
    block = F.struct(*keys, by_time(series, keys, time).block.alias("_no")).alias(
        "_block"
    )
    blocks = series.groupBy(block).agg(
        collect_ordered(F.struct(time, value), time).alias("_points")
    )
    values = F.col("_points")[value]
    block_context = _compute_block_context(blocks, keys, values, length)
    extended_values = F.concat("_lead", values)
    scaled = blocks.join(block_context, "_block").withColumn(
        "_scaled", F.transform(extended_values, to_unit_range)
    )
    n_preceding = F.size("_lead") + F.col("_place")
    history_length = F.least(n_preceding, F.lit(length))
    return scaled.select("*", F.posexplode("_points").alias("_place", "_point")).select(
        *[f"_block.{key}" for key in keys],
        "_point.*",
        (F.col("_offset") + F.col("_place")).alias("pos"),
        "n_points",
        "series_min",
        "series_range",
        F.slice("_scaled", n_preceding - history_length + 1, history_length).alias(
            "history"
        ),
        F.get("_scaled", n_preceding).alias("target"),
    )


def _compute_block_context(
    blocks: DataFrame, keys: Sequence[str], values: Column, length: int
) -> DataFrame:
    """Compute each block's start offset and lookback values, and the length, minimum and range of its series."""
    frames = WindowFrames([f"_block.{key}" for key in keys], "_block._no")
    series_min = F.min("_least").over(frames.whole())
    series_max = F.max("_greatest").over(frames.whole())
    return blocks.select(
        "_block",
        F.size(values).alias("_size"),
        F.array_min(values).alias("_least"),
        F.array_max(values).alias("_greatest"),
        last_elements(values, length).alias("_tail"),
    ).select(
        "_block",
        (F.sum("_size").over(frames.forwards()) - F.col("_size")).alias("_offset"),
        last_elements(
            F.flatten(F.collect_list("_tail").over(frames.forwards(-length, -1))),
            length,
        ).alias("_lead"),
        F.sum("_size").over(frames.whole()).alias("n_points"),
        series_min.alias("series_min"),
        minmax_range(series_min, series_max).alias("series_range"),
    )


def sliding_sequences(
    series: DataFrame, keys: Sequence[str], time: str, value: str, length: int
) -> DataFrame:
    """Return the points that have a full history, numbered by ``sequence_no`` out of a series' ``n_sequences``."""
    return filter_full_histories(
        with_history(series, keys, time, value, length), length
    )


def filter_full_histories(points: DataFrame, length: int) -> DataFrame:
    """Compute ``sliding_sequences`` from an existing ``with_history`` result."""
    sequence_cols = {
        "sequence_no": F.col("pos") - length,
        "n_sequences": F.col("n_points") - length,
    }
    return points.where(F.col("pos") >= length).withColumns(sequence_cols)


def interpolate(ordered: Ordered, columns: Sequence[str]) -> DataFrame:
    """Linearly interpolate non-finite values by row position, and count the filled values in ``n_repaired``.

    Trailing gaps are forward-filled with the last finite value. Leading gaps stay null.
    """
    numbered = ordered.over(materialize(ordered.scan(_pos=position())))
    finite_points = {
        name: F.when(is_finite(name), F.struct("_pos", F.col(name).alias("value")))
        for name in columns
    }
    with_neighbours = numbered.scan(
        **{
            f"_before_{name}": forward_fill(point)
            for name, point in finite_points.items()
        },
        **{
            f"_after_{name}": backward_fill(point)
            for name, point in finite_points.items()
        },
    )

    def interpolate_column(name: str) -> Column:
        before = F.col(f"_before_{name}")
        after = F.col(f"_after_{name}")
        fraction = F.try_divide(
            F.col("_pos") - before["_pos"], after["_pos"] - before["_pos"]
        )
        interpolated = before["value"] + fraction * (after["value"] - before["value"])
        return F.coalesce(finite_or_null(name), interpolated, before["value"]).alias(
            name
        )

    n_filled = sum(
        (finite_or_null(name).isNull() & F.isnotnull(f"_before_{name}")).cast("int")
        for name in columns
    )
    return with_neighbours.select(
        *[
            interpolate_column(name) if name in columns else name
            for name in ordered.rows.columns
        ],
        n_filled.alias("n_repaired"),
    )


def timeline(**segments: DataFrame) -> DataFrame:
    """Union chart segments into one timeline, labelled by ``segment``. Missing columns are filled with nulls."""
    labelled = [df.withColumn("segment", F.lit(name)) for name, df in segments.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
