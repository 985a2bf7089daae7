"""One-step and multi-step forecasts from fitted SARIMA models.

``models_df`` has one row per series with its ``order``, ``coefficients``, ``sigma`` and ``start_level``.
Each residual depends linearly on all earlier residuals. Each segment is therefore first filtered with zero initial
residuals. The trailing residuals are then propagated across segment boundaries, and each segment is filtered again
from the correct initial state. The result is exact, and no task needs more than one segment at a time.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.functions.values import ColumnLike, as_column
from cartlens.models.sarima.process import (
    degree,
    compute_lag_contribution,
    latest,
    multiply,
    continue_inverse_filter,
    build_ar_ma_factors,
)
from cartlens.models.sarima.segments import Segments
from cartlens.models.tasks import map_rows, spread
from cartlens.operators.joins import null_safe_join

# Standard normal quantile for a two-sided 95% interval.
Z_95 = 1.959964
STRETCH_STEPS = 1 << 16

_MODEL_COLUMNS = ("order", "coefficients")


def forecast_one_step(segments: Segments, models_df: DataFrame) -> DataFrame:
    """Return the one-step-ahead ``forecast`` for each ``pos`` after the lookback, given the preceding observations."""
    lookback = segments.lookback

    def forecast_segment(order, coefficients, values, start_level, initial_residuals):
        residuals = _compute_residuals(
            order,
            coefficients,
            _pad_lookback(values, start_level, lookback),
            initial_residuals,
            lookback,
        )
        return (values[lookback:] - latest(len(values[lookback:]), residuals),)

    input_columns = [*_MODEL_COLUMNS, "values", "start_level", "carried"]
    forecasts_df = map_rows(
        _with_carried_errors(segments, models_df),
        forecast_segment,
        input_columns,
        "forecasts array<double>",
    )
    points_df = forecasts_df.select(
        *segments.keys, "segment_no", F.posexplode("forecasts").alias("pos", "forecast")
    )
    return points_df.withColumn(
        "pos", F.col("segment_no") * segments.length + lookback + F.col("pos")
    ).drop("segment_no")


def forecast_ahead(
    segments: Segments, models_df: DataFrame, steps: ColumnLike
) -> DataFrame:
    """Return ``forecast``, ``lower_bound`` and ``upper_bound`` for each 1-based ``step`` past the end of a series.

    ``steps`` may reference columns of ``models_df``. Long horizons are split into chunks computed in parallel.
    """
    lookback = segments.lookback
    chunk_size = STRETCH_STEPS

    def compute_final_state(
        order, coefficients, values, start_level, initial_residuals
    ):
        ar, ma = build_ar_ma_factors(order, coefficients)
        values = _pad_lookback(values, start_level, lookback)
        return latest(degree(ar), values), latest(
            degree(ma),
            _compute_residuals(
                order, coefficients, values, initial_residuals, lookback
            ),
        )

    last_segments_df = _with_carried_errors(segments, models_df).where(
        F.col("segment_no") == F.col("n_segments") - 1
    )
    input_columns = [*_MODEL_COLUMNS, "values", "start_level", "carried"]
    origins_df = map_rows(
        last_segments_df,
        compute_final_state,
        input_columns,
        "past_values array<double>, past_errors array<double>",
    )
    chunks_df = (
        origins_df.withColumn("steps", as_column(steps).cast("bigint"))
        .where(F.col("steps") > 0)
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), F.col("steps") - 1, F.lit(chunk_size))),
        )
    )
    forecasts_df = map_rows(
        spread(chunks_df, *segments.keys, "skipped"),
        lambda *args: _extrapolate(*args, chunk_size),
        [
            *_MODEL_COLUMNS,
            "past_values",
            "past_errors",
            F.least("steps", F.col("skipped") + chunk_size),
        ],
        "forecast array<double>, effect array<double>",
    )
    points_df = forecasts_df.select(
        *segments.keys,
        "sigma",
        "skipped",
        F.posexplode(F.arrays_zip("forecast", "effect")),
    )
    forecast = F.col("col.forecast")
    half_width = Z_95 * F.col("sigma") * F.sqrt("col.effect")
    return points_df.select(
        *segments.keys,
        (F.col("skipped") + F.col("pos") + 1).alias("step"),
        forecast,
        (forecast - half_width).alias("lower_bound"),
        (forecast + half_width).alias("upper_bound"),
    )


def _pad_lookback(
    values: np.ndarray, start_level: float | None, lookback: int
) -> np.ndarray:
    return (
        values
        if start_level is None
        else np.append(np.full(lookback, start_level), values)
    )


def _compute_residuals(
    order,
    coefficients,
    values: np.ndarray,
    initial_residuals: np.ndarray | None,
    lookback: int,
) -> np.ndarray:
    ar, ma = build_ar_ma_factors(order, coefficients)
    return continue_inverse_filter(
        np.zeros(0) if initial_residuals is None else initial_residuals,
        ma,
        multiply(values, ar)[lookback:],
    )


def _with_carried_errors(segments: Segments, models_df: DataFrame) -> DataFrame:
    """Join each segment to its model and initial residuals (``carried``). Only segment 0 keeps ``start_level``."""
    keys = segments.keys
    lookback = segments.lookback
    length = segments.length
    joined_df = null_safe_join(segments.rows, models_df, keys).where(
        F.isnotnull("coefficients")
    )
    joined_df = joined_df.withColumn(
        "start_level", F.when(F.col("segment_no") == 0, F.col("start_level"))
    )
    has_next_segment = F.col("segment_no") < F.col("n_segments") - 1
    if segments.rows.where(has_next_segment).isEmpty():
        return joined_df.withColumn("carried", F.lit(None).cast("array<double>"))

    def compute_local_tail(order, coefficients, values, start_level):
        residuals = _compute_residuals(
            order,
            coefficients,
            _pad_lookback(values, start_level, lookback),
            None,
            lookback,
        )
        return (latest(degree(build_ar_ma_factors(order, coefficients)[1]), residuals),)

    def propagate_tails(order, coefficients, local_tails, n_tails):
        ma = build_ar_ma_factors(order, coefficients)[1]
        ma_degree = degree(ma)
        transition = continue_inverse_filter(
            np.eye(ma_degree), ma, np.zeros((ma_degree, length))
        )[:, length - ma_degree :]
        tails = local_tails.reshape(n_tails, ma_degree).copy()
        for previous, current in zip(tails, tails[1:]):
            current += previous @ transition
        return (list(tails),)

    tails_df = (
        map_rows(
            joined_df.where(has_next_segment),
            compute_local_tail,
            [*_MODEL_COLUMNS, "values", "start_level"],
            "own_end array<double>",
        )
        .groupBy(*keys, *_MODEL_COLUMNS)
        .agg(
            F.flatten(collect_ordered("own_end", "segment_no")).alias("own_ends"),
            F.count("*").alias("n_ends"),
        )
    )
    propagated_df = map_rows(
        tails_df,
        propagate_tails,
        [*_MODEL_COLUMNS, "own_ends", "n_ends"],
        "ends array<array<double>>",
    )
    initial_residuals_df = propagated_df.select(
        *keys, F.posexplode("ends").alias("segment_no", "carried")
    )
    return null_safe_join(
        joined_df,
        initial_residuals_df.withColumn("segment_no", F.col("segment_no") + 1),
        [*keys, "segment_no"],
        "left",
    )


def _extrapolate(
    order, coefficients, past_values, past_residuals, horizon: int, chunk_size: int
):
    """Return the forecasts and cumulative squared impulse response for the chunk ending at ``horizon``.

    Each chunk after the first is linear in the previous chunk's trailing values. Intermediate chunks are therefore
    skipped using two small matrices: one advances the state, and the other gives the chunk's sum of squares.
    """
    ar, ma = build_ar_ma_factors(order, coefficients)
    state = np.stack([past_values, np.zeros_like(past_values)])
    length = min(chunk_size, horizon)
    chunk = continue_inverse_filter(
        state,
        ar,
        np.stack(
            [
                compute_lag_contribution(past_residuals, ma, length),
                multiply(np.eye(1, length)[0], ma),
            ]
        ),
    )
    if horizon <= chunk_size:
        return chunk[0], np.cumsum(chunk[1] ** 2)
    state = np.hstack([state, chunk])[:, chunk_size:]
    sum_squares = chunk[1] @ chunk[1]
    identity = np.eye(len(past_values))
    responses = continue_inverse_filter(
        identity, ar, np.zeros((len(identity), chunk_size))
    )
    transition = np.hstack([identity, responses])[:, chunk_size:]
    r_factor = np.linalg.qr(responses.T, "r")
    for _ in range((horizon - 1) // chunk_size - 1):
        state, sum_squares = state @ transition, sum_squares + np.sum(
            (r_factor @ state[1]) ** 2
        )
    chunk = state @ responses[:, : (horizon - 1) % chunk_size + 1]
    return chunk[0], sum_squares + np.cumsum(chunk[1] ** 2)
