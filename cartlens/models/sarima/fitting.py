"""Fit candidate SARIMA orders to time series. Each (series, order) pair is an independent unit of work.

The caller selects one of two estimators, which is used regardless of series length. Conditional least squares scans
the series once per optimiser iteration. The Whittle estimator aggregates the segment periodograms into a few hundred
frequency bands once and fits every order to those bands, so the cost per fit does not grow with series length.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import collect_ordered
from cartlens.models.sarima import least_squares
from cartlens.models.sarima.estimation import FitResult, fit_spectrum
from cartlens.models.sarima.process import Order, differencing_factors, multiply
from cartlens.models.sarima.segments import Segments
from cartlens.models.tasks import map_rows, spread
from cartlens.operators.joins import null_safe_join
from cartlens.workspace import materialize, release_materialized

_FIT_SCHEMA = (
    "coefficients array<double>, sigma2 double, log_likelihood double, settled boolean"
)
_SUMMARY_SCHEMA = "summary array<double>"

# Bands next to a seasonal harmonic hold one frequency. Further out, each is about 1 / _BAND_GROWTH wider than the last.
_BAND_GROWTH = 12


def fit_orders(
    segments: Segments, orders: Sequence[Order], spectral: bool = False
) -> DataFrame:
    """One row per series and order, numbered by ``candidate_no``: by least squares, or on the ``spectral`` likelihood.

    All orders of a series are judged on the same ``n_used`` points, those after the lookback. A failed fit has null
    ``coefficients``, ``sigma``, ``sigma2``, ``log_likelihood``, ``aic`` and ``settled``. ``start_level`` is the value
    assumed before the first point, or null where the first points are taken as given.
    """
    if max(order.lookback for order in orders) > segments.lookback:
        raise ValueError("The segments carry too little lead-in for these orders.")
    scaled = segments.rescaled()
    is_multi_segment = F.col("n_segments") > 1
    if spectral:
        fits_df = _fit_spectra(scaled.rows, scaled, orders)
    else:
        fits_df = _fit_single_segment_series(
            scaled.rows.where(~is_multi_segment), scaled, orders
        )
        if not segments.rows.where(is_multi_segment).isEmpty():
            fits_df = fits_df.unionByName(
                _fit_multi_segment_series(
                    scaled.rows.where(is_multi_segment), scaled, orders
                )
            )
        fits_df = fits_df.withColumn("start_level", F.lit(None).cast("double"))
    scale = F.col("unit")
    unscaled_columns = {
        "sigma": F.sqrt("sigma2") * scale,
        "sigma2": F.col("sigma2") * scale * scale,
        "log_likelihood": F.col("log_likelihood") - F.col("n_used") * F.log(scale),
        "start_level": F.col("start_level") * scale,
    }
    aic = 2 * (F.size("coefficients") + 1 - F.col("log_likelihood"))
    return materialize(
        fits_df.withColumns(unscaled_columns).withColumn("aic", aic).drop("unit")
    )


def select_best_fits(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest-AIC fit for each series, excluding failed fits and breaking ties by lowest ``candidate_no``."""
    fit_columns = [name for name in fits_df.columns if name not in keys]
    best_fit = F.min_by(F.struct(*fit_columns), F.struct("aic", "candidate_no")).alias(
        "best"
    )
    return (
        fits_df.where(F.isnotnull("aic"))
        .groupBy(*keys)
        .agg(best_fit)
        .where(F.isnotnull("best"))
        .select(*keys, "best.*")
    )


def format_order(order_column: str = "order") -> Column:
    """Format an order column as a string such as ``(2,0,1)(1,0,1)``."""
    return F.format_string(
        "(%d,%d,%d)(%d,%d,%d)", *[F.get(order_column, index) for index in range(6)]
    )


def _with_candidate_orders(df: DataFrame, orders: Sequence[Order]) -> DataFrame:
    orders_array = F.from_json(
        F.lit(str([list(order) for order in orders])), "array<array<int>>"
    )
    return df.select("*", F.posexplode(orders_array).alias("candidate_no", "order"))


def _fit_single_segment_series(
    segments_df: DataFrame, segments: Segments, orders: Sequence[Order]
) -> DataFrame:
    """Fit single-segment series by least squares, running each optimisation entirely within one task."""
    keys, burn_in = segments.keys, segments.lookback
    fits_df = map_rows(
        spread(
            _with_candidate_orders(segments_df.select(*keys, "unit", "values"), orders),
            *keys,
            "candidate_no",
        ),
        lambda order, values: least_squares.fit_segment(
            Order(*order.tolist()), values, burn_in
        ),
        ["order", "values"],
        _FIT_SCHEMA,
    )
    return fits_df.withColumn(
        "n_used", F.greatest(F.size("values") - burn_in, F.lit(0)).cast("bigint")
    ).drop("values")


def _fit_multi_segment_series(
    segments_df: DataFrame, segments: Segments, orders: Sequence[Order]
) -> DataFrame:
    """Fit multi-segment series by least squares, advancing all active optimisations in one job per iteration."""
    keys = segments.keys
    burn_in = segments.lookback
    segments_df = materialize(segments_df)

    def summarise(order, terms, values):
        return (
            least_squares.summarise_segment(
                Order(*order.tolist()), terms, values, burn_in
            ),
        )

    def step_optimiser(order, n_used, evaluations, terms, summaries):
        order = Order(*order.tolist())
        if summaries is not None:
            evaluations = np.append(
                evaluations, least_squares.chain(order, terms, summaries)
            )
        next_terms, fit = least_squares.replay_optimisation(order, n_used, evaluations)
        return evaluations, next_terms, *fit

    def update_state(state_df: DataFrame) -> DataFrame:
        renamed_df = state_df.withColumnsRenamed(
            {"measured": "earlier", "terms": "tried"}
        )
        output_schema = f"measured array<double>, terms array<double>, {_FIT_SCHEMA}"
        input_columns = ["order", "n_used", "earlier", "tried", "summaries"]
        return map_rows(renamed_df, step_optimiser, input_columns, output_schema).drop(
            *input_columns[2:]
        )

    series_df = segments_df.groupBy(*keys, "unit").agg(
        F.sum(F.size("values") - burn_in).alias("n_used")
    )
    initial_state = {
        "measured": F.array(),
        "terms": F.lit(None),
        "summaries": F.lit(None),
    }
    initial_df = series_df.withColumns(
        {name: value.cast("array<double>") for name, value in initial_state.items()}
    )
    state_df = materialize(update_state(_with_candidate_orders(initial_df, orders)))
    while not (
        active_df := state_df.where(F.isnotnull("terms")).drop(*FitResult._fields)
    ).isEmpty():
        summaries_df = map_rows(
            null_safe_join(segments_df, active_df, ["unit", *keys]),
            summarise,
            ["order", "terms", "values"],
            _SUMMARY_SCHEMA,
        )
        ordered_summaries = F.flatten(collect_ordered("summary", "segment_no")).alias(
            "summaries"
        )
        updated_df = update_state(
            summaries_df.groupBy(active_df.columns).agg(ordered_summaries)
        )
        previous_df, state_df = state_df, materialize(
            state_df.where(F.isnull("terms")).union(updated_df).hint("rebalance")
        )
        release_materialized(previous_df)
    release_materialized(segments_df)
    return state_df.drop("measured", "terms")


def _fit_spectra(
    segments_df: DataFrame, segments: Segments, orders: Sequence[Order]
) -> DataFrame:
    differencing = F.array(
        *[
            F.get("order", Order._fields.index(name))
            for name in ("d", "seasonal_d", "season")
        ]
    )
    spectra_df = _pool_spectra(
        segments_df, segments, sorted({(o.d, o.seasonal_d, o.season) for o in orders})
    )
    candidates_df = _with_candidate_orders(spectra_df, orders).where(
        differencing == F.col("differencing")
    )
    band_columns = ["bands.frequency", "bands.count", "bands.power"]
    fits_df = map_rows(
        spread(candidates_df, *segments.keys, "candidate_no"),
        lambda order, *spectrum: fit_spectrum(Order(*order.tolist()), *spectrum),
        ["order", *band_columns],
        _FIT_SCHEMA,
    )
    return fits_df.drop("bands", "differencing")


def _pool_spectra(
    segments_df: DataFrame,
    segments: Segments,
    diff_orders: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Aggregate segment periodograms into frequency ``bands`` for each series and differencing order."""
    lookback = segments.lookback
    length = segments.length
    group_keys = [*segments.keys, "unit", "differencing"]
    segment_mean = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x) / F.size(
        "values"
    )
    input_df = segments_df.withColumn(
        "start_level", F.when(F.col("segment_no") == 0, segment_mean)
    )
    input_df = input_df.withColumn(
        "differencing",
        F.explode(F.lit([list(diff_order) for diff_order in diff_orders])),
    )
    band_sums_df = map_rows(
        input_df,
        lambda values, diff_order: _compute_band_sums(
            multiply(values, differencing_factors(*diff_order))[lookback:],
            diff_order[-1],
            length,
        ),
        ["values", "differencing"],
        "band array<bigint>, count array<double>, frequency array<double>, power array<double>",
    )
    count = F.sum("count")
    means = F.struct(
        count.alias("count"),
        *[(F.sum(name) / count).alias(name) for name in ("frequency", "power")],
    )
    return (
        band_sums_df.select(
            *group_keys,
            "start_level",
            F.inline(F.arrays_zip("band", "count", "frequency", "power")),
        )
        .groupBy(*group_keys, "band")
        .agg(means.alias("means"), F.max("start_level").alias("start_level"))
        .groupBy(*group_keys)
        .agg(
            collect_ordered("means", "band").alias("bands"),
            F.sum("means.count").cast("bigint").alias("n_used"),
            F.max("start_level").alias("start_level"),
        )
    )


def _compute_band_sums(
    values: np.ndarray, season: int, resolution: int
) -> tuple[np.ndarray, ...]:
    """Return a segment's band IDs with each band's frequency count, angular frequency sum and power sum."""
    if not len(values):
        return [], [], [], []
    frequencies = np.fft.rfftfreq(len(values))
    counts = np.where(
        (frequencies == 0) | np.isclose(frequencies, 0.5, rtol=1e-12), 1.0, 2.0
    )
    powers = np.abs(np.fft.rfft(values)) ** 2 / len(values)
    harmonic = np.rint(frequencies * season)
    offset = np.round((frequencies - harmonic / season) * resolution, 6)
    band_offset = np.sign(offset) * np.ceil(
        _BAND_GROWTH * np.arcsinh(np.abs(offset) / _BAND_GROWTH)
    )
    bands, band_indices = np.unique(
        (harmonic * resolution + band_offset).astype(np.int64), return_inverse=True
    )
    return bands, *[
        np.bincount(band_indices, counts * quantity)
        for quantity in (1, 2 * np.pi * frequencies, powers)
    ]
