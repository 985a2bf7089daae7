"""Forecasting mean prices with seasonal ARIMA models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.times import HOUR, add_intervals, to_utc_timestamp_ntz
from cartlens.functions.values import finite_or_null
from cartlens.models.sarima.fitting import select_best_fits, fit_orders, format_order
from cartlens.models.sarima.forecasting import forecast_ahead
from cartlens.models.sarima.holdout import (
    forecast_held_out,
    held_out,
    training_length,
    build_training_segments,
)
from cartlens.models.sarima.process import Order, order_grid
from cartlens.models.sarima.segments import Segments, split_into_segments
from cartlens.operators.forecast_metrics import compute_error_metrics
from cartlens.operators.joins import null_safe_join
from cartlens.operators.ordering import by_position, number_rows
from cartlens.operators.rollups import aggregate_hourly_category_prices, mean_prices
from cartlens.operators.series import interpolate, add_series_positions, timeline
from cartlens.schema import FORECAST_COLUMNS
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.workspace import materialize, create_small_dataframe

# The default SARIMA order, (2,0,1)(1,0,1) with a seasonal period of 12, and its coefficient names.
DEFAULT_SARIMA_ORDER = Order(2, 0, 1, 1, 0, 1)
COEFFICIENTS = ("ar1", "ar2", "ma1", "sar1", "sma1")

CATEGORY_KEYS = ("category_code",)

# Minimum series lengths for forecasting and fitting, and the minimum spread of values for fitting.
MIN_FORECAST_POINTS = 75
MIN_FIT_POINTS = 60
MIN_SPREAD = 1e-6


def _build_mean_price_series(events: DataFrame) -> DataFrame:
    means = (
        mean_prices(events)
        .select(to_utc_timestamp_ntz("event_time"), "mean_price")
        .toDF("event_time", "actual")
    )
    return number_rows(means, [], "event_time")


def store_price_forecast(
    events: DataFrame, store: Store, orders: Sequence[Order] = (DEFAULT_SARIMA_ORDER,)
) -> DataFrame:
    """Forecast the last 20% of the mean price series using the order that best fits the first 80%.

    Writes the ``model``, ``forecast``, ``errors`` and ``timeline`` tables.
    """
    series = _build_mean_price_series(events).where(
        F.col("n_points") >= MIN_FORECAST_POINTS
    )
    segments = build_training_segments(series, [], "actual", orders, prefer_whole=False)
    model = select_best_fits(fit_orders(segments, orders, spectral=True), [])
    columns = ("event_time", "step", "actual", *FORECAST_COLUMNS)
    predictions = materialize(
        forecast_held_out(series, segments, model).select(*columns)
    )
    if not predictions.where(
        F.greatest(*[finite_or_null(name).isNull() for name in FORECAST_COLUMNS])
    ).isEmpty():
        predictions = interpolate(
            by_position(predictions, [], "step"), FORECAST_COLUMNS
        ).drop("n_repaired")

    def select_timeline_columns(
        df: DataFrame, price_column: str, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            "event_time", F.col(price_column).alias("price"), *extra_columns
        )

    with store.transaction():
        forecast = store.replace("forecast", predictions)
        store.replace_all(
            model=model,
            errors=compute_error_metrics(forecast),
            timeline=timeline(
                train=select_timeline_columns(
                    series.where(F.col("pos") < training_length()), "actual"
                ),
                test=select_timeline_columns(held_out(series), "actual"),
                forecast=select_timeline_columns(forecast, *FORECAST_COLUMNS),
            ),
        )
    return forecast


def forecast_mean_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the first 80% of the per-timestamp mean prices and forecast the rest with 95% prediction intervals."""
    return store_price_forecast(
        read_table(spark, data_dir, "shop_events"), Store(spark, output_dir)
    )


def forecast_price_with_best_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_order: int = 2,
) -> DataFrame:
    """Forecast the mean price with the best order (of 729 by default), selected by AIC on the training set only."""
    events = read_table(spark, data_dir, "shop_events")
    return store_price_forecast(events, Store(spark, output_dir), order_grid(max_order))


def search_price_model_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_order: int = 2,
) -> DataFrame:
    """Run a grid search over SARIMA orders (729 by default) on the mean price series.

    Writes the ``candidates`` table and records the best order by AIC as ``winner`` in the store's metadata.
    """
    store = Store(spark, output_dir)
    orders = order_grid(max_order)
    series = _build_mean_price_series(read_table(spark, data_dir, "shop_events"))
    segments = split_into_segments(
        series,
        [],
        "actual",
        max(order.lookback for order in orders),
        prefer_whole=False,
    )
    fits = fit_orders(segments, orders, spectral=True)
    best_fit = (
        select_best_fits(fits, [])
        .select("candidate_no", format_order().alias("order"), "aic")
        .first()
    )

    columns = ["candidate_no", *Order._fields[:6], "n_params"]
    grid_rows = [
        (candidate_no, *order[:6], sum(order.sizes) + 1)
        for candidate_no, order in enumerate(orders)
    ]
    grid = create_small_dataframe(
        spark, grid_rows, ", ".join(f"{name} int" for name in columns)
    )
    is_best = (
        F.col("candidate_no") == best_fit.candidate_no if best_fit else F.lit(False)
    )
    candidates = (
        grid.join(fits, "candidate_no", "left")
        .fillna(0, ["n_used"])
        .withColumn("is_best", is_best)
    )
    with store.transaction():
        store.note(winner=best_fit.asDict() if best_fit else None)
        return store.replace(
            "candidates",
            candidates.select(*columns, "n_used", "log_likelihood", "aic", "is_best"),
        )


def _load_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        aggregate_hourly_category_prices(read_table(spark, data_dir, "shop_events"))
    )


def _segment_hourly_prices(hourly_prices: DataFrame) -> Segments:
    return split_into_segments(
        add_series_positions(hourly_prices, CATEGORY_KEYS, "hour_start"),
        CATEGORY_KEYS,
        "mean_price",
        DEFAULT_SARIMA_ORDER.lookback,
    )


def _read_sarima_models(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_table(spark, model_dir, "sarima_models").select(
        *CATEGORY_KEYS,
        F.lit(list(DEFAULT_SARIMA_ORDER)).alias("order"),
        F.array(*COEFFICIENTS).alias("coefficients"),
        F.sqrt("sigma2").alias("sigma"),
        F.lit(0.0).alias("start_level"),
    )


def sarima_fit_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the default model to each category's hourly mean price, and write the ``sarima_models`` table.

    ``status`` is ``fitted`` or the reason there is no fit: ``too_short``, ``constant``, or ``failed`` if a mean is
    infinite. The ``fits`` table also records whether each optimisation converged.
    """
    store = Store(spark, output_dir)
    segments = _segment_hourly_prices(_load_hourly_prices(spark, data_dir))
    skip_reason = F.when(F.col("n_points") < MIN_FIT_POINTS, "too_short").when(
        F.col("spread") < MIN_SPREAD, "constant"
    )
    fits = fit_orders(
        segments.only(segments.extents().where(skip_reason.isNull())),
        [DEFAULT_SARIMA_ORDER],
    )
    report = null_safe_join(segments.extents(), fits, CATEGORY_KEYS, "left").select(
        *CATEGORY_KEYS,
        "n_points",
        skip_reason.when(F.isnull("sigma2"), "failed")
        .otherwise("fitted")
        .alias("status"),
        *[
            F.get("coefficients", index).alias(name)
            for index, name in enumerate(COEFFICIENTS)
        ],
        "sigma2",
        "settled",
    )
    with store.transaction():
        stored_fits = store.replace("fits", report)
        store.replace(
            "sarima_models",
            stored_fits.select(*CATEGORY_KEYS, *COEFFICIENTS, "sigma2").dropna(),
        )
    return stored_fits.drop("settled")


def stored_sarima_forecast(
    spark: SparkSession, data_dir: str, hours: int = 24, model_dir: str | None = None
) -> DataFrame:
    """Forecast each category's hourly mean price ``hours`` ahead from its stored model, with 95% prediction intervals."""
    hourly_prices = _load_hourly_prices(spark, data_dir)
    forecasts = forecast_ahead(
        _segment_hourly_prices(hourly_prices),
        _read_sarima_models(spark, model_dir or data_dir),
        F.lit(hours),
    )
    last_hours = hourly_prices.groupBy(*CATEGORY_KEYS).agg(
        F.max("hour_start").alias("last_hour")
    )
    return null_safe_join(forecasts, last_hours, CATEGORY_KEYS).select(
        *CATEGORY_KEYS,
        F.col("step").cast("int"),
        add_intervals("last_hour", "step", HOUR).alias("hour_start"),
        *FORECAST_COLUMNS,
    )


def sarima_fit_then_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``sarima_fit_by_category`` then ``stored_sarima_forecast``, sharing state only via the model directory."""
    store = Store(spark, output_dir)
    model_dir = store.child("models").folder
    sarima_fit_by_category(spark, data_dir, model_dir)
    forecasts = stored_sarima_forecast(spark, data_dir, model_dir=model_dir)
    columns = (
        *CATEGORY_KEYS,
        "step",
        "hour_start",
        *COEFFICIENTS,
        "sigma2",
        *FORECAST_COLUMNS,
    )
    with_models = forecasts.join(
        read_table(spark, model_dir, "sarima_models"), list(CATEGORY_KEYS)
    )
    return store.replace("forecast", with_models.select(*columns))


def stored_sarima_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest each category's stored model on the last 20% of its series, reporting errors and interval coverage."""
    series = add_series_positions(
        _load_hourly_prices(spark, data_dir), CATEGORY_KEYS, "hour_start"
    )
    series = materialize(
        series.select(
            *CATEGORY_KEYS, "pos", "n_points", F.col("mean_price").alias("actual")
        )
    )
    training_segments = build_training_segments(
        series, CATEGORY_KEYS, "actual", [DEFAULT_SARIMA_ORDER]
    )
    predictions = forecast_held_out(
        series, training_segments, _read_sarima_models(spark, model_dir or data_dir)
    )
    coverage = F.avg(
        F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).cast("int")
    )
    metrics = compute_error_metrics(
        predictions, CATEGORY_KEYS, coverage.alias("coverage")
    ).withColumnRenamed("n_pairs", "n_test")
    return metrics.select(
        *CATEGORY_KEYS,
        "n_test",
        "mae",
        "mse",
        "rmse",
        "mae_pct",
        "mse_pct",
        "rmse_pct",
        "coverage",
    )
