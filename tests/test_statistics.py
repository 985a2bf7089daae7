"""Summary statistics, scalers, principal components and metrics on cases that can be verified by hand."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cartlens.models.components import CorrelationStudy
from cartlens.models.encoded_components import EncodedComponents
from cartlens.operators import (
    classifier_metrics,
    distributions,
    forecast_metrics,
    quantiles,
    rollups,
    sketches,
)
from cartlens.operators.encoding import Encoder, select_labelled_events
from cartlens.operators.scaling import fit_scalers
from cartlens.sources.tables import read_table
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows, at, frame_of, get_data_dir


def _create_numeric_df(spark, *values):
    return create_small_dataframe(
        spark, [("all", float(value)) for value in values], "key string, x double"
    )


def test_box_stats_with_one_outlier(spark):
    df = _create_numeric_df(spark, 1, 2, 3, 10)
    assert_rows(
        quantiles.compute_box_stats(df, "x", ["key"]),
        [("all", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)],
    )
    assert_rows(
        quantiles.find_outliers(df, "x", ["key"]), [("all", 10.0, "high", 9.25)]
    )


def test_histogram_includes_max_in_last_bin_and_widens_constant_range(spark):
    assert_rows(
        distributions.histogram(_create_numeric_df(spark, 0, 1, 2, 3, 4), "x", 2),
        [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 3)],
    )
    assert_rows(
        distributions.histogram(_create_numeric_df(spark, 1, 1), "x", 2),
        [(0, 0.5, 1.0, 0), (1, 1.0, 1.5, 2)],
    )
    assert distributions.density_curve(
        _create_numeric_df(spark, 1, 1), "x", 200, 50
    ).isEmpty()


def test_scaling_uses_population_stddev_and_maps_constant_to_zero(spark):
    for values, expected in {
        (1, 2, 3): (-(1.5**0.5), 0.0, 1.5**0.5),
        (0.1,) * 3: (0.0,) * 3,
    }.items():
        df = _create_numeric_df(spark, *values)
        assert_rows(df.select(fit_scalers(df, ["x"])["x"].apply("x")), zip(expected))


def test_merged_chunk_counts_match_full_log_counts(spark):
    events = read_table(spark, get_data_dir("0.001"), "shop_events")
    chunk_counts = rollups.count_events(
        events.withColumn("chunk_no", F.col("event_no") % 7), ["chunk_no"]
    )
    assert_rows(
        rollups.merge_counts(chunk_counts, [], rollups.ALL_COUNT_COLUMNS).drop(
            "n_chunks"
        ),
        rollups.count_events(events),
    )


def test_approx_top_values_handles_uniform_and_skewed_columns_in_one_scan(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sketches, "TRACKED_VALUES", 100)
    df = spark.range(100_000).select(
        "id", F.least(F.col("id") % 50, F.lit(20)).alias("skewed")
    )
    estimated = sketches.approx_top_values(df, ["id", "skewed"], 10)
    estimated.explain()
    assert capsys.readouterr().out.count("Range") == 1
    top = frame_of(estimated, "column_name", "place")
    assert (
        top.place.tolist() == [*range(1, 11)] * 2
        and not top.duplicated(["column_name", "item"]).any()
    )
    assert_allclose(top.approx_count, [1] * 10 + [60_000] + [2000] * 9, atol=100)


def test_approx_distinct_is_unaffected_by_duplicate_rows(spark):
    def estimate_distinct(df):
        magnitude = F.least(F.floor(F.log10(F.col("id") + 1)), F.lit(4))
        return sketches.approx_distinct(df, ["id"], magnitude).drop("n_values")

    unique_df = spark.range(0, 60_000, 1, 1)
    assert_rows(
        estimate_distinct(unique_df.union(unique_df).repartition(5)),
        estimate_distinct(unique_df),
    )


def test_roc_auc_gives_ties_half_weight(spark):
    scores = create_small_dataframe(
        spark, [(0, 1.0), (1, 2.0), (0, 2.0), (1, 3.0)], "label int, score double"
    )
    assert_rows(classifier_metrics.roc_area(scores), [(2, 2, 0.875)])
    assert_rows(classifier_metrics.approx_roc_area(scores), [(2, 2, 0.875)])


def test_forecast_errors(spark):
    pairs = create_small_dataframe(
        spark, [(2, 1.0), (4, 6.0), (5, None)], "actual int, forecast double"
    )
    errors = forecast_metrics.compute_error_metrics(pairs).select(
        "n_pairs", "mae", "mse", "mape", "mae_pct", "rmse_label"
    )
    assert_rows(errors, [(2, 1.5, 2.5, 50.0, 50.0, "52.70%")])


def test_durbin_watson_is_three_for_alternating_residuals(spark):
    rows = [(at(weeks=i), (-1) ** i, 0.0) for i in range(4)]
    pairs = create_small_dataframe(
        spark, rows, "time timestamp, actual int, forecast double"
    )
    assert_rows(forecast_metrics.durbin_watson(pairs, [], "time"), [(4, 3.0)])


@pytest.mark.parametrize(("third", "n_components"), [("a + 2 * b", 3), ("0.1D", 0)])
def test_sampling_adequacy_is_undefined_for_collinear_or_constant_columns(
    spark, third, n_components
):
    df = (
        spark.range(50)
        .selectExpr("id AS a", "id * id % 7 AS b")
        .selectExpr("*", f"{third} AS c")
    )
    study = CorrelationStudy.fit(df, ["a", "b", "c"])
    assert (
        set(study.adequacy().values()) == {None}
        and len(study.components()[0]) == n_components
    )


@pytest.mark.parametrize(
    "kept", ["true", "event_no < 1000"], ids=["wide", "fewer features than components"]
)
def test_distributed_pca_matches_local_pca(spark, monkeypatch, kept):
    events = select_labelled_events(
        read_table(spark, get_data_dir("0.001"), "shop_events").where(kept)
    )
    encoder = Encoder.fit(events)
    fit_args = encoder.encode(events), encoder.vocabulary.count(), 20
    local_pca = EncodedComponents.fit(*fit_args)
    monkeypatch.setattr("cartlens.models.encoded_components.MAX_LOCAL_FEATURES", 0)
    distributed_pca = EncodedComponents.fit(*fit_args)
    assert_allclose(
        distributed_pca.variances, local_pca.variances, rtol=1e-6, atol=1e-12
    )
    for pca in (local_pca, distributed_pca):
        coordinates = np.stack(frame_of(pca.project(fit_args[0])).coordinates)
        assert_allclose(
            np.cov(coordinates.T, ddof=0), np.diag(local_pca.variances), atol=1e-8
        )
