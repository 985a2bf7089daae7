import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens.operators import ordering, series
from cartlens.operators.scaling import minmax_scale
from cartlens.workspace import create_small_dataframe
from tests.support import assert_rows, at

pytestmark = pytest.mark.usefixtures("tiny_limits")


@pytest.fixture(scope="module")
def points(spark):
    """Create skewed groups, one with a null key, with long time gaps and long runs of nulls in ``sparse``."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 9 + ["cold", None]),
            at(minutes=5 * interval_index),
            rng.randrange(-9, 9),
            rng.choice([None] * 20 + [interval_index]),
        )
        for interval_index in rng.sample(range(900), 300)
    ]
    return create_small_dataframe(
        spark, rows, "key string, time timestamp, value bigint, sparse int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("order_by", [ordering.by_time, ordering.by_sorting])
def test_block_scans_match_window_functions(points, order_by, keys):
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("time")
    cases = {
        "pos": (ordering.position(), F.row_number().over(ordered_window) - 1),
        "size": (ordering.group_size(), F.count("*").over(group_window)),
        "so_far": (ordering.running_sum("value"), F.sum("value").over(ordered_window)),
        "least": (
            ordering.group_total(F.min, "value"),
            F.min("value").over(group_window),
        ),
        "before": (
            ordering.previous_value("value"),
            F.lag("value").over(ordered_window),
        ),
        "after": (ordering.next_value("value"), F.lead("value").over(ordered_window)),
        "left": (
            ordering.forward_fill("sparse"),
            F.last("sparse", True).over(ordered_window),
        ),
        "right": (
            ordering.backward_fill("sparse"),
            F.first("sparse", True).over(ordered_window.rowsBetween(0, 1000)),
        ),
    }
    actual_df = order_by(points, keys, "time").scan(
        **{name: scan for name, (scan, _) in cases.items()}
    )
    assert_rows(
        actual_df.select("time", *cases),
        points.select("time", *[window_expr for _, window_expr in cases.values()]),
    )


def test_history_spans_multiple_blocks(points):
    actual_df = series.with_history(points, ["key"], "time", "value", 12)
    lookback_window = Window.partitionBy("key").orderBy("time").rowsBetween(-12, -1)
    expected_df = minmax_scale(points, ["key"], "value").select(
        "time", "scaled", F.collect_list("scaled").over(lookback_window)
    )
    assert_rows(actual_df.select("time", "target", "history"), expected_df)


def test_row_numbering_handles_ties_and_nulls(points):
    sort_cols = [F.asc_nulls_last("sparse"), F.desc("time")]
    expected_df = points.select(
        "time", F.row_number().over(Window.partitionBy("key").orderBy(*sort_cols)) - 1
    )
    assert_rows(
        ordering.number_rows(points, ["key"], *sort_cols).select("time", "pos"),
        expected_df,
    )


def _create_series_df(spark, values):
    rows = [(at(minutes=5 * i * i), value) for i, value in enumerate(values)]
    return create_small_dataframe(spark, rows, "time timestamp, value double")


def test_gaps_are_interpolated_by_position(spark):
    ordered = ordering.by_time(
        _create_series_df(spark, [None, 1.0, float("nan"), None, 4.0, float("inf")]),
        [],
        "time",
    )
    interpolated = (
        series.interpolate(ordered, ["value"]).orderBy("time").drop("time").collect()
    )
    assert interpolated == [(None, 0), (1, 0), (2, 1), (3, 1), (4, 0), (4, 1)]


def test_sliding_sequences_are_row_based_not_time_based(spark):
    sequences = series.sliding_sequences(
        _create_series_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0]), [], "time", "value", 3
    )
    expected = [(0, [0, 0.25, 0.5], 0.75), (1, [0.25, 0.5, 0.75], 1.0)]
    assert_rows(sequences.select("sequence_no", "history", "target"), expected)


def test_multi_month_gap_is_filled(spark):
    endpoints_df = create_small_dataframe(
        spark, [(at(), 2), (at(), None), (at(days=100), 3)], "time timestamp, n bigint"
    )
    filled_df = series.fill_gaps(endpoints_df, [], "time", ["n"])
    totals_df = filled_df.agg(
        F.count("*"), F.sum("n"), F.count_if("is_filled"), F.max("time")
    )
    assert_rows(totals_df, [(28_801, 5, 28_799, at(days=100))])
