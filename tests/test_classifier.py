import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cartlens.models.classifier import (
    PurchaseClassifier,
    colocate_equal_vectors,
    with_predictions,
)
from cartlens.models.svm import training
from cartlens.models.svm.machine import VECTOR_COLUMNS, RbfKernel, KernelMachine, Points
from cartlens.models.svm.runs import arrange_in_runs
from cartlens.models.svm.training import fit_svm
from cartlens.operators.encoding import FLAG_COLUMNS, Encoder, normalise_levels
from cartlens.operators.neighbours import nearest_neighbours
from cartlens.operators.oversampling import class_sizes, smote
from cartlens.plans.features import prepare_purchase_features
from cartlens.plans.serving import train_then_serve
from cartlens.plans.training import fit_classifier
from cartlens.sources.feature_list import import_feature_names
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.workspace import get_checkpoint_dir, create_small_dataframe
from tests import brute_force
from tests.odd_tables import write_odd_tables
from tests.support import assert_rows, at, frame_of, get_data_dir, write_tables

OFFERS_SCHEMA = "price double, brand string, category_code string"
VECTORS_SCHEMA = "price_scaled double, feature_nos array<bigint>, amounts array<double>"
EXAMPLES_SCHEMA = f"example_id bigint, label int, weight double, {VECTORS_SCHEMA}"


def test_one_hot_encoding_drops_first_and_unseen_levels(spark):
    encoder = Encoder.fit(
        create_small_dataframe(
            spark, [(1.0, "a", "x"), (3.0, "b", None), (None, "c", "x")], OFFERS_SCHEMA
        )
    )
    input_df = create_small_dataframe(
        spark, [(2.0, "a", "X"), (3.0, "B", None), (4.0, "z", "y")], OFFERS_SCHEMA
    )
    encoded_df = encoder.encode(normalise_levels(input_df)).select(
        "price_scaled", *FLAG_COLUMNS
    )
    assert_rows(encoded_df, [(0.0, None, 3), (1.0, 1, None), (2.0, None, None)])


def test_wide_csv_has_one_column_per_feature(spark, tmp_path):
    data_dir = write_odd_tables(tmp_path / "tables")
    prepare_purchase_features(spark, data_dir, tmp_path / "out", wide_csv=True)
    store = Store(spark, tmp_path / "out")
    columns = [
        "label",
        *frame_of(
            import_feature_names(spark, store.paths("feature_list")), "feature_no"
        ).name,
    ]
    part_files = Path(store.paths("feature_matrix")[0]).glob("part-*")
    actual = (
        pd.concat(pd.read_csv(path, names=columns) for path in part_files)
        .dropna()
        .drop(columns="label")
    )
    expected = brute_force.build_dense_features(
        brute_force.load_priced_events(data_dir)
    )
    assert list(actual.columns) == list(expected.columns)
    assert_rows(actual.itertuples(index=False), expected.itertuples(index=False))


@pytest.mark.parametrize(
    ("size", "levels", "spread", "tolerance"),
    [
        (4, 3, 1, 0),
        (400, 40, 1, 0),
        (400, 3, 60, 0),
        (400, 2, 0.002, 0),
        (1500, 60, 0.05, 0.01),
    ],
    ids=["fewer than k", "sparse levels", "far prices", "many copies", "thinned"],
)
def test_nearest_neighbours_match_brute_force(spark, size, levels, spread, tolerance):
    rng = random.Random(size)

    def sample_level():
        return None if rng.random() < 0.1 else str(rng.randrange(levels))

    pdf = pd.DataFrame(
        {
            "price": round(rng.gauss(0, spread), 3),
            "a": sample_level(),
            "b": sample_level(),
        }
        for _ in range(size)
    )
    df = create_small_dataframe(
        spark, pdf.itertuples(), "row bigint, price double, a string, b string"
    )
    neighbours_df = nearest_neighbours(
        df, "row", "price", ["a", "b"], 5, 1.0, tolerance
    )
    actual = frame_of(
        neighbours_df.select("row", "place", "neighbour.id", "neighbour.distance"),
        "row",
        "place",
    )
    distances = brute_force.pairwise_distances(pd.get_dummies(pdf)).to_numpy()
    for row_distances, (_, neighbours) in zip(
        distances, actual.groupby("row"), strict=True
    ):
        ids = neighbours.id
        actual_distances = neighbours.distance
        assert len(set(ids)) == min(5, size - 1)
        assert_allclose(actual_distances, row_distances[ids], atol=1e-12)
        assert_allclose(
            actual_distances,
            np.sort(row_distances)[: len(ids)],
            rtol=tolerance,
            atol=1e-12,
        )


@pytest.mark.parametrize(("n_zeros", "n_added"), [(5, 0), (6, 188), (100, 0)])
def test_smote_oversamples_minority_class_if_it_has_enough_rows(
    spark, n_zeros, n_added
):
    df = spark.range(200).selectExpr(
        "id", f"int(id >= {n_zeros}) AS label", "sqrt(id) AS price", "id % 3 AS flag"
    )
    synthetic_pdf = frame_of(
        smote(df, class_sizes(df), "id", "price", ["flag"], 1.0, seed=42)
    )
    assert synthetic_pdf.label.tolist() == [0] * n_added
    assert set(synthetic_pdf.base_no) == set(range(n_zeros) if n_added else [])


def test_margins_match_rbf_kernel_formula(monkeypatch):
    monkeypatch.setattr("cartlens.models.svm.machine._TILE_VECTORS", 2)
    support_vectors = [
        (0.5, 1.0, [7, 0], [1.0, 0.25]),
        (-1.0, 0.0, [], []),
        (2.0, -1.0, [3], [1.0]),
    ]
    points = Points.from_rows([(0.0, [0, 9], [1.0, 1.0]), (1.0, [], [])])
    margins = KernelMachine.from_records(0.5, -0.1, support_vectors).margins(points)
    squared_distances = np.array(
        [[1 + 1 + 0.75**2 + 1, 2, 1 + 3], [1 + 0.25**2, 1, 4 + 1]]
    )
    assert_allclose(margins, np.exp(-0.5 * squared_distances) @ [0.5, -1, 2] - 0.1)


def test_svm_separates_concentric_rings(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=900)
    angles = rng.uniform(0, 2 * np.pi, 900)
    x, y = (1 + 2 * labels + rng.normal(0, 0.2, 900)) * [np.cos(angles), np.sin(angles)]
    rings_df = create_small_dataframe(
        spark,
        [(i, labels[i], 1.0, x[i], [1], [y[i]]) for i in range(900)],
        EXAMPLES_SCHEMA,
    )
    model = fit_svm(
        rings_df.where("example_id < 600"), n_features=2, seed=1, landmarks=30
    )
    assert model.settled
    assert_allclose(model.gamma, 1 / (2 * np.var([x[:600], y[:600]])))
    assert (
        with_predictions(rings_df.where("example_id >= 600"), model)
        .where("label != prediction")
        .count()
        == 0
    )


def test_margins_are_unchanged_by_repartitioning_and_save_load(spark, tmp_path):
    events = read_table(spark, get_data_dir("0.001"), "shop_events")
    fit_classifier(events.repartition(7).sortWithinPartitions(F.desc("price")))[0].save(
        Store(spark, tmp_path)
    )
    margins = [
        frame_of(
            classifier.score(events).select("event_no", "margin"), "event_no"
        ).margin
        for classifier in (
            fit_classifier(events)[0],
            PurchaseClassifier.load(Store(spark, tmp_path)),
        )
    ]
    assert_allclose(*margins, atol=1e-7)


@pytest.fixture
def kernel_rows(monkeypatch):
    """Record the number of points passed to each kernel call in this process."""
    sizes, original_call = [], RbfKernel.__call__
    monkeypatch.setattr(
        RbfKernel,
        "__call__",
        lambda self, points: sizes.append(len(points.prices))
        or original_call(self, points),
    )
    return sizes


def test_loss_evaluation_reuses_kernel_values_for_close_prices_and_stays_accurate(
    spark, monkeypatch, kernel_rows
):
    rng = np.random.default_rng(0)
    rows = [
        (rng.normal(), [1 + i % 3, 9], [1.0, 1.0 if i % 50 else rng.random()])
        for i in range(20_000)
    ]
    weights = rng.integers(4, size=(2, len(rows))).astype(float)
    coefficients = rng.normal(size=31)
    weighted_rows = [
        (*row, *class_weights) for row, class_weights in zip(rows, weights.T)
    ]
    points = arrange_in_runs(
        create_small_dataframe(
            spark, weighted_rows, f"{VECTORS_SCHEMA}, positive double, negative double"
        ),
        0.5,
    )
    monkeypatch.setattr(
        training,
        "distributed_sum",
        lambda df, partial_sum: partial_sum(df.toArrow().to_batches()),
    )
    loss, gradient, hessian = training._evaluate_loss(
        points, Points.from_rows(rows[:30]), 0.5, coefficients, 0.0, 0.1
    )
    assert sum(kernel_rows) < len(rows) / 10

    features = np.column_stack(
        [
            RbfKernel(Points.from_rows(rows[:30]), 0.5)(Points.from_rows(rows)),
            np.ones(len(rows)),
        ]
    )
    signs = np.array([[1], [-1]])
    slack = 1 - signs * (features @ coefficients)
    smooth_abs = np.hypot(slack, 0.1)
    assert_allclose(loss, (weights * (slack + smooth_abs)).sum() / 2, rtol=1e-12)
    assert_allclose(
        gradient,
        -(weights * signs * (1 + slack / smooth_abs)).sum(axis=0) @ features / 2,
        rtol=1e-11,
    )
    assert_allclose(
        hessian,
        features.T * (weights * 0.1**2 / smooth_abs**3).sum(axis=0) @ features / 2,
        rtol=1e-11,
    )


def test_skewed_price_bucket_is_spread_across_partitions(spark):
    points = (
        spark.range(200_000)
        .selectExpr("id / 1e7", "array(1L)", "array(1D)")
        .toDF(*VECTOR_COLUMNS)
    )
    partition_sizes = frame_of(
        arrange_in_runs(points, 1.0).groupBy(F.spark_partition_id()).count()
    )["count"]
    assert partition_sizes.sum() == 200_000 and partition_sizes.max() < 100_000


def test_duplicate_vectors_are_scored_once(spark, kernel_rows):
    rows = [(i, 0, 1.0, float(i % 5), [i % 2], [1 / (1 + i % 3)]) for i in range(900)]
    colocated_rows = (
        colocate_equal_vectors(
            create_small_dataframe(spark, rows, EXAMPLES_SCHEMA), seed=1
        )
        .select(*VECTOR_COLUMNS)
        .collect()
    )
    model = KernelMachine.from_records(
        0.5, -0.1, [(0.5, 1.0, [1], [1.0]), (-1.0, 0.0, [0], [0.5])]
    )
    margins = model.margins(Points.from_rows(colocated_rows))
    assert (len(margins), sum(kernel_rows)) == (900, 30)
    assert margins.tolist() == [
        model.margins(Points.from_rows([row]))[0] for row in colocated_rows
    ]


def test_train_then_serve_reuses_kernel_values(
    spark, tmp_path, monkeypatch, kernel_rows
):
    # The events and the request are synthetic test data.
    event_types = ["purchase"] * 1000 + ["view"] * 4000
    events = [
        {"event_no": i, "price": i / 10, "event_type": event_type}
        for i, event_type in enumerate(event_types)
    ]
    requests = [
        {
            "request_id": 1,
            "received_at": at(),
            "body": '[{"price": 50}, {"price": 400}]',
        }
    ]
    data_dir = write_tables(tmp_path, shop_events=events, predict_requests=requests)
    monkeypatch.setattr(training, "_MIN_ARRANGED_POINTS", 1000)
    monkeypatch.setattr(
        training,
        "distributed_sum",
        lambda df, partial_sum: partial_sum(df.toArrow().to_batches()),
    )
    assert_rows(
        train_then_serve(spark, data_dir).select("item_no", "prediction"),
        [(0, 1), (1, 0)],
    )
    assert sum(kernel_rows) < len(events)


def test_training_reads_packed_batches_and_matches_unpacked_model(spark, monkeypatch):
    rows = [
        (i, int(i % 7 < 3), 1.0, i / 1000, [i % 7], [1.0 if i % 50 else 0.5])
        for i in range(3000)
    ]
    examples = create_small_dataframe(spark, rows, EXAMPLES_SCHEMA)
    row_counts = set()
    original_sum = training.distributed_sum
    monkeypatch.setattr(training, "_MIN_ARRANGED_POINTS", 1000)
    monkeypatch.setattr(
        training,
        "distributed_sum",
        lambda df, partial_sum: row_counts.add(df.count())
        or original_sum(df, partial_sum),
    )
    packed_model = fit_svm(examples, n_features=8, seed=1, gamma=0.5, landmarks=20)
    assert max(row_counts) <= spark.sparkContext.defaultParallelism

    monkeypatch.setattr(training, "packed", lambda df: df)
    unpacked_model = fit_svm(examples, n_features=8, seed=1, gamma=0.5, landmarks=20)
    assert max(row_counts) == len(rows)
    assert (packed_model.intercept, packed_model.coefficients.tolist()) == (
        unpacked_model.intercept,
        unpacked_model.coefficients.tolist(),
    )


def test_large_log_gets_same_split_without_materializing_examples(spark, monkeypatch):
    # The events are synthetic test data.
    events = spark.range(600).selectExpr(
        "3 * id AS event_no",
        "if(id % 9 = 0, 'purchase', 'view') AS event_type",
        "if(id % 50 = 1, NULL, sqrt(id)) AS price",
        "string(nullif(id % 4, 0)) AS brand",
        "string(id % 6) AS category_code",
    )
    monkeypatch.setattr("cartlens.plans.training._LARGE_LOG_EVENTS", 100, raising=False)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    lazy_classifier, lazy_examples = fit_classifier(events)
    assert set(checkpoint_dir.glob("table-*")) == tables_before

    materialized_classifier, materialized_examples = fit_classifier(
        events, keep_examples=True
    )
    assert set(checkpoint_dir.glob("table-*")) > tables_before
    assert (
        lazy_examples.orderBy("example_id").collect()
        == materialized_examples.orderBy("example_id").collect()
    )
    margins = [
        frame_of(classifier.score(events), "event_no").margin
        for classifier in (lazy_classifier, materialized_classifier)
    ]
    assert_allclose(*margins, atol=1e-7)
