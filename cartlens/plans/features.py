"""Feature engineering for the classifier: labels, price scaling, one-hot encoding, splits and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.values import purchase_label
from cartlens.inputs import read_log_lines
from cartlens.operators import sampling
from cartlens.operators.encoding import (
    FLAG_COLUMNS,
    Encoder,
    select_labelled_events,
    build_vocabulary,
    encode_flags_as_names,
    summarise_levels,
)
from cartlens.operators.neighbours import nearest_neighbours
from cartlens.operators.oversampling import K_NEIGHBOURS, smote
from cartlens.operators.scaling import fit_scalers, scalers_from_table, scalers_to_table
from cartlens.schema import STUDY_COLUMNS
from cartlens.sources.event_log import parse_events
from cartlens.sources.feature_list import export_feature_names
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.workspace import materialize

# Fraction of rows held out for testing, and the random seed for splitting, oversampling and training.
TEST_SHARE = 0.3
SEED = 42


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled events into exactly 70% for training and 30% for testing."""
    labels = read_table(spark, data_dir, "shop_events").select(
        "event_no", purchase_label().alias("label")
    )
    return sampling.random_split(labels, "event_no", TEST_SHARE, SEED)


def learn_feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered one-hot feature vocabulary from the event log."""
    return build_vocabulary(
        summarise_levels(read_table(spark, data_dir, "shop_events"))
    )


def prepare_purchase_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wide_csv: bool = False,
) -> DataFrame:
    """Write each event's label and features, along with the feature list and the fitted price scaler.

    ``wide_csv`` also writes a wide-format ``feature_matrix``: the label, then one column per feature list entry.
    """
    store = Store(spark, output_dir)
    events = read_table(spark, data_dir, "shop_events")
    encoder = Encoder.fit(events)
    with store.transaction():
        store.replace_all(
            features=encoder.encode(events).select(
                "event_no",
                purchase_label().alias("label"),
                "price_scaled",
                *FLAG_COLUMNS,
            ),
            scalers=scalers_to_table(spark, {"price": encoder.scaler}),
        )
        export_feature_names(encoder.vocabulary, store, "feature_list")
        if wide_csv:
            store.replace(
                "feature_matrix",
                encoder.as_csv_lines(store.read("features"), "label"),
                "text",
            )
    return store.read("features")


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit scalers on ``shop_events`` and save them, then standardise incoming log lines with the saved scalers."""
    fitted_scalers = fit_scalers(
        read_table(spark, data_dir, "shop_events"), STUDY_COLUMNS
    )
    scalers = scalers_from_table(
        Store(spark, output_dir).replace(
            "scalers", scalers_to_table(spark, fitted_scalers)
        )
    )
    scaled_columns = [
        scalers[name].apply(name).alias(f"{name.removesuffix('_id')}_scaled")
        for name in STUDY_COLUMNS
    ]
    return parse_events(read_log_lines(spark, data_dir)).select(
        "line_no", *scaled_columns
    )


def purchase_neighbours(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0
) -> DataFrame:
    """Find each purchase's five nearest neighbours among the other purchases in feature space."""
    events, scaler, _ = encode_flags_as_names(
        select_labelled_events(read_table(spark, data_dir, "shop_events"))
    )
    purchases = materialize(
        events.where(F.col("label") == 1).select("event_no", "price", *FLAG_COLUMNS)
    )
    neighbours = nearest_neighbours(
        purchases,
        "event_no",
        "price",
        FLAG_COLUMNS,
        K_NEIGHBOURS,
        scaler.deviation,
        tolerance,
    )
    return neighbours.select(
        "event_no",
        "place",
        F.col("neighbour.id").alias("neighbour_no"),
        "neighbour.distance",
    )


def approx_purchase_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each purchase.

    Evaluates far fewer candidates than the exact search, with distances within 1% of the exact ones.
    """
    return purchase_neighbours(spark, data_dir, tolerance=0.01)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synthetic minority-class rows that SMOTE generates to balance purchases and other events."""
    events, scaler, class_counts = encode_flags_as_names(
        select_labelled_events(read_table(spark, data_dir, "shop_events"))
    )
    synthetic_rows = smote(
        events, class_counts, "event_no", "price", FLAG_COLUMNS, scaler.deviation, SEED
    )
    scaled = synthetic_rows.withColumn("price", scaler.apply("price"))
    return scaled.withColumnsRenamed(
        {"price": "price_scaled", "flags": "flag_names", "amounts": "flag_values"}
    )
