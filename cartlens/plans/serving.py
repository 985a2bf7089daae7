"""Scoring of JSON requests and logged events with a stored classifier. Levels are lowercased before lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.values import ratio_or_zero
from cartlens.inputs import read_classifier
from cartlens.models.classifier import (
    INPUT_COLUMNS,
    PurchaseClassifier,
    explode_request_offers,
)
from cartlens.operators.classifier_metrics import compute_confusion_counts
from cartlens.operators.encoding import (
    FLAG_COLUMNS,
    select_labelled_events,
    normalise_levels,
)
from cartlens.operators.joins import join_lookup
from cartlens.plans.training import fit_classifier
from cartlens.schema import CATEGORICAL_COLUMNS
from cartlens.sources.feature_list import (
    describe_features,
    export_feature_names,
    to_vocabulary,
    verify_export,
)
from cartlens.sources.requests import deduplicate_requests, parse_bodies
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_requests(read_table(spark, data_dir, "predict_requests"))


def _read_requested_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_request_offers(_read_requests(spark, data_dir)).where(
        F.col("status") != "bad_body"
    )


def load_feature_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and describe the stored feature list, export it as text, and verify that the export round-trips."""
    store = Store(spark, output_dir)
    with store.transaction():
        features = store.replace(
            "features", describe_features(read_table(spark, data_dir, "feature_names"))
        )
        export_feature_names(features, store, "feature_list")
        verify_export(features, store, "feature_list")
    return features


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON request bodies into numbered rows of price, brand and category."""
    return parse_bodies(_read_requests(spark, data_dir)).drop("received_at")


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the request items with the stored feature list and price scaler."""
    encoded = read_classifier(spark, data_dir).encoder.encode(
        _read_requested_offers(spark, data_dir)
    )
    return encoded.select("request_id", "item_no", "price_scaled", *FLAG_COLUMNS)


def unseen_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary brands and categories in the requests, a sign that the model needs retraining."""
    offers = _read_requested_offers(spark, data_dir)
    levels = offers.unpivot(
        ["request_id", "received_at"],
        list(CATEGORICAL_COLUMNS),
        "source_column",
        "level",
    )
    features = levels.withColumn("name", F.concat_ws("_", "source_column", "level"))
    unseen = join_lookup(
        features,
        to_vocabulary(read_table(spark, data_dir, "feature_names")),
        ["name"],
        "left_anti",
    )
    return unseen.groupBy("source_column", "level").agg(
        F.count("*").alias("n_objects"),
        F.count_distinct("request_id").alias("n_requests"),
        F.min("received_at").alias("first_seen"),
    )


def answer_prediction_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the stored classifier and save the responses. A malformed body fails only that request."""
    responses = read_classifier(spark, data_dir).answer(_read_requests(spark, data_dir))
    return Store(spark, output_dir).replace("responses", responses)


def stored_svm_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged event with the stored classifier."""
    events = normalise_levels(read_table(spark, data_dir, "shop_events"))
    return (
        read_classifier(spark, data_dir)
        .score_events(events)
        .select("event_no", "margin", "prediction")
    )


def stored_svm_quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored classifier's precision and recall per category. Offers are aggregated before scoring."""
    offers = (
        select_labelled_events(read_table(spark, data_dir, "shop_events"))
        .groupBy(*INPUT_COLUMNS, "label")
        .count()
    )
    scored = read_classifier(spark, data_dir).score(
        normalise_levels(offers.withColumn("logged", F.col("category_code")))
    )
    scores = scored.selectExpr(
        "logged AS category_code", "label", "margin AS score", "count"
    )
    true_pos = F.col("true_pos")
    return compute_confusion_counts(scores, ["category_code"], "count").select(
        "*",
        ratio_or_zero(true_pos, true_pos + F.col("false_pos")).alias(
            "purchase_precision"
        ),
        ratio_or_zero(true_pos, true_pos + F.col("false_neg")).alias("purchase_recall"),
    )


def save_classifier(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Train and save the classifier, and return a model summary.

    The write is committed only if the reloaded model reproduces the score of every logged offer.
    """
    store = Store(spark, output_dir)
    events = read_table(spark, data_dir, "shop_events")
    classifier, _ = fit_classifier(events)
    offers = events.select(*INPUT_COLUMNS).distinct()
    expected = classifier.score(offers).select(
        *INPUT_COLUMNS, F.col("margin").alias("before")
    )
    with store.transaction():
        classifier.save(store)
        if (
            not PurchaseClassifier.load(store)
            .score(expected)
            .where(~F.equal_null("margin", "before"))
            .isEmpty()
        ):
            raise ValueError("The saved classifier does not score as the trained one.")
    return (
        store.read("svm_models")
        .withColumn("n_vectors", F.array_size("vectors"))
        .drop("vectors")
    )


def serve_classifier(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score every request item with a valid price, using only the artifacts written by ``save_classifier``."""
    offers = _read_requested_offers(spark, data_dir).where(F.col("status") == "ok")
    return (
        PurchaseClassifier.load(Store(spark, output_dir))
        .score(offers)
        .select(
            "request_id",
            "item_no",
            F.isnotnull("brand_feature").alias("brand_known"),
            F.isnotnull("category_feature").alias("category_known"),
            "margin",
            "prediction",
        )
    )


def train_then_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``save_classifier`` and then ``serve_classifier``, sharing state only through the model directory."""
    model_dir = Store(spark, output_dir).folder
    save_classifier(spark, data_dir, model_dir)
    return serve_classifier(spark, data_dir, model_dir)
