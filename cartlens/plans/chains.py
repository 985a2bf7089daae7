"""Multi-job pipelines where each step reads only persisted upstream output. Every step is also a standalone job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.values import is_finite, purchase_label
from cartlens.inputs import read_classifier
from cartlens.models.classifier import INPUT_COLUMNS, PurchaseClassifier
from cartlens.operators import classifier_metrics as metrics
from cartlens.operators.encoding import normalise_levels
from cartlens.operators.joins import apply_to_distinct_values
from cartlens.operators.ordering import number_rows
from cartlens.operators.sampling import prefix_size
from cartlens.plans.cleaning import clean_event_log
from cartlens.plans.components import analyse_components
from cartlens.plans.exploration import explore_event_log
from cartlens.plans.ingestion import ingest_event_csv
from cartlens.plans.training import fit_on_all_events
from cartlens.sources.store import Store

# Fraction of the new events, earliest first, used as the training set when retraining.
RETRAIN_SHARE = 0.7

_LINE_STATUSES = ("event", "header", "rejected")


def _ingest_and_clean(data_dir: str, output: Store) -> tuple[Store, Store]:
    ingest_event_csv(output.spark, data_dir, output.child("ingested").folder)
    clean_event_log(
        output.spark, output.child("ingested").folder, output.child("cleaned").folder
    )
    return output.child("ingested"), output.child("cleaned")


def ingest_clean_explore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and clean the raw log, write its exploratory report and PCA results, and summarise each step."""
    output = Store(spark, output_dir)
    ingested, cleaned = _ingest_and_clean(data_dir, output)
    charts = explore_event_log(spark, cleaned.folder, output.child("explored").folder)
    output.replace("components", analyse_components(spark, cleaned.folder))

    line_counts = ingested.read("log").agg(
        *[F.count_if(F.col("status") == name).alias(name) for name in _LINE_STATUSES]
    )
    checks = {
        "lines": line_counts.unpivot([], list(_LINE_STATUSES), "item", "n_rows"),
        "nulls": cleaned.read("missing_before").select("column_name", "n_missing"),
        "repeats": cleaned.read("repeats").select(F.lit("all"), "n_repeats"),
    }
    sections = [df.select(F.lit(name), "*", F.lit(None)) for name, df in checks.items()]
    return reduce(DataFrame.union, sections, charts).toDF(
        "section", "item", "n_rows", "place"
    )


def retrain_and_compare_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the earliest 70% of the raw log's events, and score the holdout with the new and current models.

    Writes each model's classification report, confusion matrix and ROC AUC, to decide whether to promote the new one.
    """
    output = Store(spark, output_dir)
    valid_events = (
        _ingest_and_clean(data_dir, output)[1]
        .read("events")
        .where(F.isnotnull("event_time") & is_finite("price"))
    )
    labelled = valid_events.select(
        "event_no", "event_time", purchase_label().alias("label"), *INPUT_COLUMNS
    )
    events = number_rows(labelled, [], "event_time", "event_no")
    is_train = F.col("pos") < prefix_size("n_points", RETRAIN_SHARE)
    fit_on_all_events(events.where(is_train).select(labelled.columns)).save(
        output.child("model")
    )
    current_model = read_classifier(spark, data_dir)
    new_model = PurchaseClassifier.load(output.child("model"))

    def score_with_both_models(features: DataFrame) -> DataFrame:
        new_scores = new_model.score(features).select(
            *INPUT_COLUMNS, F.col("margin").alias("new_margin")
        )
        # The current model expects lowercase categorical levels; the new one was trained on the raw values.
        both_scores = current_model.score(
            normalise_levels(new_scores.withColumn("offer", F.struct(*INPUT_COLUMNS)))
        )
        return both_scores.select(
            "offer.*", F.col("margin").alias("stored_margin"), "new_margin"
        )

    holdout = apply_to_distinct_values(
        events.where(~is_train), INPUT_COLUMNS, score_with_both_models
    )
    margin_cols = ["stored_margin", "new_margin"]
    with output.transaction():
        scores = output.replace(
            "scores", holdout.selectExpr("event_no AS line_no", "label", *margin_cols)
        )
        by_model = scores.unpivot("label", margin_cols, "model", "score")
        output.replace_all(
            classification_report=metrics.classification_report(by_model, ["model"]),
            confusion_matrix=metrics.confusion_matrix(by_model, ["model"]),
            roc_area=lambda: metrics.roc_area(by_model, ["model"]),
        )
    return scores
