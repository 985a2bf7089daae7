"""Purchase classifier training. The queries return each priced event with its split, margin and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.models.classifier import (
    INPUT_COLUMNS,
    PurchaseClassifier,
    build_balanced_examples,
    colocate_equal_vectors,
    build_example_ids,
    with_predictions,
)
from cartlens.models.encoded_components import EncodedComponents
from cartlens.models.svm.training import fit_svm
from cartlens.operators import classifier_metrics as metrics
from cartlens.operators.encoding import (
    Encoder,
    select_labelled_events,
    summarise_levels,
)
from cartlens.operators.joins import apply_to_distinct_values
from cartlens.operators.oversampling import can_oversample, class_sizes
from cartlens.operators.sampling import random_split
from cartlens.plans.components import N_COMPONENTS
from cartlens.plans.features import SEED, TEST_SHARE
from cartlens.sources.store import Store
from cartlens.sources.tables import read_table
from cartlens.workspace import materialize_columns

_RESULT_COLUMNS = ("event_no", "label", "split", "margin", "prediction")

# Below this event count, the examples are cheap to materialize.
_LARGE_LOG_EVENTS = 100_000


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def _fit_encoder_and_count_classes(
    labelled: DataFrame,
) -> tuple[Encoder, tuple[int, int]]:
    summary = summarise_levels(labelled, "label")
    return Encoder.from_summary(summary), class_sizes(summary, "n_events")


def fit_on_all_events(labelled: DataFrame) -> PurchaseClassifier:
    """Encode and oversample all the given labelled events, then fit a classifier on them."""
    encoder, class_counts = _fit_encoder_and_count_classes(labelled)
    if not can_oversample(class_counts):
        return PurchaseClassifier(encoder, None)
    examples = build_balanced_examples(labelled, class_counts, encoder, SEED)
    return PurchaseClassifier(
        encoder, fit_svm(examples, encoder.vocabulary.count(), SEED)
    )


def fit_classifier(
    events: DataFrame, keep_examples: bool = False
) -> tuple[PurchaseClassifier, DataFrame]:
    """Encode, oversample, split and fit, in that order. Return the classifier and the split examples.

    Fitting reads the examples once, so for a large log they are materialized only if ``keep_examples`` is set.
    Otherwise, later reads recompute the same rows.
    """
    labelled = select_labelled_events(events)
    encoder, class_counts = _fit_encoder_and_count_classes(labelled)
    balanced = build_balanced_examples(labelled, class_counts, encoder, SEED)
    ids = build_example_ids(labelled, class_counts)
    if keep_examples or sum(class_counts) < _LARGE_LOG_EVENTS:
        balanced = ids = materialize_columns(balanced)
    examples = random_split(balanced, "example_id", TEST_SHARE, SEED, ids)
    svm = (
        fit_svm(_filter_training_rows(examples), encoder.vocabulary.count(), SEED)
        if can_oversample(class_counts)
        else None
    )
    return PurchaseClassifier(encoder, svm), examples


def train_purchase_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the classifier, along with class counts and the test set's report, confusion matrix and curves.

    Oversampling precedes the split here, so oversampled rows leak into the test set; see ``svm_holdout_scores``.
    """
    store = Store(spark, output_dir)
    classifier, examples = fit_classifier(
        read_table(spark, data_dir, "shop_events"), keep_examples=True
    )
    with store.transaction():
        classifier.save(store)
        to_score = colocate_equal_vectors(
            examples.where(F.isnotnull("event_no") | (F.col("split") == "test")), SEED
        )
        scores = store.replace(
            "scores",
            with_predictions(to_score, classifier.machine).select(*_RESULT_COLUMNS),
        )
        test_scores = scores.where(F.col("split") == "test").withColumnRenamed(
            "margin", "score"
        )
        ranked = metrics.rank_scores(test_scores)
        store.replace_all(
            roc_curve=lambda: metrics.roc_curve(ranked),
            roc_area=lambda: metrics.roc_area(ranked),
            precision_recall_curve=lambda: metrics.precision_recall_curve(ranked),
            classification_report=metrics.classification_report(test_scores),
            confusion_matrix=metrics.confusion_matrix(test_scores),
            class_sizes=examples.groupBy("label").agg(
                F.count("event_no").alias("n_before"), F.count("*").alias("n_after")
            ),
        )
    return scores.where(F.isnotnull("event_no"))


def _split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_split(
        select_labelled_events(read_table(spark, data_dir, "shop_events")),
        "event_no",
        TEST_SHARE,
        SEED,
    )


def svm_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score events without data leakage: split first, then fit every stage on the training set only."""
    events = _split_events(spark, data_dir)
    return (
        fit_on_all_events(_filter_training_rows(events))
        .score_events(events)
        .select(*_RESULT_COLUMNS)
    )


def svm_on_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the leading principal components of the features, and save their explained variance.

    Class weights give the minority class the same total weight as the majority class.
    """
    events = _split_events(spark, data_dir)
    train = _filter_training_rows(events)
    encoder, class_counts = _fit_encoder_and_count_classes(train)
    if not can_oversample(class_counts):
        return with_predictions(events, None).select(*_RESULT_COLUMNS)
    components = EncodedComponents.fit(
        encoder.encode(train), encoder.vocabulary.count(), N_COMPONENTS
    )
    Store(spark, output_dir).replace(
        "explained_variance", components.explained_variance()
    )
    n_components = len(components.variances)

    def to_pca_vectors(offers: DataFrame) -> DataFrame:
        component_indices = F.sequence(F.lit(1), F.lit(n_components).cast("bigint"))
        projected = components.project(encoder.encode(offers)).withColumnRenamed(
            "coordinates", "amounts"
        )
        return projected.withColumns(
            {"price_scaled": F.lit(0.0), "feature_nos": component_indices}
        )

    class_weight = F.get(
        F.lit([max(class_counts) / count for count in class_counts]), "label"
    )
    examples = train.groupBy(*INPUT_COLUMNS, "label").agg(
        (F.count("*") * class_weight).alias("weight"),
        F.min("event_no").alias("example_id"),
    )
    svm = fit_svm(to_pca_vectors(examples), n_components, SEED)

    def score(offers: DataFrame) -> DataFrame:
        return with_predictions(to_pca_vectors(offers), svm).select(
            *INPUT_COLUMNS, "margin", "prediction"
        )

    return apply_to_distinct_values(events, INPUT_COLUMNS, score).select(
        *_RESULT_COLUMNS
    )
