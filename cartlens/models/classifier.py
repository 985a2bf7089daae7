"""The purchase classifier: a feature encoder and a kernel SVM that are fitted, saved and loaded together."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.draws import seeded_randint
from cartlens.functions.values import predicted_label
from cartlens.models.svm.machine import VECTOR_COLUMNS, KernelMachine
from cartlens.models.tasks import estimate_task_count
from cartlens.operators.encoding import (
    FLAG_COLUMNS,
    Encoder,
    normalise_levels,
    with_sparse_flags,
)
from cartlens.operators.joins import apply_to_distinct_values
from cartlens.operators.oversampling import count_synthetic_rows, smote
from cartlens.operators.scaling import Scaler
from cartlens.schema import CATEGORICAL_COLUMNS, TABLE_SCHEMAS
from cartlens.sources.feature_list import export_feature_names
from cartlens.sources.requests import format_responses, parse_bodies
from cartlens.sources.store import Store
from cartlens.workspace import materialize, create_small_dataframe

INPUT_COLUMNS = ("price", *CATEGORICAL_COLUMNS)

_SCORED_ROWS_PER_TASK = 500_000
_TASKS_PER_SHARE = 16


def colocate_equal_vectors(examples_df: DataFrame, seed: int) -> DataFrame:
    """Repartition examples evenly and sort them so that ``with_predictions`` scores duplicate vectors only once.

    A random salt first splits the examples into buckets of bounded size, so a very frequent vector does not cause skew.
    """
    n_tasks = estimate_task_count(examples_df, _SCORED_ROWS_PER_TASK)
    vector_hash = F.xxhash64(*VECTOR_COLUMNS)
    salt = seeded_randint(
        math.ceil(n_tasks / _TASKS_PER_SHARE), seed, "share", "example_id"
    )
    partitioned_df = examples_df.withColumn("_share", salt).repartition(
        n_tasks, vector_hash, "_share"
    )
    return partitioned_df.drop("_share").sortWithinPartitions(vector_hash)


def with_predictions(vectors_df: DataFrame, machine: KernelMachine | None) -> DataFrame:
    """Add ``margin`` and ``prediction`` to feature vectors. Both are null if the SVM or the price is missing."""
    margin = machine.margin() if machine else F.lit(None).cast("double")
    return vectors_df.withColumn("margin", margin).withColumn(
        "prediction", predicted_label("margin")
    )


def explode_request_offers(requests: DataFrame) -> DataFrame:
    """Parse requests into one row per offer, with event log column names and levels normalised for lookup."""
    return normalise_levels(
        parse_bodies(requests).withColumnRenamed("category", "category_code")
    )


def _example_id() -> Column:
    return F.struct(
        F.isnull("event_no").alias("is_added"),
        F.coalesce("event_no", "new_no").alias("no"),
    )


def build_example_ids(events_df: DataFrame, class_sizes: Sequence[int]) -> DataFrame:
    """Return the ``example_id`` of each row of ``build_balanced_examples`` without computing its features."""
    synthetic_df = events_df.sparkSession.range(count_synthetic_rows(class_sizes)).toDF(
        "new_no"
    )
    combined_df = events_df.select("event_no").unionByName(
        synthetic_df, allowMissingColumns=True
    )
    return combined_df.select(_example_id().alias("example_id"))


def build_balanced_examples(
    events_df: DataFrame, class_sizes: Sequence[int], encoder: Encoder, seed: int
) -> DataFrame:
    """Build feature vectors for labelled events and synthetic SMOTE rows. Synthetic rows have a null ``event_no``."""
    encoded_df = encoder.encode(events_df)
    real_df = with_sparse_flags(encoded_df).select("event_no", "label", *VECTOR_COLUMNS)
    synthetic_df = smote(
        encoded_df,
        class_sizes,
        "event_no",
        "price",
        FLAG_COLUMNS,
        encoder.scaler.deviation,
        seed,
    ).select(
        "new_no",
        "label",
        encoder.scaler.apply("price").alias("price_scaled"),
        F.col("flags").alias("feature_nos"),
        "amounts",
    )
    combined_df = real_df.unionByName(synthetic_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {"example_id": _example_id(), "weight": F.lit(1.0)}
    ).drop("new_no")


@dataclass(frozen=True)
class PurchaseClassifier:
    """Scores rows that have the ``INPUT_COLUMNS``. ``machine`` is None if a class was too small to train on."""

    encoder: Encoder
    machine: KernelMachine | None

    @classmethod
    def from_tables(
        cls, models_df: DataFrame, vocabulary_df: DataFrame
    ) -> "PurchaseClassifier":
        """Load the latest version (highest ``model_no``) from a table of model versions."""
        model = models_df.orderBy(F.desc("model_no")).first()
        if model is None:
            raise ValueError("The table of classifier versions is empty.")
        machine = None
        if model.vectors is not None:
            machine = KernelMachine.from_records(
                model.gamma, model.intercept, model.vectors
            )
        return cls(
            Encoder(
                Scaler(model.price_mean, model.price_scale), materialize(vocabulary_df)
            ),
            machine,
        )

    @classmethod
    def load(cls, store: Store) -> "PurchaseClassifier":
        """Load the classifier written by ``save``."""
        return cls.from_tables(store.read("svm_models"), store.read("vocabulary"))

    def save(self, store: Store) -> None:
        """Save the scaler, SVM, vocabulary, feature names and ``settled`` convergence flag as one version."""
        svm_fields = self.machine.to_records() if self.machine else (None, None, None)
        model_df = create_small_dataframe(
            store.spark,
            [(1, *self.encoder.scaler, *svm_fields)],
            TABLE_SCHEMAS["svm_models"],
        )
        with store.transaction():
            store.replace_all(svm_models=model_df, vocabulary=self.encoder.vocabulary)
            export_feature_names(self.encoder.vocabulary, store, "feature_list")
            store.note(settled=self.machine and self.machine.settled)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the encoded features, ``margin`` and ``prediction``. Also supports streaming DataFrames."""
        vectors_df = with_sparse_flags(self.encoder.encode(df))
        return with_predictions(vectors_df, self.machine).drop("feature_nos", "amounts")

    def score_events(self, events_df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``prediction`` to an event log. Offers repeat, so each distinct offer is scored once."""
        return apply_to_distinct_values(
            events_df,
            INPUT_COLUMNS,
            lambda df: self.score(df).select(*INPUT_COLUMNS, "margin", "prediction"),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each request's ``status`` and JSON ``response``. Without an SVM, valid requests get ``no_model``."""
        offers_df = self.score(explode_request_offers(requests))
        return format_responses(
            offers_df
            if self.machine
            else offers_df.replace("ok", "no_model", ["status"])
        )
