"""Feature encoding for the classifier: standardised price, and one-hot brand and category.

Each categorical column has at most one active feature, so a row stores two indices instead of a thousand columns.
A null index means no active feature: either the dropped first level or an out-of-vocabulary level.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.arrays import sorted_without_nulls
from cartlens.functions.values import is_finite, purchase_label
from cartlens.operators.cleaning import fill_unknown
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.operators.ordering import by_sorting, position, previous_value
from cartlens.operators.scaling import (
    Scaler,
    build_moment_aggs,
    fit_scaler_from_moments,
    scaler_of,
)
from cartlens.schema import CATEGORICAL_COLUMNS
from cartlens.workspace import materialize, release_materialized, create_small_dataframe

FLAG_COLUMNS = ("brand_feature", "category_feature")


def feature_name(column: str) -> Column:
    """Return the one-hot feature name for a row's value in ``column``, such as ``brand_acme``."""
    return F.concat(F.lit(f"{column}_"), column)


def select_labelled_events(events_df: DataFrame) -> DataFrame:
    """Select the label and model inputs of events with a finite price, excluding time, entity ids and session."""
    valid_df = fill_unknown(events_df.where(is_finite("price")))
    return valid_df.select(
        "event_no", purchase_label().alias("label"), "price", *CATEGORICAL_COLUMNS
    )


def normalise_levels(df: DataFrame) -> DataFrame:
    """Normalise brands and categories for lookup at serving time by filling nulls and lowercasing."""
    return fill_unknown(df).withColumns(
        {column: F.lower(column) for column in CATEGORICAL_COLUMNS}
    )


def summarise_levels(events_df: DataFrame, *keys: str) -> DataFrame:
    """Compute all encoder statistics in one scan: event counts and price moments per brand, category and key."""
    grouped = fill_unknown(events_df).groupBy(*CATEGORICAL_COLUMNS, *keys)
    return materialize(
        grouped.agg(F.count("*").alias("n_events"), *build_moment_aggs("price"))
    )


def build_vocabulary(summary_df: DataFrame) -> DataFrame:
    """Return ``feature_no``, ``name`` and ``n_events`` for price and each column's sorted levels except the first."""
    price = F.struct(F.lit("price").alias("name"), F.col("n_values").alias("n_events"))
    levels = [
        F.struct(feature_name(column).alias("name"), "n_events")
        for column in CATEGORICAL_COLUMNS
    ]
    observed_df = summary_df.select(F.posexplode(F.array(price, *levels))).select(
        "pos", "col.*"
    )
    default_df = create_small_dataframe(
        summary_df.sparkSession,
        [(0, "price", 0)],
        "column_no int, name string, n_events bigint",
    )
    counts_df = (
        default_df.union(observed_df)
        .groupBy("column_no", "name")
        .agg(F.sum("n_events").alias("n_events"))
    )
    ranked_df = by_sorting(counts_df, [], "column_no", "name").scan(
        pos=position(), column_before=previous_value("column_no")
    )
    features_df = ranked_df.where(
        (F.col("pos") == 0) | (F.col("column_before") == F.col("column_no"))
    )
    # Each categorical column up to and including this one dropped a level, so shift the index by column_no.
    return features_df.select(
        (F.col("pos") - F.col("column_no")).alias("feature_no"), "name", "n_events"
    )


def encode_flags_as_names(
    events_df: DataFrame,
) -> tuple[DataFrame, Scaler, tuple[int, int]]:
    """Return labelled events with feature names in ``FLAG_COLUMNS``, a scaler and class sizes, using one aggregation."""
    class_size_agg = F.array(*[F.count_if(F.col("label") == label) for label in (0, 1)])
    scaler, class_sizes, *first_levels = events_df.agg(
        scaler_of("price"), class_size_agg, *map(F.min, CATEGORICAL_COLUMNS)
    ).first()
    flags = {
        flag_col: F.when(F.col(column) != first_level, feature_name(column))
        for flag_col, column, first_level in zip(
            FLAG_COLUMNS, CATEGORICAL_COLUMNS, first_levels
        )
    }
    return events_df.withColumns(flags), Scaler(*scaler), tuple(class_sizes)


def with_sparse_flags(encoded_df: DataFrame) -> DataFrame:
    """Add the active features as sparse indices (``feature_nos``) and values (``amounts``, which allows fractions)."""
    feature_nos = sorted_without_nulls(*FLAG_COLUMNS)
    return encoded_df.withColumns(
        {
            "feature_nos": feature_nos,
            "amounts": F.array_repeat(F.lit(1.0), F.size(feature_nos)),
        }
    )


@dataclass(frozen=True)
class Encoder:
    """A price scaler and a vocabulary of unique feature names, stored as a DataFrame regardless of size."""

    scaler: Scaler
    vocabulary: DataFrame

    @classmethod
    def fit(cls, events_df: DataFrame) -> "Encoder":
        """Fit the scaler and vocabulary on events."""
        encoder = cls.from_summary(summary_df := summarise_levels(events_df))
        release_materialized(summary_df)
        return encoder

    @classmethod
    def from_summary(cls, summary_df: DataFrame) -> "Encoder":
        """Fit the scaler and vocabulary from the output of ``summarise_levels``."""
        vocabulary_df = (
            build_vocabulary(summary_df)
            .where(F.col("n_events") > 0)
            .select("feature_no", "name")
        )
        return cls(fit_scaler_from_moments(summary_df), materialize(vocabulary_df))

    @cached_property
    def _measured_vocabulary(self) -> DataFrame:
        return broadcast_if_small(self.vocabulary.select("name", "feature_no"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``price_scaled`` and the feature indices in ``FLAG_COLUMNS``."""
        encoded_df = fill_unknown(df).withColumn(
            "price_scaled", self.scaler.apply("price")
        )
        for flag_col, column in zip(FLAG_COLUMNS, CATEGORICAL_COLUMNS):
            lookup_df = self._measured_vocabulary.toDF("_name", flag_col)
            encoded_df = null_safe_join(
                encoded_df.withColumn("_name", feature_name(column)),
                lookup_df,
                ["_name"],
                "left",
            )
        return encoded_df.drop("_name")

    def as_csv_lines(self, encoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Format rows as dense CSV for tools without sparse support: numeric ``passthrough_cols``, then every feature.

        Each line is built by padding with zeros between active features, so this scales to any number of features.
        """
        n_flags = self.vocabulary.where(F.col("name") != "price").count()
        numeric_fields = [
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in (*passthrough_cols, "price_scaled")
        ]
        parts = [F.concat_ws(",", *numeric_fields)]
        last_index = F.lit(0)
        for flag_col in FLAG_COLUMNS:
            parts.append(
                F.concat(
                    F.repeat(
                        F.lit(",0"), (F.col(flag_col) - last_index - 1).cast("int")
                    ),
                    F.lit(",1"),
                )
            )
            last_index = F.coalesce(flag_col, last_index)
        parts.append(F.repeat(F.lit(",0"), (n_flags - last_index).cast("int")))
        return encoded_df.select(F.concat_ws("", *parts).alias("line"))
