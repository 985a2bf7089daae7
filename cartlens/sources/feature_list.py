"""Text import and export of the classifier's ordered feature names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.text import trim_whitespace
from cartlens.operators.joins import null_safe_join
from cartlens.operators.ordering import number_rows
from cartlens.schema import CATEGORICAL_COLUMNS
from cartlens.sources.store import Store
from cartlens.sources.text_files import read_numbered_lines

# Escape sequences that keep each exported name on a single line.
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def _parse_feature_names(lines: DataFrame) -> DataFrame:
    return lines.select("feature_no", trim_whitespace("line").alias("name")).where(
        F.col("name") != ""
    )


def to_vocabulary(lines: DataFrame) -> DataFrame:
    """Map each trimmed ``name`` to its ``feature_no``, keeping the lowest for duplicate names."""
    return (
        _parse_feature_names(lines)
        .groupBy("name")
        .agg(F.min("feature_no").alias("feature_no"))
    )


def describe_features(lines: DataFrame) -> DataFrame:
    """Parse each non-empty name into ``source_column`` and ``level``, and flag duplicates with ``is_repeat``."""
    name = F.col("name")
    source = F.when(name == "price", "price")
    level = F.when(name == "price", None)
    for column in CATEGORICAL_COLUMNS:
        has_prefix = name.startswith(f"{column}_")
        source = source.when(has_prefix, column)
        level = level.when(has_prefix, F.substr(name, F.lit(len(column) + 2)))
    first_occurrences = to_vocabulary(lines).withColumnRenamed("feature_no", "first_no")
    return null_safe_join(
        _parse_feature_names(lines), first_occurrences, ["name"]
    ).select(
        "feature_no",
        "name",
        source.alias("source_column"),
        level.alias("level"),
        (F.col("feature_no") > F.col("first_no")).alias("is_repeat"),
    )


def _escape_name(name: Column) -> Column:
    for character, escaped in _ESCAPES.items():
        name = F.replace(name, F.lit(character), F.lit(escaped))
    return name.alias("line")


def export_feature_names(features: DataFrame, store: Store, table: str) -> None:
    """Write the names in feature order, one per line. Part files are ordered by file name."""
    store.replace(
        table,
        features.orderBy("feature_no").select(_escape_name(F.col("name"))),
        "text",
    )


def import_feature_names(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the ``feature_no`` and unescaped ``name`` of each line written by ``export_feature_names``."""

    def unescape_line_breaks(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")
        )

    name = F.array_join(
        F.transform(F.split("line", r"\\\\"), unescape_line_breaks), "\\"
    )
    return read_numbered_lines(spark, paths).select(
        F.col("line_no").alias("feature_no"), name.alias("name")
    )


def verify_export(features: DataFrame, store: Store, table: str) -> None:
    """Raise ``ValueError`` unless importing the exported text gives the same names in the same order."""
    expected = number_rows(features, [], "feature_no").select("pos", "name")
    actual = import_feature_names(store.spark, store.paths(table))
    if (
        not expected.union(actual)
        .groupBy("pos", "name")
        .count()
        .where(F.col("count") != 2)
        .isEmpty()
    ):
        raise ValueError(
            f"The exported feature list {table} does not read back as it was written."
        )
