"""Line-by-line parsing of the raw CSV log against the declared nine-column schema.

Lines are split here rather than by Spark's CSV reader, because a line with a malformed field is still an event,
while a line with the wrong number of fields is not, and a header may appear anywhere. The same functions
work on a table of lines, a directory of files or a stream; columns other than ``line`` pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.text import (
    field_text,
    is_decimal_number,
    parse_decimal_number,
    parse_whole_number,
    split_fields,
)
from cartlens.functions.times import parse_instant
from cartlens.schema import LOG_COLUMNS, LOG_HEADER, LOG_TYPES

PARSERS = {
    "timestamp": parse_instant,
    "bigint": parse_whole_number,
    "double": parse_decimal_number,
}
INFERRED_TYPES = ("bigint", "double", "string")


def _with_fields(lines: DataFrame) -> DataFrame:
    # Wrapping the split in explode() stops the optimizer from inlining it into every downstream filter on a field.
    return lines.select("*", F.explode(F.array(split_fields("line"))).alias("_fields"))


def _is_data_line() -> Column:
    return (F.col("line") != LOG_HEADER) & (F.size("_fields") == len(LOG_COLUMNS))


def _extract_raw_fields() -> dict[str, Column]:
    return {
        name: field_text(F.get("_fields", index))
        for index, name in enumerate(LOG_COLUMNS)
    }


def _cast_fields(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {
            name: PARSERS[dtype](name)
            for name, dtype in LOG_TYPES.items()
            if dtype in PARSERS
        }
    )


def field_texts(lines: DataFrame) -> DataFrame:
    """Return the data lines with each log column as an unquoted string."""
    return (
        _with_fields(lines)
        .where(_is_data_line())
        .withColumns(_extract_raw_fields())
        .drop("line", "_fields")
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse the data lines into typed events. Empty or malformed fields become null."""
    return _cast_fields(field_texts(lines))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Tag each line with a ``status``: ``event`` (with typed columns), ``header`` or ``rejected``."""
    status = (
        F.when(_is_data_line(), "event")
        .when(F.col("line") == LOG_HEADER, "header")
        .otherwise("rejected")
    )
    tagged = _with_fields(lines).withColumns(
        {"status": status, "_fields": F.when(_is_data_line(), F.col("_fields"))}
    )
    return _cast_fields(tagged.withColumns(_extract_raw_fields())).drop("_fields")


def narrowest_type_index(column: str) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a field, or null for null and NaN."""
    return (
        F.when(F.isnull(column) | (F.col(column) == "NaN"), None)
        .when(parse_whole_number(column).isNotNull(), 0)
        .when(is_decimal_number(column), 1)
        .otherwise(2)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits every value, per file and column."""
    fields = (
        _with_fields(lines)
        .where(_is_data_line())
        .select("file_name", F.posexplode("_fields").alias("place", "field"))
        .withColumn("text", field_text("field"))
    )
    grouped = fields.select(
        "file_name", "place", narrowest_type_index("text").alias("width")
    ).groupBy("file_name", "place")
    return grouped.agg(
        F.count("width").alias("n_values"), F.max("width").alias("width")
    ).select(
        "file_name",
        F.get(F.lit(list(LOG_COLUMNS)), "place").alias("column_name"),
        "n_values",
        F.get(F.lit(list(INFERRED_TYPES)), "width").alias("inferred_type"),
    )
