"""Reader for CSV files with varying column order and count. Columns are resolved by name from each file's header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.text import field_text, split_fields
from cartlens.operators.joins import join_lookup
from cartlens.sources.event_log import INFERRED_TYPES, PARSERS, narrowest_type_index
from cartlens.sources.text_files import select_lines


def _read_raw_fields_by_header(
    spark: SparkSession, paths: str | list[str], names: Sequence[str]
) -> DataFrame:
    """Return each data line's ``file_path`` and the requested columns as strings named ``text_<index>``."""
    source = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("order")
    lines = select_lines(source, "_metadata.file_path", sort_key)
    headers = lines.groupBy("file_path").agg(F.min_by("line", "order").alias("header"))
    header_names = F.transform(
        split_fields(F.ltrim("header", F.lit("\ufeff"))), field_text
    )
    column_indices = F.array(
        *[F.array_position(header_names, name).cast("int") - 1 for name in names]
    )
    layouts = headers.select(
        "*", column_indices.alias("places"), F.size(header_names).alias("n_fields")
    )
    data_lines = join_lookup(lines.drop("order"), layouts, ["file_path"]).where(
        F.col("line") != F.col("header")
    )
    # Wrapping the split in explode() stops the optimizer from inlining it into the filter.
    records = data_lines.withColumn(
        "fields", F.explode(F.array(split_fields("line")))
    ).where("size(fields) = n_fields")
    raw_fields = [
        field_text(F.get("fields", F.col("places")[i])).alias(f"text_{i}")
        for i in range(len(names))
    ]
    return records.select("file_path", *raw_fields)


def read_by_header(
    spark: SparkSession,
    paths: str | list[str],
    names: Sequence[str],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the ``file_path`` and named columns of every line whose field count matches its file's header.

    Missing columns and empty or malformed fields become null. Columns not listed in ``types`` are inferred as
    the narrowest of bigint, double and string that fits all their values, which requires an extra pass.
    """
    raw_df, types = _read_raw_fields_by_header(spark, paths, names), dict(types or {})
    columns = dict(zip(names, raw_df.columns[1:]))
    if undeclared := [name for name in names if name not in types]:
        type_indices = raw_df.agg(
            *[F.max(narrowest_type_index(columns[name])) for name in undeclared]
        ).first()
        types |= {
            name: INFERRED_TYPES[-1 if index is None else index]
            for name, index in zip(undeclared, type_indices)
        }
    parsers = PARSERS | {"string": F.col}
    return raw_df.select(
        "file_path",
        *[parsers[types[name]](column).alias(name) for name, column in columns.items()],
    )
