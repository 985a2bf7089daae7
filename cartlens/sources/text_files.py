"""Read directories of text files into DataFrames with one row per line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.joins import join_lookup
from cartlens.operators.ordering import WindowFrames
from cartlens.workspace import pin_partitions


def select_lines(text_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``file_name``, ``line`` and any extra columns from a text source."""
    line = F.expr(r"trim(TRAILING '\r' FROM value)")
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"), line.alias("line"), *extra_cols
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files into ``file_name`` and ``line`` columns, stripping line endings."""
    return select_lines(spark.read.text(paths, lineSep="\n"))


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream incoming text files, regardless of file age, with the same schema as ``read_lines``."""
    return select_lines(
        spark.readStream.option("maxFileAge", "36500d").text(input_dir, lineSep="\n")
    )


def read_numbered_lines(
    spark: SparkSession, paths: str | list[str], first_line_no: int = 0
) -> DataFrame:
    """Read lines with a sequential ``line_no``, starting at ``first_line_no`` and spanning files in path order.

    Each task reads its file splits in order, so a first pass only needs to keep the line count of each split.
    Line numbers are then assigned lazily in the pass that consumes them.
    """
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "piece"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    lines = pin_partitions(
        select_lines(spark.read.text(paths, lineSep="\n"), file_split, row_id)
    )
    offsets = (
        lines.groupBy("piece")
        .agg(F.count("*").alias("size"), F.max("row").alias("last"))
        .select(
            "piece",
            (
                F.sum("size").over(WindowFrames([], "piece").forwards())
                - 1
                - F.col("last")
            ).alias("offset"),
        )
    )
    line_no = F.col("row") + F.col("offset") + first_line_no
    return join_lookup(lines, offsets, ["piece"]).select(
        line_no.alias("line_no"), "file_name", "line"
    )


def list_new_files(
    spark: SparkSession, input_dir: str, seen_df: DataFrame
) -> list[str]:
    """List the paths in ``input_dir`` whose ``file_name`` is not in ``seen_df``, without opening any files."""
    files_df = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("path", "_metadata.file_name")
    )
    # Spark readers treat paths as glob patterns, so escape any metacharacters.
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
        for row in files_df.join(seen_df, "file_name", "anti").collect()
    ]
