"""Missing-value handling and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.values import nan_to_null
from cartlens.operators.joins import null_safe_join, broadcast_if_small
from cartlens.schema import CATEGORICAL_COLUMNS, UNKNOWN
from cartlens.workspace import materialize


def fill_unknown(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Fill null brands and categories with ``UNKNOWN``. Empty strings are not treated as missing."""
    return df.fillna(UNKNOWN, list(columns))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def aggregate_missing_counts(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return a single row with ``n_rows``, each column's count of nulls and NaNs, and any ``extra_aggs``."""
    missing_counts = [F.count_if(F.isnull(name)).alias(name) for name in columns]
    return nans_to_nulls(df).agg(
        F.count("*").alias("n_rows"), *missing_counts, *extra_aggs
    )


def unpivot_missing_counts(totals_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``aggregate_missing_counts`` to one row per column."""
    missing_df = totals_df.unpivot("n_rows", list(columns), "column_name", "n_missing")
    return missing_df.select("column_name", "n_missing", "n_rows")


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count of nulls and NaNs, along with the total row count."""
    return unpivot_missing_counts(aggregate_missing_counts(df, columns), columns)


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count total, distinct and duplicate rows, comparing on ``columns``."""
    counts_df = nans_to_nulls(df).groupBy(*columns).count()
    totals_df = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_distinct"),
    )
    return totals_df.withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct"))


def flag_duplicates(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Add ``is_repeat``, true when a row with a lower id has the same values in ``columns``. NaN becomes null.

    Only row hashes are shuffled to find candidate duplicates, and only candidates are compared in full. Duplicates
    are grouped with an aggregate rather than a window, so a large group of them never ends up in a single task.
    """
    hashed_df = nans_to_nulls(df).withColumn("_hash", F.xxhash64(*columns))
    dup_hashes_df = broadcast_if_small(
        materialize(
            hashed_df.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
        )
    )
    # Spark reuses identical exchanges: this one for both uses of the candidates, and the input's if it is shuffled.
    candidates_df = null_safe_join(
        hashed_df, dup_hashes_df, ["_hash"], "left_semi"
    ).repartition(id_col)
    joined_df = null_safe_join(
        candidates_df,
        candidates_df.groupBy(*columns).agg(F.min(id_col).alias("_first")),
        columns,
    )
    flagged_df = joined_df.select(
        *df.columns, (F.col(id_col) > F.col("_first")).alias("is_repeat")
    )
    return flagged_df.union(
        null_safe_join(hashed_df, dup_hashes_df, ["_hash"], "left_anti").select(
            *df.columns, F.lit(False)
        )
    )
