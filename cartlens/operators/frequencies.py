"""Value counts and frequency rankings. Ties are broken by value in ascending code point order.

``weight`` names a column with the number of events per row, so these functions also accept pre-aggregated data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ordering import number_rows
from cartlens.workspace import create_small_dataframe


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count ``n_events`` for each distinct combination of ``columns``, excluding combinations that contain a null."""
    event_count = F.sum(weight) if weight else F.count("*")
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(event_count.alias("n_events"))
    )


def rank_by_frequency(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Return each value with its ``n_events`` and 1-based rank (``place``) by descending frequency."""
    ranked_df = number_rows(
        value_counts(df, [column], weight), [], F.desc("n_events"), column
    )
    return ranked_df.select(
        column, "n_events", (F.col("pos") + 1).cast("int").alias("place")
    )


def top_values(
    df: DataFrame, column: str, k: int, weight: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent values with their ``n_events`` and 1-based rank (``place``)."""
    top_df = (
        value_counts(df, [column], weight).orderBy(F.desc("n_events"), column).limit(k)
    )
    sorted_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("n_events"), column, "n_events"))
        ).alias("top")
    )
    ranked_df = sorted_df.select(F.posexplode("top"))
    return ranked_df.select(
        f"col.{column}", "col.n_events", (F.col("pos") + 1).alias("place")
    )


def keep_top_values(
    df: DataFrame, column: str, k: int, weight: str | None = None
) -> DataFrame:
    """Filter rows to the ``k`` most frequent values and add their rank (``place``). Only k rows are broadcast."""
    return df.join(
        F.broadcast(top_values(df, column, k, weight).drop("n_events")), column
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, and most frequent value with its count."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = value_counts(unpivoted_df, ["column_name", "value"])
    column_names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    sort_key = F.when(F.isnotnull("value"), F.struct(-F.col("n_events"), "value"))
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_values"),
            F.count("value").alias("n_distinct"),
            F.min(sort_key)["value"].alias("top_value"),
            F.max("n_events").alias("top_count"),
        )
    )
