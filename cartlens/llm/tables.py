"""Read corpus input tables and draw size-limited samples for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.draws import seeded_uniform
from cartlens.workspace import materialize, create_small_dataframe

# The embeddings table also has an ``embedding`` column, left undeclared to preserve its stored precision.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory), casting declared columns and passing others through."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    declared_fields = [
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    ]
    return df.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in declared_fields
        }
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_rows(df: DataFrame, key_col: str, max_rows: int, seed: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``draw``, a new column determined only by the seed and key."""
    with_draw_df = df.withColumn("draw", seeded_uniform(seed, "sample", key_col))
    # Without the filter, every partition would send its own ``max_rows`` rows to the final sort.
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        with_draw_df.where(F.col("draw") < oversample_fraction)
        .orderBy("draw")
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Uniformly sample untruncated labelled texts within the row and byte limits, as ``draw``, ``label`` and ``text``.

    Null texts, null ids and labels other than 0 and 1 are excluded. Rows are deduplicated by id, keeping the
    maximum label and the first text in sort order.
    """
    valid_labels_df = labels.where(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    sampled_labels_df = sample_rows(valid_labels_df.dropna(), "doc_id", max_rows, seed)
    examples_df = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels_df), "doc_id")
    )
    sample_df = materialize(
        examples_df.groupBy("draw").agg(
            F.max("label").alias("label"), F.min("text").alias("text")
        )
    )
    remaining_bytes, excluded_draws = max_bytes, []
    for draw, n_bytes in sorted(
        sample_df.select("draw", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            excluded_draws.append((draw,))
    return sample_df.join(
        F.broadcast(
            create_small_dataframe(
                sample_df.sparkSession, excluded_draws, "draw double"
            )
        ),
        "draw",
        "left_anti",
    )
