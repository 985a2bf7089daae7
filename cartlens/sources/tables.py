"""Read input tables from Parquet files or an upstream job's output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import files
from cartlens.schema import LOG_COLUMNS, TABLE_SCHEMAS
from cartlens.sources.store import Store

# Maps input table names to the job output tables that can substitute for them.
_TABLE_ALIASES = {
    "shop_events": ("events", "log", "sample"),
    "lstm_weights": ("weights",),
}


def _conform_to_event_schema(df: DataFrame) -> DataFrame:
    """Conform an ingested, appended, cleaned or sampled log to the ``shop_events`` schema."""
    if "status" in df.columns:
        df = df.where(F.col("status") == "event")
    if "origin" in df.columns:
        df = df.withColumn(
            "event_no", 2 * F.col("origin_no") + (F.col("origin") == "csv").cast("int")
        )
    return df.withColumnRenamed("line_no", "event_no").select("event_no", *LOG_COLUMNS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema.

    ``data_dir`` may also be the output directory of a job that stored events or a model.
    """
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        store = Store(spark, data_dir)
        for alias in _TABLE_ALIASES.get(name, (name,)):
            if alias in store:
                return (
                    _conform_to_event_schema(store.read(alias))
                    if name == "shop_events"
                    else store.read(alias)
                )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def compute_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> int | None:
    """Hash an input table's file metadata to detect added, removed or rewritten files without opening them."""
    files_df = spark.read.load(
        f"{data_dir}/{{{name},{name}.parquet}}", "binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
