"""Intermediate tables. Computed ones live in the folder that all machines share, ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(files.qualify_path(spark, configured_dir) + "/")
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="cartlens-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    materialized_df = rows.checkpoint()
    materialized_df._own_folder = (
        materialized_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return materialized_df


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for large tables whose readers benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    materialized_df._own_folder = path
    return materialized_df


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Keep partitioning stable across actions without persisting. Spark would re-split files by available cores."""
    spark, jdf = rows.sparkSession, rows._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames materialized by this module, which must not be read again. Ignore any others."""
    for df in dfs:
        if path := vars(df).pop("_own_folder", None):
            fs, hadoop_path = files.get_filesystem_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model parameters. Arrow avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
