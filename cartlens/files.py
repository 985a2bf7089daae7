"""Small-file I/O on any Hadoop-compatible file system. PySpark only exposes this through its JVM gateway."""

import uuid

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_staging_path(path: str) -> str:
    """Return a unique staging path in the same directory as ``path``."""
    return f"{path}.{uuid.uuid4().hex}.draft"


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically. An existing file is never overwritten."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, path)


def commit_staged_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to ``path``, which must not already exist."""
    fs, target_path = get_filesystem_and_path(spark, path)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_filesystem_and_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(f"{path} was written by another job.")
