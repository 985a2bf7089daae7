"""Helpers for replaying a stored table into an incremental job in batches, as in a backfill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import files
from cartlens.functions.values import ColumnLike, as_column
from cartlens.workspace import materialize_columns


def split_into_batches(
    df: DataFrame, order_col: ColumnLike, n_batches: int, unit: int = 1
) -> list[DataFrame]:
    """Split rows into consecutive, roughly equal-width ranges of a bigint column, aligned to multiples of ``unit``."""
    order_col = as_column(order_col)
    lower, upper = df.agg(F.min(order_col), F.max(order_col)).first()
    if lower is None:
        return [df]
    starts = sorted(
        {
            (lower + (upper - lower + 1) * i // n_batches) // unit * unit
            for i in range(n_batches)
        }
    )
    return [
        df.where(order_col.between(start, end - 1))
        for start, end in zip(starts, [*starts[1:], upper + 1])
    ]


class LandingZone:
    """A streaming source directory. Each batch has a numbered subdirectory, from which its keys can be read.

    Batches are written as Parquet or, if ``text_column`` is set, as text with the keys in a Parquet sidecar.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        text_column: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.text_column = text_column
        self.pattern = f"{folder}/*/rows"
        self._n_landed = 0
        while files.exists(spark, self._next_folder()):
            self._n_landed += 1

    def _next_folder(self) -> str:
        return f"{self.folder}/{self._n_landed:06d}"

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the landing zone, regardless of their age."""
        if not self._n_landed:
            return df
        existing = self.spark.read.parquet(
            f"{self.folder}/*/keys" if self.text_column else self.pattern
        )
        return materialize_columns(df.join(existing, self.keys, "left_anti"))

    def land(self, df: DataFrame) -> None:
        """Write a batch to the landing zone atomically."""
        staging_path = files.make_staging_path(self.folder)
        if self.text_column:
            df.select(self.text_column).write.text(f"{staging_path}/rows")
            df.select(self.keys).write.parquet(f"{staging_path}/keys")
        else:
            df.write.parquet(f"{staging_path}/rows")
        files.commit_staged_path(self.spark, staging_path, self._next_folder())
        self._n_landed += 1
