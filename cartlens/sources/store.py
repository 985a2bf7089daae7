"""Versioned table storage for a job's output directory, with atomic multi-table commits.

Spark writes every change to a new directory, ``<table>/<version>-<id>``. A JSON manifest in ``_versions``
then lists the directories that make up each table. Readers rely only on the manifest, so they never see
partial writes, and a rerun replaces tables without deleting data. Concurrent writers are not supported.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens import files
from cartlens.functions.times import to_utc_timestamp_ntz
from cartlens.session import run_concurrently
from cartlens.workspace import new_scratch_path

# Options for lossless CSV round trips: preserve whitespace and escape embedded quotes by doubling them.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS, "text": {"lineSep": "\n"}}

# Tiered compaction: this many parts at one level are merged into a single part at the next level. Both write
# amplification and the number of parts therefore grow only logarithmically with the number of changes.
PARTS_PER_MERGE = 16


def _format_timestamps(rows: DataFrame) -> DataFrame:
    """Format timestamps to match the raw log: UTC, with fractional seconds only when nonzero."""
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    timestamp_ntz_cols = [
        name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
    ]
    return rows.withColumns(
        {
            name: F.concat(to_utc_timestamp_ntz(name).cast("string"), F.lit("+00:00"))
            for name in timestamp_cols
        }
        | {name: F.col(name).cast("string") for name in timestamp_ntz_cols}
    )


class Store:
    """Versioned tables in one output directory, plus ``notes``: small JSON metadata such as job progress."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "output")
        self._version = self._latest_version()
        self._state = {"tables": {}, "notes": {}}
        self._in_transaction = False
        if self._version:
            self._state = json.loads(
                files.read_bytes(spark, self._version_file(self._version))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def notes(self) -> dict:
        """A shallow copy of the store's metadata."""
        return dict(self._state["notes"])

    def child(self, name: str) -> "Store":
        """Return the store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.folder}/{name}")

    def paths(self, name: str) -> list[str]:
        """Return the directories containing a table's data files."""
        return [self._path(name, part) for part in self._table(name)["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. For upserted tables, return the latest row per key."""
        return self._latest(name, self._table(name)).drop("_part_no")

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the enclosed changes atomically as one version, rolling back on error."""
        if self._in_transaction:
            yield
            return
        committed_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            files.create(
                self.spark,
                self._version_file(self._version + 1),
                json.dumps(self._state).encode(),
            )
            self._version += 1
        except BaseException:
            self._state = committed_state
            raise
        finally:
            self._in_transaction = False

    def note(self, **metadata) -> None:
        """Save JSON-serializable metadata, overwriting existing values with the same key."""
        with self.transaction():
            self._state["notes"].update(metadata)

    def withdraw(self, *names: str) -> None:
        """Remove the named tables (all by default) from the manifest without deleting their files."""
        with self.transaction():
            for name in names or list(self._state["tables"]):
                self._state["tables"].pop(name, None)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or overwrite a table with ``rows`` and return it as read back from storage."""
        with self.transaction():
            self._state["tables"][name] = self._write(
                name, rows, file_format, partition_by
            )
        return self.read(name)

    def replace_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Overwrite several tables atomically. Pass a callable if building a DataFrame triggers Spark jobs."""

        def write_table(name: str) -> None:
            self.replace(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        with self.transaction():
            run_concurrently(self.spark, write_table, tables)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, merging schemas by column name. Columns missing from either side are read as null."""
        with self.transaction():
            if name not in self:
                self.replace(name, rows)
                return
            old = self._table(name)
            new = self._write(name, rows)
            types = {field["name"]: field["type"] for field in old["fields"]}
            if conflicts := [
                f["name"]
                for f in new["fields"]
                if types.get(f["name"], f["type"]) != f["type"]
            ]:
                raise TypeError(
                    f"Cannot append to {name}: the type of {', '.join(conflicts)} differs."
                )
            old["fields"] += [
                field for field in new["fields"] if field["name"] not in types
            ]
            old["parts"] += new["parts"]
            self._count_change(name)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``keys``, and return them as read back from storage.

        Only the changed rows are written.
        """
        with self.transaction():
            old = self._table(name) if name in self else {"parts": [], "n_changes": 0}
            new = self._write(
                name,
                rows.withColumn(
                    "_part_no", F.lit(old.get("n_changes", len(old["parts"])))
                ),
            )
            self._state["tables"][name] = (
                old | new | {"parts": old["parts"] + new["parts"], "keys": list(keys)}
            )
            self._count_change(name)
        return self._load(name, new).drop("_part_no")

    def _count_change(self, name: str) -> None:
        """Increment the table's change count and compact each level that has reached ``PARTS_PER_MERGE`` parts."""
        table = self._table(name)
        n_changes = table["n_changes"] = (
            table.get("n_changes", len(table["parts"]) - 1) + 1
        )
        while n_changes % PARTS_PER_MERGE == 0:
            to_compact = table | {"parts": table["parts"][-PARTS_PER_MERGE:]}
            table["parts"][-PARTS_PER_MERGE:] = self._write(
                name, self._latest(name, to_compact)
            )["parts"]
            n_changes //= PARTS_PER_MERGE

    def _latest(self, name: str, table: dict) -> DataFrame:
        df = self._load(name, table)
        if keys := table.get("keys"):
            latest_aggs = [
                F.max_by(column, "_part_no").alias(column)
                for column in df.drop(*keys).columns
            ]
            return df.groupBy(*keys).agg(*latest_aggs)
        return df

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"{self.folder} holds no table {name}.")
        return self._state["tables"][name]

    def _path(self, name: str, part: str) -> str:
        return f"{self.folder}/{name}/{part}"

    def _load(self, name: str, table: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table)).options(
            **_FORMAT_OPTIONS[table["format"]]
        )
        return reader.load(
            [self._path(name, part) for part in table["parts"]], table["format"]
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> dict:
        part = f"{self._version + 1:06d}-{uuid.uuid4().hex[:8]}"
        writer = (
            _format_timestamps(rows) if file_format == "csv" else rows
        ).write.options(**_FORMAT_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(self._path(name, part), file_format)
        return {
            "format": file_format,
            "fields": rows.schema.toNullable().jsonValue()["fields"],
            "parts": [part],
        }

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:06d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing the full history."""
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._version_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
