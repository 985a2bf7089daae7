"""Shared test helpers for creating input tables and comparing rows."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.schema import TABLE_SCHEMAS

START_TIME = datetime(2023, 4, 1, tzinfo=UTC)


def get_data_dir(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf{scale_factor}"


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(module, name: str, call_number: int, after_call: bool = False):
    """Return a patch that raises ``SimulatedCrash`` instead of, or right after, the given call to a function."""
    original_func = getattr(module, name)
    call_counter = count(1)

    def call_or_crash(*args):
        if next(call_counter) != call_number:
            return original_func(*args)
        if after_call:
            original_func(*args)
        raise SimulatedCrash

    return mock.patch.object(module, name, call_or_crash)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet files. Omitted columns are null, and omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def frame_of(rows: DataFrame | pa.Table, *order: str) -> pd.DataFrame:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pandas().sort_values(list(order), ignore_index=True)


def to_sorted_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with float and list columns last in the sort key."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    rows = list(rows)
    inexact_indices = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }

    def sort_key(row: tuple) -> list:
        indices = sorted(range(len(row)), key=lambda i: i in inexact_indices)
        return [(0, 0) if row[i] is None else (1, row[i]) for i in indices]

    return sorted(rows, key=sort_key)


def _is_close(found, expected) -> bool:
    if isinstance(expected, list | tuple):
        return (
            found is not None
            and len(found) == len(expected)
            and all(map(_is_close, found, expected))
        )
    if isinstance(expected, float) and found is not None:
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    found, expected = to_sorted_rows(found), to_sorted_rows(expected)
    assert len(found) == len(
        expected
    ), f"{len(found)} rows instead of {len(expected)}: {found[:3]} / {expected[:3]}"
    mismatches = [pair for pair in zip(found, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {mismatches[0][0]} instead of {mismatches[0][1]}"


def assert_matches_sql(found: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert found.column_names == expected.column_names
    assert found.schema.types == expected.schema.types
    assert_rows(found, expected)
