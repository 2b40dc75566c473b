"""Helpers for writing test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwork.sources.stored_table import VersionedTable
from siftwork.sources.tables import SCHEMAS

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_feed_files(feed_dir: Path, table: str, *batches: Iterable[tuple]) -> str:
    """Add one Parquet file per batch to the feed directory, with increasing modification times."""
    feed_dir.mkdir(exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(feed_dir.iterdir()))):
        write_rows(feed_dir / f"{file_index}.parquet", table, rows)
        os.utime(feed_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)
    return str(feed_dir)


def records(data_dir: str, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def duckdb_query(data_dir: str, sql: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = duckdb_query(data_dir, sql)
    types = [
        _DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual_df.dtypes}: {expected.columns} {types}"
    assert_rows(actual_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fails_after_writing(version: int):
    """Simulate a stream crash after ``version`` is written but before its batch is committed to the checkpoint."""
    original_append = VersionedTable.append

    def append_and_crash(table, df, batch_version):
        original_append(table, df, batch_version)
        if batch_version == version:
            raise OSError("simulated crash")

    with patch.object(VersionedTable, "append", append_and_crash):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
