"""Compare Spark results with DuckDB results or hand-computed expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ambulytics import plain_sql

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(warehouse: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each warehouse table registered as a view."""
    connection = duckdb.connect()
    for path in Path(warehouse).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def fetch_sql_rows(warehouse: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. It may reference the library's queries as ``{{name}}``."""
    with connect_duckdb(warehouse) as connection:
        return connection.sql(plain_sql.expand_subqueries(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, warehouse: str, sql: str) -> int:
    """Assert that column names, types and rows match the query's result, and return the row count."""
    with connect_duckdb(warehouse) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output as a string, without capturing stdout, which is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
    return value == other
