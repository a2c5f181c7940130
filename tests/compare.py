"""Helpers for comparing Spark results with expected results computed in DuckDB or Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stocklane.plans.statements import expand_placeholders
from stocklane.sources.catalog import RAW_TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's raw tables registered as views."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def run_sql(folder: Path | str, sql: str) -> list[tuple]:
    """Expand any ``{{name}}`` placeholders, run the query in DuckDB, and return its rows."""
    with connect(folder) as connection:
        return connection.execute(expand_placeholders(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    with connect(folder) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in cursor.description
        ]
        assert actual_df.dtypes == expected_dtypes
        assert_rows(actual_df, cursor.fetchall())


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates and ignoring order. Doubles are compared with a tolerance."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> list:
    """Build a sort key that compares strings first, so floating-point error cannot reorder rows."""
    string_values = [value if isinstance(value, str) else "" for value in row]
    normalized_values = [
        (value is None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    ]
    return [string_values, normalized_values]
