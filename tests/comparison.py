"""Helpers for order-independent row comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from weektwo.schemas import TABLE_SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that `result` has the same column names, column types and rows as the SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect(data_dir).sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(tuples(actual), tuples(expected))


def _close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]
