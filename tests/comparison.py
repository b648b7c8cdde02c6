"""Helpers for comparing query results with each other and with DuckDB reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pegflow import plain_sql
from pegflow.sources.schemas import RAW_SCHEMAS


def run_sql(statement: str, source: str) -> pa.Table:
    """Run a statement in an in-process DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, source: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_sql(plain_sql.build_statement(name), source)


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values and then by their floats."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted((tuple(record.values()) for record in records(result)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small tolerance for floats."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
