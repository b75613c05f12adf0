"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same input files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterhouse.model import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows nulls first, comparing float columns last so rounding error cannot reorder them."""

    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            repr(value) if isinstance(value, list | dict) else value,
        )

    records = list(records)
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(records[0])), key=float_indices.__contains__)
        if records
        else []
    )
    return sorted(
        records, key=lambda row: [sort_key(row[index]) for index in sort_indices]
    )


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _rows_approx_equal(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_same_rows(rows(result), rows(expected))


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
