"""Helpers for comparing query results with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dinelink import schemas


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        path = data_dir / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = df.select(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, expected_row


def _sort_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        float_values = [value for value in row.values() if isinstance(value, float)]
        return (
            repr(
                [0.0 if isinstance(value, float) else value for value in row.values()]
            ),
            float_values,
        )

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right and type(left) is type(right)
