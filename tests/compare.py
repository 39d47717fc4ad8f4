"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value) -> str:
    """Return a value's sort key. Nulls, floats and lists all map to the empty string."""
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return "" if value is None or isinstance(value, float | list) else repr(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    are_floats = isinstance(actual, float) and isinstance(expected, float)
    return are_floats and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=1e-12
    )


def _sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
    records = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(records, key=lambda row: [_sort_key(value) for value in row.values()])


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert _is_close(
            [*actual_row.values()], [*expected_row.values()], tolerance
        ), f"{actual_row} instead of {expected_row}"
