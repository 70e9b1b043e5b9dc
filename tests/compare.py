"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "export_daily",
    "export_intraday",
    "export_lines",
    "warehouse_jobs",
    "refresh_runs",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_is_close, left, right)), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple[str, str]:
        return repr(
            [value for value, is_float in zip(row, float_mask) if not is_float]
        ), repr(row)

    return sorted(zip(*columns), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return repr(left) == repr(right)
