"""Helpers for comparing a DataFrame with the result of a DuckDB query on the same tables."""

import math
import time
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            source = f"read_parquet('{files}', hive_partitioning = false)"
            conn.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM {source}")
        return conn.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in deterministic order, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual, expected = to_sorted_rows(result), sorted(expected, key=_sort_key)
    mismatches = [(a, e) for a, e in zip(actual, expected) if not _rows_equal(a, e)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, to_sorted_rows(expected))


def wait_until(condition: Callable[[], object], timeout: float = 120) -> None:
    """Poll until a running stream satisfies `condition`, failing after `timeout` seconds."""
    deadline = time.monotonic() + timeout
    while not condition():
        assert (
            time.monotonic() < deadline
        ), f"Nothing came of {timeout} seconds of waiting."
        time.sleep(0.1)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors do not change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_equal, actual, expected))


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
