"""Helpers for comparing query results with each other and against DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendcast.schemas import INPUT_SCHEMAS


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values so that rounding errors cannot affect the order."""
    if isinstance(result, DataFrame):
        result = map(tuple, result.collect())
    elif isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(
        result,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows in any order, with a tolerance for floats only."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def column_by_key(df: DataFrame, value_column: str, key: str = "customer_id") -> dict:
    """Collect a dict that maps the ``key`` column to ``value_column``."""
    return dict(map(tuple, df.select(key, value_column).collect()))


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
