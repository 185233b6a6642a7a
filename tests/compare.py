"""Helpers for comparing Spark results with reference results computed by DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from heliofeed.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    assert _columns(actual_table) == _columns(expected)
    assert_same_rows(_to_tuples(actual_table), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Floats compare approximately; NaN equals NaN."""
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
