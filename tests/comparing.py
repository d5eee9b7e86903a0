"""Helpers for comparing Spark results against DuckDB results or literal expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.queries import load_duckdb_sql


def run_duckdb(statement: str, store_dir: str) -> pa.Table:
    """Register the store's Parquet files as DuckDB views and run a SQL statement on them."""
    with duckdb.connect() as connection:
        for path in Path(store_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as plain tuples, with decimals as floats and timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row)) for row in zip(*table.to_pydict().values())
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], *, ordered: bool = False
) -> None:
    """Assert that the rows are equal, allowing only for floating-point representation error."""
    actual_rows = to_tuples(actual)
    expected_rows = [tuple(map(_normalize_value, row)) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, store_dir: str
) -> None:
    """Assert that schema and rows match the query's SQL, including order if it ends in ORDER BY."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    statement = load_duckdb_sql(query_name)
    expected = run_duckdb(statement, store_dir)
    assert _column_types(table) == _column_types(
        expected
    ), f"{_column_types(table)} != {_column_types(expected)}"
    ordered = statement.splitlines()[-1].startswith("ORDER BY")
    assert_rows_equal(table, to_tuples(expected), ordered=ordered)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> list:
    return [(x is None, round(x, 6) if isinstance(x, float) else x) for x in row]


def _values_equal(a, b) -> bool:
    if a is not None and b is not None and float in (type(a), type(b)):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-10)
    return a == b
