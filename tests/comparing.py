"""Helpers to query a warehouse directory with DuckDB and compare results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from feedlake.sources.warehouse import SCHEMAS


def run_sql(sql: str, warehouse_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(warehouse_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, warehouse_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, warehouse_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, including duplicates, with a float tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sorted_tables = (
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
