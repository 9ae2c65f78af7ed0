"""Order-insensitive comparison of tables, with a tolerance for floating point."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from pipmill.queries.catalog import build_duckdb_sql
from pipmill.sources.tables import SCHEMAS, table_path
from tests.support.builders import make_arrow_table


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def select(
    data_dir: str, statement: str, columns: str = "*", **table_overrides: list
) -> list[tuple]:
    """Select columns from a DuckDB statement, optionally overriding tables with the given rows."""
    with connect_duckdb(data_dir) as connection:
        for table, rows in table_overrides.items():
            connection.from_arrow(make_arrow_table(table, rows)).create_view(table)
        return connection.sql(
            f"SELECT {columns} FROM ({build_duckdb_sql(statement)})"
        ).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_duckdb_sql(statement))
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, tuple | list) and isinstance(other, tuple | list):
        return len(value) == len(other) and all(map(_values_match, value, other))
    if isinstance(value, float) and isinstance(other, float | int):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
