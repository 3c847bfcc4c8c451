"""Helpers for comparing query results against DuckDB on the same archive."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from fleetgauge.sources.archive import SCHEMAS, table_path


def connect(archive: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(archive, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result: pa.Table, sql: str, archive: str, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that ``result`` matches the SQL output in any row order. ``ignored_columns`` have no fixed values."""
    with connect(archive) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result.drop_columns(list(ignored_columns)), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or _is_close(left, right), f"got {left}, expected {right}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort by non-float columns first, so that rounding errors cannot change which rows are compared."""
    sort_columns = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_columns.sort(key=lambda column: pa.types.is_floating(column.type))
    return table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    ).to_pylist()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
