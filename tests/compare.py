"""Compare Spark results with DuckDB's, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_glob}')"
        )
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values with nulls first."""

    def sort_key(row):
        return [(v is not None, v) for v in row if not isinstance(v, float)]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that ``df`` has the schema and rows DuckDB returns for ``sql`` on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            str(sql_type).lower().replace(" ", "") for sql_type in expected.types
        ]
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
