"""Helpers for comparing DataFrames with DuckDB query results over the same data directory."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing the ``rows_read`` accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    assert len(actual) == len(expected), _format_row_diff(actual, expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(map(_values_match, got, wanted)), _format_row_diff(actual, expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _row_sort_key(row: tuple) -> list:
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key + [value for value in row if isinstance(value, float)]


def _format_row_diff(actual: list[tuple], expected: list[tuple]) -> str:
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    return f"surplus rows {sorted(unexpected, key=_row_sort_key)[:3]}, missing rows {sorted(missing, key=_row_sort_key)[:3]}"
