"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import importlib
import importlib.util
import math

import duckdb
from pyspark.sql import DataFrame

from ranktide.plans import Plan
from ranktide.schemas import INPUT_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(plan: Plan) -> str | None:
    """Return the DuckDB reference query for a plan, or None if it has none."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    ]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
