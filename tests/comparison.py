"""Compare Spark results with DuckDB reference results computed from the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from snapmart.queries import prepend_shared_views

TABLES = (
    "loan_snapshots",
    "loan_corrections",
    "snapshot_deliveries",
    "delivery_lines",
    "label_definitions",
    "backfill_requests",
)

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB against the lake layers derived from `data_dir`."""
    with connect(data_dir) as connection:
        relation = connection.sql(prepend_shared_views(statement))
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: list[tuple], types: list[str]) -> list[tuple]:
    """Sort rows by double columns last, so floating-point error cannot misalign the comparison."""
    column_order = sorted(range(len(types)), key=lambda index: types[index] == "double")
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(actual, expected, kind: str) -> bool:
    if kind == "double" and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, duplicates included. Return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = _sort_rows(relation.fetchall(), types)
    actual = _sort_rows(collect_rows(df), types)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if actual_row != expected_row
        and not all(map(_values_match, actual_row, expected_row, types))
    ]
    assert not mismatches[:2], f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)
    return len(actual)
