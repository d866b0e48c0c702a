"""Test helpers for building source rows and collecting results. All loan data is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.bronze import blanks_as_null
from snapmart.operators.silver import transform_to_silver
from tests.comparison import collect_rows
from tests.odd_book import SCHEMAS

VALID_ROW = {
    "loan_id": "L1",
    "customer_id": "C1",
    "loan_start_date": "2022-11-01",
    "tenure": 10,
    "installment_num": 6,
    "loan_amt": 1000,
    "due_amt": 100,
    "paid_amt": 100,
    "overdue_amt": 0,
    "balance": 400,
    "snapshot_date": "2023-05-01",
    "product": "cash",
}


def make_row(**values) -> dict:
    """Build a source row for a non-delinquent loan at the label month, overridden by `values`."""
    return {
        name: None if v is None else str(v)
        for name, v in {**VALID_ROW, **values}.items()
    }


def make_correction(
    correction_id: int, hour: int, op: str = "upsert", **values
) -> dict:
    """Build a correction record from `make_row`, timestamped at `hour` on 2023-07-01."""
    metadata = {
        "correction_id": correction_id,
        "op": op,
        "changed_at": datetime(2023, 7, 1, hour),
    }
    return {**metadata, **make_row(**values)}


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the source table `table_name`."""
    with settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
        )


def source(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "loan_snapshots", list(rows))


def feed(spark: SparkSession, *corrections: dict) -> DataFrame:
    return table(spark, "loan_corrections", list(corrections))


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    return transform_to_silver(blanks_as_null(source(spark, *rows)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows, optionally limited to `columns`, ignoring order but keeping duplicates."""
    return Counter(collect_rows(df.select(*columns) if columns else df))


def collect_loan_labels(labels_df: DataFrame) -> list[tuple[str, int]]:
    return sorted(collect_rows(labels_df.select("loan_id", "label")))


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
