"""Queries that build and rebuild the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.panel import loan_months
from snapmart.operators.silver import (
    cast_columns_with_errors,
    compare_decimal_and_float_dpd,
)
from snapmart.parameters import LabelDefinition, month_starts
from snapmart.plans.audits import plan_requests, read_label_store
from snapmart.plans.backfill import backfill, catch_up
from snapmart.plans.layers import build_gold, build_silver, ingest_bronze
from snapmart.queries.book import LoanBook
from snapmart.sources.scratch import new_scratch_path


def label_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 24 months from CSV through bronze, silver and gold, and return the label store."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    backfill(lake, book.csv_export(), book.months[0], book.months[-1])
    return read_label_store(lake)


def bronze_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first month's bronze snapshot from CSV, as a scheduled run would."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    ingest_bronze(lake, book.csv_export(), book.months[:1])
    return lake.bronze.read(book.months[:1])


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze by partitioning the CSV export into raw monthly snapshots."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    ingest_bronze(lake, book.csv_export(), book.months)
    return lake.bronze.read()


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from stored bronze, casting columns and deriving days past due."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    ingest_bronze(lake, book.source, book.months)
    build_silver(lake, book.months)
    return lake.silver.read()


def silver_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and then rebuild only the last month's silver snapshot."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    ingest_bronze(lake, book.source, book.months)
    build_silver(lake, book.months[-1:])
    build_silver(lake, book.months[-1:])
    return lake.silver.read(book.months[-1:])


def gold_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and then rebuild only the last month's labels."""
    book = LoanBook(spark, data_dir)
    lake = book.silver_lake()
    build_gold(lake, book.months[-1:])
    build_gold(lake, book.months[-1:])
    return lake.gold.read(book.months[-1:])


def gold_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label store with 2024 relabelled as 60 DPD at month 8 and 2023 unchanged."""
    lake = LoanBook(spark, data_dir).backfilled_lake()
    build_gold(
        lake, month_starts("2024-01-01", "2024-12-01"), LabelDefinition(dpd=60, mob=8)
    )
    return read_label_store(lake)


def monthly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label store after a backfill and an incremental load as of 2025-02-15."""
    book = LoanBook(spark, data_dir)
    lake = book.backfilled_lake()
    catch_up(lake, book.source, "2025-02-15")
    return lake.gold.read()


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot dates that each requested backfill must process."""
    requests_df = LoanBook(spark, data_dir).table("backfill_requests")
    return plan_requests(requests_df, new_scratch_path(spark, "rejected-requests"))


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every source row to the expected types and list the columns that failed to parse."""
    return cast_columns_with_errors(LoanBook(spark, data_dir).snapshots())


def silver_decimal_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delinquency computed from exact decimals with days past due from 32-bit floats."""
    return compare_decimal_and_float_dpd(LoanBook(spark, data_dir).bronze())


def loan_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by loan and snapshot, flagging duplicate and conflicting keys."""
    return loan_months(LoanBook(spark, data_dir).silver())
