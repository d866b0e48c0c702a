"""Queries for redelivered snapshots and late-arriving corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapmart.operators.deliveries import validate_deliveries, build_delivery_report
from snapmart.plans import corrections, deliveries
from snapmart.plans.layers import build_gold, build_silver
from snapmart.queries.book import LoanBook
from snapmart.sources.scratch import new_scratch_path


def delivery_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is accepted and which one is used for its snapshot."""
    book = LoanBook(spark, data_dir)
    files_df, lines_df = book.deliveries()
    return build_delivery_report(validate_deliveries(files_df, book.months), lines_df)


def delivery_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest accepted files with varying headers as bronze rows, quarantining malformed lines."""
    book = LoanBook(spark, data_dir)
    return deliveries.ingest_deliveries(
        book.empty_lake(), *book.deliveries(), book.months
    )


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extra columns back from a silver layer whose snapshots have different schemas."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    landed_dates = deliveries.land_redeliveries(lake, *book.deliveries(), book.months)
    build_silver(lake, landed_dates)
    output_schema = StructType.fromDDL(
        "line_id long, loan_id string, snapshot_date date, mob int, dpd int,"
        " product string, branch_code string, late_fee double"
    )
    return (lake.silver.read() if landed_dates else spark.range(0)).to(output_schema)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that the redelivered snapshots would add, remove or change."""
    book = LoanBook(spark, data_dir)
    return deliveries.preview_redeliveries(
        book.bronze(), *book.deliveries(), book.months
    )


def snapshot_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite redelivered snapshots in all layers and return the label store."""
    book = LoanBook(spark, data_dir)
    lake = book.backfilled_lake()
    deliveries.apply_redeliveries(lake, *book.deliveries())
    return lake.gold.read()


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving inserts, updates and deletes into stored silver and return the layer."""
    book = LoanBook(spark, data_dir)
    lake = book.silver_lake()
    corrections.merge_corrections(lake, book.corrections())
    return corrections.ensure_correction_id(lake.silver.read())


def corrections_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels added, removed or changed by refreshing the store after corrections."""
    book = LoanBook(spark, data_dir)
    lake = book.silver_lake()
    build_gold(lake, book.months)
    corrections.merge_corrections(lake, book.corrections())
    return corrections.refresh_labels(lake)


def label_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label store as of the start of 2024-06-15, with the corrections made by then."""
    book = LoanBook(spark, data_dir)
    return corrections.get_labels_as_of(
        book.uncorrected_silver(),
        book.corrections(),
        book.months,
        datetime(2024, 6, 15),
    )


def label_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each label with its validity period, for auditing."""
    book = LoanBook(spark, data_dir)
    path = new_scratch_path(spark, "label-versions")
    return corrections.write_label_versions(
        book.uncorrected_silver(), book.corrections(), book.months, path
    )
