"""Ingest snapshots that the source redelivers as raw CSV files."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapmart.concurrency import run_concurrently
from snapmart.functions.months import column_in_dates
from snapmart.operators.deliveries import (
    validate_deliveries,
    parse_delivered_rows,
    get_rejected_lines,
    diff_snapshots,
)
from snapmart.plans.layers import SnapshotReport, rebuild_from_bronze
from snapmart.sources.lake import Lake
from snapmart.sources.scratch import materialize, write_table
from snapmart.sources.snapshot_table import overwrite_partitions

log = logging.getLogger(__name__)


def _collect_latest_files(validated_df: DataFrame) -> list[Row]:
    """Collect the latest accepted files; at most one per snapshot date, so safe on the driver."""
    return (
        validated_df.filter("is_latest")
        .select("delivery_id", "snapshot_date", "extra")
        .collect()
    )


def _filter_lines_by_files(lines_df: DataFrame, files: list[Row]) -> DataFrame:
    return lines_df.filter(
        F.col("delivery_id").isin([file.delivery_id for file in files])
    )


def _write_per_delivery(df: DataFrame, path: str) -> DataFrame:
    """Write one partition per delivery, without a shuffle since lines arrive grouped by file."""
    overwrite_partitions(df, path, "delivery_id")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _write_delivery_audit(
    lake: Lake, deliveries_df: DataFrame, dates: Iterable[date]
) -> DataFrame:
    return write_table(
        validate_deliveries(deliveries_df, dates), lake.run_path("audit/deliveries")
    )


def _quarantine_rejected_lines(
    lake: Lake, validated_df: DataFrame, lines_df: DataFrame
) -> None:
    _write_per_delivery(
        get_rejected_lines(validated_df, lines_df),
        lake.path("quarantine/delivery_lines"),
    )


def ingest_deliveries(
    lake: Lake, deliveries_df: DataFrame, lines_df: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Write each accepted file's rows to its own partition and return the stored table.

    Superseded files are also retained. The layers' snapshots are not modified.
    """
    validated_df = _write_delivery_audit(lake, deliveries_df, dates)
    _quarantine_rejected_lines(lake, validated_df, lines_df)
    return _write_per_delivery(
        parse_delivered_rows(validated_df, lines_df), lake.path("bronze/deliveries")
    )


def preview_redeliveries(
    bronze_df: DataFrame,
    deliveries_df: DataFrame,
    lines_df: DataFrame,
    dates: Iterable[date],
) -> DataFrame:
    """Return the loans that `apply_redeliveries` would insert, delete or update in `bronze_df`."""
    validated_df = materialize(validate_deliveries(deliveries_df, dates), "deliveries")
    latest_files = _collect_latest_files(validated_df)
    existing_df = bronze_df.filter(
        column_in_dates("snapshot_date", [file.snapshot_date for file in latest_files])
    )
    return diff_snapshots(
        existing_df,
        parse_delivered_rows(
            validated_df, _filter_lines_by_files(lines_df, latest_files), ()
        ),
    )


def land_redeliveries(
    lake: Lake, deliveries_df: DataFrame, lines_df: DataFrame, dates: Iterable[date]
) -> list[date]:
    """Overwrite bronze with each date's latest accepted file; return the dates that have one.

    Each snapshot gets exactly the columns of its file, plus `line_id` and `delivery_id` for
    row-level lineage. A file with no valid lines empties its snapshot. Files that have already
    been loaded are skipped.
    """
    validated_df = _write_delivery_audit(lake, deliveries_df, dates)
    latest_files = _collect_latest_files(validated_df)
    lineage = {
        file.snapshot_date: {"delivery": file.delivery_id} for file in latest_files
    }
    loaded_dates = {
        day
        for day, receipt in lake.bronze.receipts(lineage).items()
        if receipt.covers(lineage[day])
    }
    pending_files = [
        file for file in latest_files if file.snapshot_date not in loaded_dates
    ]
    _quarantine_rejected_lines(
        lake, validated_df, _filter_lines_by_files(lines_df, pending_files)
    )
    files_by_schema = defaultdict(list)
    for file in pending_files:
        log.info(
            "delivery %d replaces snapshot %s", file.delivery_id, file.snapshot_date
        )
        files_by_schema[tuple(file.extra)].append(file)

    def load_schema_group(extra_columns: tuple[str, ...]) -> None:
        files = files_by_schema[extra_columns]
        parsed_df = parse_delivered_rows(
            validated_df, _filter_lines_by_files(lines_df, files), extra_columns
        )
        snapshot_dates = [file.snapshot_date for file in files]
        lake.bronze.replace(
            parsed_df.hint("rebalance", "snapshot_date"), snapshot_dates, lineage
        )

    run_concurrently(lake.spark, load_schema_group, files_by_schema)
    return sorted(lineage)


def apply_redeliveries(
    lake: Lake, deliveries_df: DataFrame, lines_df: DataFrame
) -> list[SnapshotReport]:
    """Overwrite redelivered snapshots in bronze, then rebuild them in silver and gold."""
    dates = land_redeliveries(lake, deliveries_df, lines_df, lake.bronze.receipts())
    return rebuild_from_bronze(lake, dates)
