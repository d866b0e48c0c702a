"""Build each layer's snapshots from its upstream layer.

Each step processes any number of dates in one Spark job. A rerun overwrites the same snapshots and
leaves the others unchanged. With `resume`, a complete snapshot is skipped unless its upstream
snapshot or the settings have changed since it was built. Silver and gold are always built with the
corrections in the lake's ledger applied.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from snapmart.concurrency import run_concurrently
from snapmart.operators.bronze import build_bronze_rows
from snapmart.operators.labels import build_labels
from snapmart.operators.silver import FLOAT_MONEY_TYPES, transform_to_silver
from snapmart.parameters import STANDARD_LABEL, LabelDefinition, parse_day
from snapmart.plans.ledger import CorrectionLedger, apply_ledger_corrections
from snapmart.sources.lake import Lake
from snapmart.sources.loan_export import CsvExport, read_export
from snapmart.sources.scratch import ScratchWorkspace
from snapmart.sources.snapshot_table import SnapshotManifest, SnapshotTable

log = logging.getLogger(__name__)

Source = str | CsvExport | DataFrame


class SnapshotReport(NamedTuple):
    """The result of a run for one snapshot of one layer. `action` is `built` or `kept`."""

    layer: str
    snapshot_date: date
    action: str
    rows: int


def _build_snapshots(
    lake: Lake,
    layer: str,
    lineage: Mapping[date, dict],
    build_df: Callable[[list[date]], DataFrame],
    resume: bool,
) -> list[SnapshotReport]:
    """Build and write the pending snapshots. `lineage` maps each date to its dependencies."""
    table = lake.layers[layer]
    manifests = table.receipts(lineage) if resume else {}
    skipped_counts = {
        day: manifest.rows
        for day, manifest in manifests.items()
        if manifest.covers(lineage[day])
    }
    pending_dates = [day for day in lineage if day not in skipped_counts]
    built_counts = (
        table.replace(build_df(pending_dates), pending_dates, lineage)
        if pending_dates
        else {}
    )
    return [
        SnapshotReport(
            layer, day, "kept" if day in skipped_counts else "built", row_count
        )
        for day, row_count in sorted({**skipped_counts, **built_counts}.items())
    ]


def _require_manifests(
    table: SnapshotTable, dates: Iterable[str | date]
) -> dict[date, SnapshotManifest]:
    manifests = table.require(map(parse_day, dates))
    for day, manifest in manifests.items():
        log.info("found %d rows in %s", manifest.rows, table.folder(day))
    return manifests


def _group_dates_by_value(
    values_by_date: Mapping[date, dict],
) -> list[tuple[dict, list[date]]]:
    """Return a `(value, dates)` pair for each distinct value."""
    groups = defaultdict(list)
    for day, value in values_by_date.items():
        groups[json.dumps(value)].append(day)
    return [(values_by_date[days[0]], days) for days in groups.values()]


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by snapshot date, splitting large snapshots across multiple tasks."""
    return df.hint("rebalance", "snapshot_date")


def _build_silver(
    lake: Lake,
    lineage: Mapping[date, dict],
    build_uncorrected_df: Callable[[list[date]], DataFrame],
    types: Mapping[str, str],
    resume: bool,
    order_by: str | None = None,
) -> list[SnapshotReport]:
    ledger = CorrectionLedger(lake)
    latest_batches = ledger.latest
    lineage = {
        day: {**sources, "types": dict(types)} for day, sources in lineage.items()
    }
    for day in lineage.keys() & latest_batches:
        lineage[day]["corrections"] = latest_batches[day]
    with ScratchWorkspace(lake.spark, "corrections") as workspace:

        def build_corrected_df(days: list[date]) -> DataFrame:
            applied_batches = {day: 0 for day in days if day in latest_batches}
            df = apply_ledger_corrections(
                build_uncorrected_df(days), ledger, applied_batches, types, workspace
            )
            # Sort by the partition column first so the partitioned write does not add its own sort.
            return (
                df.sortWithinPartitions("snapshot_date", order_by) if order_by else df
            )

        return _build_snapshots(lake, "silver", lineage, build_corrected_df, resume)


def iter_corrected_silver(
    lake: Lake, manifests: Mapping[date, SnapshotManifest], workspace: ScratchWorkspace
) -> Iterator[tuple[list[date], DataFrame]]:
    """Yield stored silver snapshots with pending corrections applied, grouped by column types."""
    ledger = CorrectionLedger(lake)
    for types, days in group_dates_by_types(manifests):
        group_manifests = {day: manifests[day] for day in days}
        silver_df = lake.silver.scan(group_manifests)
        yield days, apply_ledger_corrections(
            silver_df, ledger, ledger.lacking(group_manifests), types, workspace
        )


def ingest_bronze(
    lake: Lake, source: Source, dates: Iterable[str | date], *, resume: bool = False
) -> list[SnapshotReport]:
    """Ingest the snapshots for `dates` from the source in a single pass."""

    def build_bronze_df(days: list[date]) -> DataFrame:
        return _repartition_for_write(
            build_bronze_rows(read_export(lake.spark, source), days)
        )

    return _build_snapshots(
        lake, "bronze", {parse_day(day): {} for day in dates}, build_bronze_df, resume
    )


def build_silver(
    lake: Lake,
    dates: Iterable[str | date],
    types: Mapping[str, str] = FLOAT_MONEY_TYPES,
    *,
    resume: bool = False,
) -> list[SnapshotReport]:
    """Build the silver snapshots for `dates` from stored bronze.

    Each bronze file holds one snapshot, so no shuffle is needed. Snapshots with different schemas
    are built in separate jobs; otherwise the zero fill would populate columns a snapshot lacks.
    Each file is sorted by month on book so that labelling can skip other months' Parquet pages.
    """
    bronze_manifests = _require_manifests(lake.bronze, dates)

    def build_uncorrected_df(days: list[date]) -> DataFrame:
        return transform_to_silver(
            lake.bronze.scan({day: bronze_manifests[day] for day in days}), types
        )

    def build_schema_group(days: list[date]) -> list[SnapshotReport]:
        lineage = {day: {"bronze": bronze_manifests[day].version} for day in days}
        return _build_silver(
            lake, lineage, build_uncorrected_df, types, resume, order_by="mob"
        )

    schema_groups = _group_dates_by_value(
        {day: manifest.schema for day, manifest in bronze_manifests.items()}
    )
    group_reports = run_concurrently(
        lake.spark, build_schema_group, [days for _, days in schema_groups]
    )
    return sorted(report for reports in group_reports for report in reports)


def build_silver_from_source(
    lake: Lake,
    source: Source,
    dates: Iterable[str | date],
    types: Mapping[str, str] = FLOAT_MONEY_TYPES,
) -> list[SnapshotReport]:
    """Build silver directly from the source without writing a bronze copy."""

    def build_uncorrected_df(days: list[date]) -> DataFrame:
        return _repartition_for_write(
            transform_to_silver(
                build_bronze_rows(read_export(lake.spark, source), days), types
            )
        )

    return _build_silver(
        lake,
        {parse_day(day): {} for day in dates},
        build_uncorrected_df,
        types,
        resume=False,
    )


def build_gold(
    lake: Lake,
    dates: Iterable[str | date],
    definition: LabelDefinition = STANDARD_LABEL,
    *,
    resume: bool = False,
) -> list[SnapshotReport]:
    """Build the gold label snapshots for `dates` from stored silver."""
    silver_manifests = _require_manifests(lake.silver, dates)
    lineage = {
        day: {"silver": manifest.version, "definition": asdict(definition)}
        for day, manifest in silver_manifests.items()
    }
    with ScratchWorkspace(lake.spark, "corrections") as workspace:

        def build_gold_df(days: list[date]) -> DataFrame:
            silver_groups = iter_corrected_silver(
                lake, {day: silver_manifests[day] for day in days}, workspace
            )
            label_dfs = [
                build_labels(silver_df, definition) for _, silver_df in silver_groups
            ]
            # Labels are much smaller than silver, so shuffling them into well-sized files is cheap.
            return _repartition_for_write(reduce(DataFrame.union, label_dfs))

        return _build_snapshots(lake, "gold", lineage, build_gold_df, resume)


def group_dates_by_types(
    silver_manifests: Mapping[date, SnapshotManifest],
) -> list[tuple[dict, list[date]]]:
    """Group silver snapshot dates by the column types they were built with."""
    return _group_dates_by_value(
        {
            day: manifest.built_from["types"]
            for day, manifest in silver_manifests.items()
        }
    )


def group_dates_by_definition(
    gold_manifests: Mapping[date, SnapshotManifest],
) -> list[tuple[LabelDefinition, list[date]]]:
    """Group gold snapshot dates by the label definition they were built with."""
    groups = _group_dates_by_value(
        {
            day: manifest.built_from["definition"]
            for day, manifest in gold_manifests.items()
        }
    )
    return [(LabelDefinition(**definition), days) for definition, days in groups]


def rebuild_from_bronze(lake: Lake, dates: Iterable[date]) -> list[SnapshotReport]:
    """Bring silver and gold up to date with bronze, preserving each snapshot's build settings."""
    dates, reports = list(dates), []
    for types, days in group_dates_by_types(lake.silver.require(dates)):
        reports += build_silver(lake, days, types, resume=True)
    for definition, days in group_dates_by_definition(lake.gold.require(dates)):
        reports += build_gold(lake, days, definition, resume=True)
    return reports
