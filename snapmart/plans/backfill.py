"""Full, resumed and incremental loads of all three layers over a range of months."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from snapmart.operators.silver import FLOAT_MONEY_TYPES
from snapmart.parameters import STANDARD_LABEL, LabelDefinition, month_starts, parse_day
from snapmart.plans.layers import (
    SnapshotReport,
    Source,
    build_gold,
    build_silver,
    ingest_bronze,
)
from snapmart.sources.files import Files
from snapmart.sources.lake import Lake
from snapmart.sources.snapshot_table import MissingSnapshotError

log = logging.getLogger(__name__)


def backfill(
    lake: Lake,
    source: Source,
    start: str | date,
    end: str | date,
    definition: LabelDefinition = STANDARD_LABEL,
    *,
    types: Mapping[str, str] = FLOAT_MONEY_TYPES,
    resume: bool = False,
) -> list[SnapshotReport]:
    """Build bronze, silver and gold for the first day of every month from `start` to `end`.

    The source is read once, and each layer runs as one job over all months. With `resume`,
    completed snapshots are skipped unless their upstream snapshot or the settings have changed.
    """
    months = month_starts(start, end)
    return [
        *ingest_bronze(lake, source, months, resume=resume),
        *build_silver(lake, months, types, resume=resume),
        *build_gold(lake, months, definition, resume=resume),
    ]


def catch_up(lake: Lake, source: Source, run_date: str | date) -> list[SnapshotReport]:
    """Incrementally load new months up to `run_date`, using the last completed month's settings.

    Gold is written last, so its latest monthly snapshot is the high-water mark. Trailing months
    may be empty only because their data had not reached the export yet. They are retried on every
    later run date until data arrives for them or for a later month.
    """
    run_date = parse_day(run_date)
    gold_receipts = {
        day: receipt for day, receipt in lake.gold.receipts().items() if day.day == 1
    }
    if not gold_receipts:
        raise MissingSnapshotError(
            f"{lake.root} has no completed month to continue: run a backfill"
        )
    last_completed = max(gold_receipts)
    fs = Files(lake.spark, lake.root)
    checkpoint_path = lake.path("progress/catch_up.json")
    checkpoint = fs.read_json(checkpoint_path) or {}
    retry_months = list(map(parse_day, checkpoint.get("unfinished", [])))
    if checkpoint.get("run_date", "") < run_date.isoformat():
        retry_months = sorted(
            {*retry_months, *_get_trailing_empty_months(lake, gold_receipts)}
        )
    new_months = month_starts(last_completed, run_date)[1:]
    if not retry_months and not new_months:
        log.info("nothing is due: the store is complete up to %s", last_completed)
        return []

    fs.write_json(
        checkpoint_path, {"unfinished": [day.isoformat() for day in retry_months]}
    )
    definition = LabelDefinition(
        **gold_receipts[last_completed].built_from["definition"]
    )
    silver_receipts = lake.silver.receipts(gold_receipts) or lake.silver.require(
        [last_completed]
    )
    types = silver_receipts[max(silver_receipts)].built_from["types"]
    pending_months = sorted({*retry_months, *new_months})
    report = [
        *ingest_bronze(
            lake,
            source,
            sorted({*pending_months} - {*_get_delivered_months(lake, pending_months)}),
        ),
        *build_silver(lake, pending_months, types, resume=True),
        *build_gold(lake, pending_months, definition, resume=True),
    ]
    fs.write_json(checkpoint_path, {"run_date": run_date.isoformat()})
    for day in _get_trailing_empty_months(lake, pending_months):
        log.warning(
            "the export has no rows for %s yet: a later run will look again", day
        )
    return report


def _get_delivered_months(lake: Lake, months: Iterable[date]) -> list[date]:
    """Return the `months` whose bronze snapshot has rows or was redelivered empty."""
    bronze_receipts = lake.bronze.receipts(months)
    return [
        day
        for day, receipt in bronze_receipts.items()
        if receipt.rows or "delivery" in receipt.built_from
    ]


def _get_trailing_empty_months(lake: Lake, months: Iterable[date]) -> list[date]:
    bronze_receipts = lake.bronze.receipts(months)
    last_delivered = max(_get_delivered_months(lake, bronze_receipts), default=date.min)
    return [day for day in bronze_receipts if day > last_delivered]
