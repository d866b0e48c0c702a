"""Apply late-arriving source corrections to the layers and reconstruct point-in-time labels."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.months import column_in_dates
from snapmart.operators import corrections
from snapmart.operators.label_versions import build_label_versions
from snapmart.operators.labels import build_labels
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.plans.layers import (
    build_gold,
    iter_corrected_silver,
    group_dates_by_definition,
)
from snapmart.plans.ledger import CorrectionLedger
from snapmart.sources.lake import Lake
from snapmart.sources.scratch import ScratchWorkspace, materialize, write_table

log = logging.getLogger(__name__)


def merge_corrections(lake: Lake, feed_df: DataFrame) -> list[date]:
    """Merge corrections into stored silver and quarantine invalid ones; return the changed dates.

    `feed_df` may be any subset of the feed, in any order. Its corrections are first added to the
    ledger of all previous ones, so a late arrival cannot overwrite a newer change. Only the latest
    correction per key is applied, and a snapshot is read and rewritten only if it is missing any
    of those. Corrected rows carry their `correction_id`.
    """
    silver_receipts = lake.silver.receipts()
    ledger = CorrectionLedger(lake)
    invalid_df = corrections.get_invalid_corrections(feed_df, silver_receipts)
    write_table(invalid_df, lake.run_path("quarantine/corrections"))
    ledger.add(corrections.get_valid_corrections(feed_df, silver_receipts))

    stale_receipts = {
        day: silver_receipts[day] for day in ledger.lacking(silver_receipts)
    }
    log.info(
        "corrections change %d of %d snapshots",
        len(stale_receipts),
        len(silver_receipts),
    )
    latest_by_date = ledger.latest
    lineage = {
        day: {**stale_receipts[day].built_from, "corrections": latest_by_date[day]}
        for day in stale_receipts
    }
    with ScratchWorkspace(lake.spark, "corrections") as workspace:
        for batch_dates, merged_df in iter_corrected_silver(
            lake, stale_receipts, workspace
        ):
            lake.silver.replace(merged_df, batch_dates, lineage)
    return list(stale_receipts)


def ensure_correction_id(df: DataFrame) -> DataFrame:
    """Add a null `correction_id` column if it is missing, as in a layer with no corrections yet."""
    if "correction_id" in df.columns:
        return df
    return df.withColumn("correction_id", F.lit(None).cast("long"))


def refresh_labels(lake: Lake) -> DataFrame:
    """Rebuild stale gold snapshots after `merge_corrections` and return the changed labels.

    Each snapshot keeps its label definition. The changes are written first, as a new partition of
    `gold/label_changes`, so that downstream consumers see them even if the job then fails.
    """
    gold_receipts = lake.gold.receipts()
    silver_receipts = lake.silver.require(gold_receipts)
    stale_receipts = {
        day: receipt
        for day, receipt in gold_receipts.items()
        if not receipt.covers({"silver": silver_receipts[day].version})
    }
    old_labels_df = lake.gold.scan(gold_receipts).filter(
        column_in_dates("snapshot_date", stale_receipts)
    )
    latest_ids_df = corrections.get_latest_correction_ids(
        CorrectionLedger(lake).read(stale_receipts)
    )
    with ScratchWorkspace(lake.spark, "corrections") as workspace:
        relabelled_dfs = [
            build_labels(silver_df, definition)
            for definition, dates in group_dates_by_definition(stale_receipts)
            for _, silver_df in iter_corrected_silver(
                lake, {day: silver_receipts[day] for day in dates}, workspace
            )
        ]
        new_labels_df = (
            reduce(DataFrame.union, relabelled_dfs) if stale_receipts else old_labels_df
        )
        changes_df = write_table(
            corrections.diff_labels(old_labels_df, new_labels_df, latest_ids_df),
            lake.run_path("gold/label_changes"),
        )
    for definition, dates in group_dates_by_definition(stale_receipts):
        build_gold(lake, dates, definition)
    return changes_df


def get_labels_as_of(
    silver_df: DataFrame,
    feed_df: DataFrame,
    dates: Iterable[date],
    as_of: datetime,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Reconstruct the label store at time `as_of`. `silver_df` must be uncorrected."""
    available_dates = [day for day in dates if day <= as_of.date()]
    valid_df = corrections.get_valid_corrections(
        corrections.filter_as_of(feed_df, as_of), available_dates
    )
    latest_corrections_df = materialize(
        corrections.get_latest_corrections(
            corrections.compute_label_effects(valid_df, definition)
        ),
        "winning-corrections",
    )
    labels_df = build_labels(
        silver_df.filter(F.col("snapshot_date") <= F.lit(as_of.date())), definition
    )
    corrected_df = corrections.build_corrected_labels(
        latest_corrections_df, definition
    ).drop("correction_id")
    return corrections.replace_rows_by_key(
        labels_df, latest_corrections_df, corrected_df
    )


def write_label_versions(
    silver_df: DataFrame,
    feed_df: DataFrame,
    dates: Iterable[date],
    path: str,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Write each label's full version history to `path`. `silver_df` must be uncorrected."""
    effects_df = corrections.compute_label_effects(
        corrections.get_valid_corrections(feed_df, dates), definition
    )
    return write_table(
        build_label_versions(build_labels(silver_df, definition), effects_df), path
    )
