"""Apply the streaming correction feed to the label store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators import corrections
from snapmart.operators.skew import broadcast_if_small
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.plans.corrections import ensure_correction_id
from snapmart.plans.layers import (
    build_gold,
    group_dates_by_definition,
    group_dates_by_types,
)
from snapmart.plans.ledger import CorrectionLedger, WinningCorrections
from snapmart.schema import LOAN_MONTH_KEY
from snapmart.sources.lake import Lake
from snapmart.sources.scratch import ScratchWorkspace
from snapmart.streaming.runs import SettingsMismatchError, start


def stream_label_corrections(
    lake: Lake,
    feed: DataFrame,
    dates: Sequence[date],
    definition: LabelDefinition = STANDARD_LABEL,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert and delete labels in the backfilled snapshots for `dates`; quarantine invalid changes.

    Each micro-batch is first added to the correction ledger, then the ledger's latest correction
    for each key in the batch is applied. Replays and late-arriving older changes therefore cannot
    overwrite newer ones, and rebuilt snapshots keep their corrections. Silver is updated by the
    next merge or rebuild.
    """
    _require_definition(lake, dates, definition)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = lake.path(
            f"quarantine/streamed_corrections/batch_id={batch_id}"
        )
        corrections.get_invalid_corrections(batch_df, dates).write.mode(
            "overwrite"
        ).parquet(quarantine_path)
        _correct_labels(
            lake, corrections.get_valid_corrections(batch_df, dates), definition
        )

    writer = feed.writeStream.foreachBatch(apply_batch)
    return [start(writer, lake, "label_corrections", every, dates=dates)]


def _require_definition(
    lake: Lake, dates: Sequence[date], definition: LabelDefinition
) -> None:
    for stored_definition, group_dates in group_dates_by_definition(
        lake.gold.receipts(dates)
    ):
        if stored_definition != definition:
            message = f"the labels of {group_dates[0]} are {stored_definition.name}, not {definition.name}"
            raise SettingsMismatchError(message)


def _correct_labels(
    lake: Lake, valid_df: DataFrame, definition: LabelDefinition
) -> None:
    """Apply valid corrections, rewriting only the affected gold snapshots, once each.

    Snapshots left partially written by an earlier attempt are rebuilt from silver and the ledger.
    """
    ledger = CorrectionLedger(lake)
    dates = ledger.add(valid_df)
    if not dates:
        return
    _require_definition(lake, dates, definition)
    build_gold(lake, set(dates) - lake.gold.receipts(dates).keys(), definition)
    gold_manifests = lake.gold.require(dates)
    with ScratchWorkspace(lake.spark, "corrections") as workspace:
        batch_keys_df = broadcast_if_small(
            workspace.table(valid_df.select(*LOAN_MONTH_KEY).distinct(), "keys")
        )

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return df.join(batch_keys_df, LOAN_MONTH_KEY, "left_semi")

        effect_dfs = [
            corrections.compute_label_effects(
                filter_to_batch_keys(ledger.read(group_dates)), definition, column_types
            )
            for column_types, group_dates in group_dates_by_types(
                lake.silver.require(dates)
            )
        ]
        latest_df = corrections.get_latest_corrections(
            reduce(DataFrame.union, effect_dfs)
        )
        pending = WinningCorrections(
            _get_unapplied_corrections(
                filter_to_batch_keys(lake.gold.scan(gold_manifests)), latest_df
            ),
            workspace,
        )
        if affected_manifests := {day: gold_manifests[day] for day in pending.dates}:
            new_labels_df = corrections.build_corrected_labels(pending.rows, definition)
            merged_df = pending.merged_into(
                lake.gold.scan(affected_manifests), new_labels_df
            )
            lake.gold.replace(
                merged_df,
                affected_manifests,
                {day: gold_manifests[day].built_from for day in affected_manifests},
            )


def _get_unapplied_corrections(
    labels_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the corrections that upsert or delete a label and are not yet in `labels_df`."""
    stored_df = (
        ensure_correction_id(labels_df)
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.count("*").alias("stored_rows"), F.max("correction_id").alias("stored_id")
        )
    )
    has_effect = F.col("label").isNotNull() | F.col("stored_rows").isNotNull()
    return (
        corrections_df.join(stored_df, LOAN_MONTH_KEY, "left")
        .filter(has_effect & ~F.col("correction_id").eqNullSafe(F.col("stored_id")))
        .drop("stored_rows", "stored_id")
    )
