"""Tests for merging late-arriving row-level corrections into an existing lake."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapmart import LabelDefinition, backfill, build_gold, build_silver
from snapmart.plans import ledger
from snapmart.plans.corrections import merge_corrections, refresh_labels
from snapmart.plans.ledger import CorrectionLedger
from snapmart.sources.files import Files
from tests.comparison import collect_rows
from tests.rows import (
    collect_multiset,
    make_correction,
    feed,
    get_file_mtimes,
    collect_loan_labels,
    make_row,
    source,
)

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)

CORRECTIONS = [
    make_correction(1, 9, loan_id="A"),
    make_correction(2, 10, loan_id="A", overdue_amt=100),
    make_correction(3, 10, loan_id="B"),
    make_correction(4, 10, "delete", loan_id="B"),
    make_correction(5, 11, loan_id="new"),
]
EXPECTED_LABELS = [("A", 1), ("C", 0), ("new", 0)]


@pytest.fixture
def filled(spark, lake):
    rows = [
        *[make_row(loan_id=loan_id) for loan_id in "AAB"],
        make_row(loan_id="C", snapshot_date=JUNE),
    ]
    backfill(lake, source(spark, *rows), MAY, JUNE)
    return lake


@pytest.mark.parametrize("broadcast_bytes", [0, ledger.BROADCAST_BYTES])
def test_refresh_reports_label_changes(spark, filled, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(ledger, "BROADCAST_BYTES", broadcast_bytes)
    june_mtimes = [
        get_file_mtimes(layer.folder(JUNE)) for layer in filled.layers.values()
    ]

    assert merge_corrections(filled, feed(spark, *CORRECTIONS)) == [MAY]
    changes_df = refresh_labels(filled)

    assert sorted(collect_rows(changes_df)) == [
        ("A", MAY, 0, 1, "flipped", 2),
        ("B", MAY, 0, None, "removed", 4),
        ("new", MAY, None, 0, "added", 5),
    ]
    assert spark.read.parquet(filled.path("gold/label_changes")).count() == 3
    assert collect_loan_labels(filled.gold.read()) == EXPECTED_LABELS
    assert [
        get_file_mtimes(layer.folder(JUNE)) for layer in filled.layers.values()
    ] == june_mtimes


def test_stale_and_replayed_corrections_leave_layers_unchanged(spark, filled):
    merge_corrections(filled, feed(spark, CORRECTIONS[1], CORRECTIONS[3]))
    merge_corrections(filled, feed(spark, CORRECTIONS[4]))
    refresh_labels(filled)
    layer_mtimes = [get_file_mtimes(layer.path) for layer in filled.layers.values()]

    assert merge_corrections(filled, feed(spark, *CORRECTIONS)) == []
    assert CorrectionLedger(filled).read([MAY]).count() == len(CORRECTIONS)
    assert refresh_labels(filled).count() == 0
    assert [
        get_file_mtimes(layer.path) for layer in filled.layers.values()
    ] == layer_mtimes
    assert collect_loan_labels(filled.gold.read()) == EXPECTED_LABELS


def test_snapshot_rebuild_reapplies_corrections(spark, filled):
    merge_corrections(filled, feed(spark, *CORRECTIONS))
    merged_rows = collect_multiset(filled.silver.read())
    assert [entry.action for entry in build_silver(filled, [MAY], resume=True)] == [
        "kept"
    ]
    build_silver(filled, [MAY])
    assert collect_multiset(filled.silver.read()) == merged_rows
    assert merge_corrections(filled, feed(spark)) == []


def test_single_row_feed_reads_one_ledger_partition_and_applies_one_row(spark, filled):
    june_correction = make_correction(
        6, 9, loan_id="C", snapshot_date=JUNE, overdue_amt=100
    )
    assert merge_corrections(filled, feed(spark, *CORRECTIONS, june_correction)) == [
        MAY,
        JUNE,
    ]
    # Corrupt the June partition so that any attempt to read it fails.
    for file in Path(filled.path(f"bronze/corrections/snapshot_date={JUNE}")).iterdir():
        file.write_text("not Parquet")

    assert merge_corrections(
        filled, feed(spark, make_correction(7, 12, "delete", loan_id="A"))
    ) == [MAY]
    assert collect_multiset(
        CorrectionLedger(filled).winners({MAY: 1}), "correction_id"
    ) == {(7,): 1}
    assert collect_multiset(filled.silver.read(), "loan_id", "correction_id") == {
        ("new", 5): 1,
        ("C", 6): 1,
    }


def test_retry_applies_feed_after_ledger_metadata_write_fails(
    spark, filled, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped halfway")

    merge_corrections(filled, feed(spark, CORRECTIONS[0]))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped halfway"
    ):
        patch.setattr(Files, "write_json", fail_write)
        merge_corrections(filled, feed(spark, *CORRECTIONS))
    assert merge_corrections(filled, feed(spark, *CORRECTIONS)) == [MAY]
    refresh_labels(filled)
    assert collect_loan_labels(filled.gold.read()) == EXPECTED_LABELS


@pytest.mark.parametrize("broadcast_bytes", [0, ledger.BROADCAST_BYTES])
def test_merge_preserves_rows_with_null_loan_id(
    spark, lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ledger, "BROADCAST_BYTES", broadcast_bytes)
    backfill(
        lake,
        source(spark, make_row(loan_id=None), make_row(loan_id=None), make_row()),
        MAY,
        MAY,
    )
    merge_corrections(lake, feed(spark, make_correction(1, 9, "delete")))
    assert collect_multiset(lake.silver.read(), "loan_id") == {(None,): 2}


def test_refresh_preserves_label_definition_per_snapshot(spark, filled):
    build_gold(filled, [JUNE], LabelDefinition(60, 6))
    june_correction = make_correction(
        6, 9, loan_id="C", snapshot_date=JUNE, overdue_amt=100
    )
    merge_corrections(filled, feed(spark, CORRECTIONS[1], june_correction))
    assert collect_multiset(refresh_labels(filled), "loan_id") == {("A",): 1}
    assert collect_multiset(filled.gold.read([JUNE]), "label", "label_def") == {
        (0, "60dpd_6mob"): 1
    }


def test_invalid_corrections_are_quarantined_with_reject_reason(spark, filled):
    invalid_by_reason = {
        "unknown_op": make_correction(1, 9, "UPSERT"),
        "missing_changed_at": {**make_correction(2, 9), "changed_at": None},
        "missing_loan_id": make_correction(3, 9, loan_id=""),
        "unknown_snapshot": make_correction(4, 9, snapshot_date="2023-08-01"),
    }
    assert merge_corrections(filled, feed(spark, *invalid_by_reason.values())) == []
    quarantine_df = spark.read.parquet(filled.path("quarantine/corrections"))
    assert dict(
        collect_rows(quarantine_df.select("reject_reason", "correction_id"))
    ) == {
        reason: correction["correction_id"]
        for reason, correction in invalid_by_reason.items()
    }


def test_initial_feed_is_scanned_once_each_for_quarantine_and_ledger(spark, filled):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    feed_df = feed(spark, *CORRECTIONS)
    assert merge_corrections(
        filled, feed_df.mapInArrow(count_rows, feed_df.schema)
    ) == [MAY]
    assert rows_read.value == 2 * len(CORRECTIONS)


def test_only_valid_corrections_trigger_snapshot_rewrite(spark, filled):
    padded_correction = make_correction(1, 9, loan_id="A", snapshot_date=f" {MAY} ")
    june_correction = make_correction(0, 9, loan_id="C", snapshot_date=JUNE)
    overrides = [
        *[{name: None} for name in ("op", "changed_at", "loan_id", "snapshot_date")],
        {"loan_id": ""},
        {"snapshot_date": "2023-6-1"},
        {"snapshot_date": f"\t{JUNE}"},
    ]
    invalid_rows = [
        {**june_correction, **override, "correction_id": n}
        for n, override in enumerate(overrides, 2)
    ]
    june_mtimes = get_file_mtimes(filled.silver.folder(JUNE))

    assert merge_corrections(
        filled, feed(spark, *[padded_correction, *invalid_rows] * 2)
    ) == [MAY]

    assert CorrectionLedger(filled).latest == {MAY: 1}
    assert get_file_mtimes(filled.silver.folder(JUNE)) == june_mtimes
    assert spark.read.parquet(filled.path("quarantine/corrections")).count() == 2 * len(
        invalid_rows
    )
    merged_rows = collect_multiset(filled.silver.read(), "loan_id", "correction_id")
    assert merged_rows == {("A", 1): 1, ("B", None): 1, ("C", None): 1}


def test_feed_without_valid_corrections_creates_no_ledger_batch(spark, filled):
    invalid_df = feed(spark, make_correction(1, 9, loan_id=None))
    filtered_empty_df = (
        feed(spark, *CORRECTIONS)
        .repartition(2)
        .distinct()
        .filter(F.col("op") == "absent")
    )
    silver_mtimes = get_file_mtimes(filled.silver.path)
    for feed_df in (feed(spark), invalid_df, filtered_empty_df):
        assert merge_corrections(filled, feed_df) == []
    assert get_file_mtimes(filled.silver.path) == silver_mtimes
    assert CorrectionLedger(filled).read([MAY, JUNE]).count() == 0

    assert merge_corrections(filled, feed(spark, *CORRECTIONS)) == [MAY]
    assert CorrectionLedger(filled).latest == {MAY: 1}


def test_quarantines_entire_feed_when_lake_has_no_snapshots(spark, lake):
    assert merge_corrections(lake, feed(spark, *CORRECTIONS)) == []
    assert spark.read.parquet(lake.path("quarantine/corrections")).count() == len(
        CORRECTIONS
    )
