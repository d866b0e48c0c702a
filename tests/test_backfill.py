"""Test backfill, resume and incremental catch-up across the bronze, silver and gold layers."""

from pathlib import Path

import pytest

from snapmart import (
    LabelDefinition,
    Lake,
    backfill,
    build_gold,
    build_silver,
    catch_up,
    ingest_bronze,
    month_starts,
)
from snapmart.operators.silver import DECIMAL_MONEY_TYPES
from snapmart.plans.audits import check_silver, reconcile_counts
from snapmart.plans.label_sets import build_label_sets
from snapmart.plans.status import get_lake_status
from snapmart.sources.snapshot_table import MissingSnapshotError
from tests.comparison import collect_rows
from tests.rows import (
    collect_multiset,
    get_file_mtimes,
    collect_loan_labels,
    make_row,
    silver,
    source,
)

MONTHS = MAY, JUNE, JULY = month_starts("2023-05-01", "2023-07-01")


@pytest.fixture
def export(spark):
    return source(
        spark,
        make_row(loan_id="A", overdue_amt=100),
        make_row(loan_id="A", overdue_amt=200, installment_num=7, snapshot_date=JUNE),
        make_row(loan_id="B", snapshot_date=f" {JUNE} "),
        make_row(loan_id="B", snapshot_date=JUNE),
        make_row(loan_id="mid-month", snapshot_date="2023-05-15"),
        make_row(loan_id="undated", snapshot_date=None),
    )


def get_built_snapshots(report):
    return [
        (entry.layer, entry.snapshot_date)
        for entry in report
        if entry.action == "built"
    ]


def get_non_current_snapshots(lake):
    return [status[:3] for status in get_lake_status(lake) if status.state != "current"]


def test_backfill_reports_all_snapshots_and_is_idempotent(lake, export):
    for _ in range(2):
        report = backfill(lake, export, "2023-05-20", "2023-07-01")
        assert get_built_snapshots(report) == [
            (layer, day) for layer in lake.layers for day in MONTHS
        ]
        assert [entry.rows for entry in report] == [1, 3, 0, 1, 3, 0, 1, 2, 0]
        assert collect_loan_labels(lake.gold.read()) == [("A", 1), ("B", 0), ("B", 0)]


def test_backfill_matches_per_snapshot_runs(spark, lake, export, tmp_path):
    backfill(lake, export, MAY, JULY)
    incremental_lake = Lake(spark, str(tmp_path / "stepwise"))
    for day in reversed(MONTHS):
        ingest_bronze(incremental_lake, export, [day])
        build_silver(incremental_lake, [day])
        build_gold(incremental_lake, [day])
    for name, layer in lake.layers.items():
        assert collect_multiset(
            incremental_lake.layers[name].read()
        ) == collect_multiset(layer.read())


def test_silver_sort_preserves_duplicates_null_ids_and_invalid_mob(spark, lake):
    # The installment numbers deliberately include null, empty, unparseable and negative values.
    installments = (7, None, 6, "", "six", -1, 6)
    rows = [
        make_row(loan_id=loan_id, installment_num=n)
        for n in installments
        for loan_id in ("A", None, "")
    ]
    backfill(lake, source(spark, *rows), MAY, JUNE)
    assert collect_multiset(lake.silver.read()) == collect_multiset(
        silver(spark, *rows)
    )
    assert collect_multiset(lake.gold.read(), "loan_id") == {("A",): 2, (None,): 4}


def test_ingest_accepts_mid_month_snapshot_date(lake, export):
    ingest_bronze(lake, export, ["2023-05-15"])
    assert collect_multiset(lake.bronze.read(), "loan_id") == {("mid-month",): 1}


def test_invalid_or_reversed_date_range_writes_nothing(lake, export):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        backfill(lake, export, "2023-05-01", "2023-7-1")
    assert backfill(lake, export, JULY, MAY) == []
    assert not Path(lake.root).exists()


@pytest.mark.parametrize("build", [build_silver, build_gold])
def test_layer_build_requires_valid_date_and_upstream_snapshot(lake, build):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        build(lake, ["May"])
    with pytest.raises(MissingSnapshotError):
        build(lake, [MAY])


def test_resume_skips_completed_snapshots_and_overwrites_partial_writes(
    spark, lake, export
):
    ingest_bronze(lake, export, MONTHS)
    build_silver(lake, [MAY])
    uncommitted_df = silver(spark, make_row(loan_id="debris")).drop("snapshot_date")
    uncommitted_df.write.parquet(lake.silver.folder(JUNE))
    committed_mtimes = {
        **get_file_mtimes(lake.bronze.path),
        **get_file_mtimes(lake.silver.folder(MAY)),
    }
    assert get_non_current_snapshots(lake) == [
        ("silver", JUNE, "unfinished"),
        ("silver", JULY, "missing"),
        *[("gold", day, "missing") for day in MONTHS],
    ]

    report = backfill(lake, "a source that is not needed again", MAY, JULY, resume=True)

    assert get_built_snapshots(report) == [
        ("silver", JUNE),
        ("silver", JULY),
        *[("gold", d) for d in MONTHS],
    ]
    assert committed_mtimes.items() <= get_file_mtimes(lake.root).items()
    assert collect_loan_labels(lake.gold.read()) == [("A", 1), ("B", 0), ("B", 0)]


def test_resume_rebuilds_stale_snapshots_after_input_or_config_change(
    spark, lake, export
):
    backfill(lake, export, MAY, JUNE)
    ingest_bronze(lake, source(spark, make_row(loan_id="restated")), [MAY])
    assert get_non_current_snapshots(lake) == [
        ("silver", MAY, "stale"),
        ("gold", MAY, "stale"),
    ]

    assert get_built_snapshots(backfill(lake, export, MAY, JUNE, resume=True)) == [
        ("silver", MAY),
        ("gold", MAY),
    ]
    assert get_non_current_snapshots(lake) == []
    relabel_report = backfill(
        lake, export, MAY, JUNE, LabelDefinition(60, 7), resume=True
    )
    assert get_built_snapshots(relabel_report) == [("gold", MAY), ("gold", JUNE)]


def test_relabelling_clears_snapshot_when_no_rows_match(lake, export):
    backfill(lake, export, MAY, JUNE)
    build_gold(lake, [MAY], LabelDefinition(60, 7))
    assert collect_multiset(lake.gold.read(), "loan_id", "label_def") == {
        ("B", "30dpd_6mob"): 2
    }


def test_catch_up_builds_pending_months_with_stored_config(lake, export):
    backfill(lake, export, MAY, MAY, LabelDefinition(60, 7), types=DECIMAL_MONEY_TYPES)
    mtimes_before = get_file_mtimes(lake.root)

    report = catch_up(lake, export, "2023-07-15")

    assert get_built_snapshots(report) == [
        (layer, day) for layer in lake.layers for day in (JUNE, JULY)
    ]
    assert collect_multiset(lake.gold.read(), "loan_id", "label", "label_def") == {
        ("A", 1, "60dpd_7mob"): 1
    }
    assert dict(lake.silver.read().dtypes)["balance"] == "decimal(18,2)"
    mtimes_after = get_file_mtimes(lake.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert catch_up(lake, export, "2023-07-15") == []
    assert get_file_mtimes(lake.root) == mtimes_after


def test_catch_up_ingests_late_arriving_snapshot(spark, lake, export, caplog):
    may_only_df = source(spark, make_row(loan_id="A"))
    backfill(lake, may_only_df, MAY, MAY)
    catch_up(lake, may_only_df, "2023-06-01")
    assert "no rows for 2023-06-01 yet" in caplog.text
    assert catch_up(lake, export, "2023-06-01") == []

    assert get_built_snapshots(catch_up(lake, export, "2023-06-02")) == [
        (layer, JUNE) for layer in lake.layers
    ]
    assert collect_loan_labels(lake.gold.read()) == [("A", 0), ("B", 0), ("B", 0)]
    assert catch_up(lake, export, "2023-06-03") == []


def test_catch_up_completes_late_snapshot_after_failure(
    spark, lake, export, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped halfway")

    backfill(lake, source(spark, make_row(loan_id="A")), MAY, JUNE)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped halfway"
    ):
        patch.setattr(lake.gold, "replace", fail_write)
        catch_up(lake, export, "2023-06-02")
    catch_up(lake, export, "2023-06-02")
    assert (get_non_current_snapshots(lake), lake.gold.read([JUNE]).count()) == ([], 2)


def test_catch_up_raises_on_empty_lake(lake, export):
    with pytest.raises(MissingSnapshotError, match="run a backfill"):
        catch_up(lake, export, JULY)


def test_reconciliation_detects_unexpected_data_file(spark, lake, export):
    backfill(lake, export, MAY, JUNE)
    silver(spark, make_row()).drop("snapshot_date").write.mode("append").parquet(
        lake.silver.folder(MAY)
    )
    assert sorted(collect_rows(reconcile_counts(lake, export, [MAY, JUNE]))) == [
        ("2023-05-01", 1, 1, 2, 1),
        ("2023-06-01", 3, 3, 3, 2),
        ("all", 4, 4, 5, 3),
    ]


def test_invalid_rows_are_written_with_failed_rules(spark, tmp_path):
    silver_df = silver(
        spark, make_row(), make_row(loan_id="X", customer_id=None, tenure=3)
    )
    check_silver(silver_df, str(tmp_path / "failing"))
    invalid_df = spark.read.parquet(str(tmp_path / "failing")).select(
        "loan_id", "failed_rules"
    )
    assert collect_rows(invalid_df) == [("X", ["missing_id", "past_tenure"])]


def test_label_sets_overwrite_only_requested_definition_and_snapshot(spark, tmp_path):
    path = str(tmp_path / "sets")
    definitions_df = spark.sql(
        "VALUES (30, 6), (60, 6) AS requests(dpd_threshold, mob)"
    )
    silver_df = silver(spark, make_row(overdue_amt=100), make_row(snapshot_date=JUNE))
    build_label_sets(silver_df, definitions_df, [MAY, JUNE], path)
    labels_df = build_label_sets(
        silver(spark), definitions_df.filter("dpd_threshold = 60"), [JUNE], path
    )
    assert sorted(
        collect_multiset(labels_df, "label_def", "snapshot_date", "label").elements()
    ) == [
        ("30dpd_6mob", MAY, 1),
        ("30dpd_6mob", JUNE, 0),
        ("60dpd_6mob", MAY, 0),
    ]
