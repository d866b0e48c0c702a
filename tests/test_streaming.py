"""Streaming tests that add input batch by batch, restarting the job and checking its output."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from snapmart import CsvExport, LabelDefinition, backfill
from snapmart.plans.corrections import merge_corrections
from snapmart.plans.status import get_lake_status
from snapmart.schema import build_correction_feed_schema, build_string_schema
from snapmart.streaming import monitors
from snapmart.streaming.corrections import stream_label_corrections
from snapmart.streaming.layers import stream_bronze, stream_labels
from snapmart.streaming.replay import replay, replay_as_csv
from snapmart.streaming.runs import SettingsMismatchError, await_queries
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

MONTHS = MAY, JUNE, SEPTEMBER = date(2023, 5, 1), date(2023, 6, 1), date(2023, 9, 1)


@pytest.fixture
def arrive(spark, lake, tmp_path):
    """Return a helper that appends rows to the input directory and runs a job to process them."""

    def run(job, df, months=MONTHS, **job_kwargs):
        input_dir = str(tmp_path / "inbox")
        df.coalesce(1).write.mode("append").parquet(input_dir)
        schema = (
            build_correction_feed_schema()
            if "op" in df.columns
            else build_string_schema()
        )
        await_queries(
            job(
                lake,
                spark.readStream.schema(schema).parquet(input_dir),
                months,
                **job_kwargs,
            )
        )

    return run


def test_late_and_malformed_rows_are_appended_exactly_once(spark, lake, arrive):
    arrive(
        stream_labels,
        source(spark, make_row(loan_id="A"), make_row(loan_id="B", snapshot_date=JUNE)),
    )
    arrive(
        stream_labels,
        source(spark, make_row(loan_id="A"), make_row(loan_id="C", due_amt="n/a")),
    )
    assert collect_loan_labels(lake.gold.read([MAY])) == [("A", 0), ("A", 0), ("C", 0)]
    assert lake.silver.read().count() == lake.gold.read().count() == 4


def test_late_file_with_old_mtime_is_ingested(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for loan_id, days_old in (("new", 0), ("old", 400)):
        file = input_dir / f"{loan_id}.csv"
        file.write_text(
            f"{','.join(make_row())}\n{','.join(make_row(loan_id=loan_id).values())}\n"
        )
        mtime = file.stat().st_mtime - days_old * 86400
        os.utime(file, (mtime, mtime))
        await_queries(
            stream_bronze(lake, CsvExport(str(input_dir)).read_stream(spark), MONTHS)
        )
    assert collect_multiset(lake.bronze.read(), "loan_id") == {("new",): 1, ("old",): 1}


def test_backfill_rejects_streamed_layer(spark, lake, arrive):
    arrive(stream_bronze, source(spark, make_row()))
    with pytest.raises(ValueError, match="fed by a stream"):
        backfill(lake, source(spark, make_row()), MAY, MAY)


def test_stream_rejects_backfilled_layer(spark, lake, arrive):
    backfill(lake, source(spark, make_row()), MAY, MAY)
    with pytest.raises(ValueError, match="backfilled"):
        arrive(stream_bronze, source(spark, make_row()))


@pytest.mark.parametrize(
    ("play", "files"), [(replay, 1), (replay, 5), (replay_as_csv, 1)]
)
def test_replay_runs_multiple_batches_with_one_restart(
    spark, lake, tmp_path, play, files
):
    queries = []

    def start_job(stream_df):
        queries.extend(stream_bronze(lake, stream_df, MONTHS))
        return queries[-1:]

    df = source(spark, *[make_row(loan_id=n) for n in range(10)])
    df.coalesce(1).write.option("maxRecordsPerFile", 10 // files).parquet(
        str(tmp_path / "rows")
    )
    play(spark, str(tmp_path / "rows"), start_job)
    assert [len(query.recentProgress) for query in queries] == [1, 2]
    assert collect_multiset(lake.bronze.read(), "loan_id") == collect_multiset(
        df, "loan_id"
    )


def test_bad_rate_curve_is_published_after_each_batch(spark, lake, arrive):
    arrive(monitors.stream_curve, source(spark, make_row()))
    assert collect_rows(monitors.BAD_RATE_CURVE_LOG.read(lake)) == [(6, 1, 0, 0.0)]
    arrive(monitors.stream_curve, source(spark, make_row(overdue_amt=100)))
    assert collect_rows(monitors.BAD_RATE_CURVE_LOG.read(lake)) == [(6, 2, 1, 0.5)]


def test_watchlist_detects_recovery_from_out_of_order_snapshots(spark, lake, arrive):
    arrive(monitors.stream_watchlist, source(spark, make_row(snapshot_date=JUNE)))
    assert collect_rows(monitors.WATCHLIST.read(lake)) == []
    arrive(
        monitors.stream_watchlist,
        source(spark, make_row(overdue_amt=100), make_row(overdue_amt=200)),
    )
    assert collect_rows(monitors.WATCHLIST.read(lake)) == [
        ("L1", MAY, 1, JUNE, 0, "recovered")
    ]


def test_read_starts_from_latest_full_snapshot_and_skips_uncommitted_batch(
    spark, lake, arrive, monkeypatch
):
    monkeypatch.setattr(
        monitors, "WATCHLIST", replace(monitors.WATCHLIST, whole_every=2)
    )
    for loan_id in "ABCD":
        arrive(
            monitors.stream_watchlist,
            source(spark, make_row(loan_id=loan_id, overdue_amt=100)),
        )
    spark.sql("SELECT 'torn' AS loan_id").write.parquet(
        lake.path("monitors/watchlist/batch_id=4")
    )

    watchlist_df = monitors.WATCHLIST.read(lake)
    assert collect_multiset(watchlist_df, "loan_id") == {
        (loan_id,): 1 for loan_id in "ABCD"
    }
    batch_dirs = {Path(file).parent.name for file in watchlist_df.inputFiles()}
    assert batch_dirs == {"batch_id=2", "batch_id=3"}


def test_outcome_is_joined_to_late_label_exactly_once(spark, lake, arrive):
    outcome_row = make_row(installment_num=10, snapshot_date=SEPTEMBER, overdue_amt=100)
    arrive(monitors.stream_outcomes, source(spark, outcome_row))
    assert collect_rows(monitors.read_outcomes(lake)) == []
    for rows in ([make_row()], [make_row(), outcome_row]):
        arrive(monitors.stream_outcomes, source(spark, *rows))
        assert collect_rows(monitors.read_outcomes(lake)) == [
            ("L1", MAY, SEPTEMBER, 0, 1)
        ]


def test_replayed_correction_is_counted_once_per_sliding_window(spark, lake, arrive):
    job = monitors.stream_correction_activity
    arrive(job, feed(spark, make_correction(1, 0)))
    arrive(job, feed(spark, make_correction(1, 0), make_correction(2, 23, "delete")))
    window_starts = [*[date(2023, 6, day) for day in range(25, 31)], date(2023, 7, 1)]
    windows = sorted(collect_rows(monitors.CORRECTION_WINDOWS_LOG.read(lake)))
    assert windows == [(start, 1, 1, 61) for start in window_starts]


def test_stale_correction_does_not_revert_update_or_delete(spark, lake, arrive):
    backfill(
        lake, source(spark, make_row(loan_id="A"), make_row(loan_id="B")), MAY, MAY
    )
    newer = make_correction(3, 9, loan_id="A", overdue_amt=100), make_correction(
        4, 9, "delete", loan_id="B"
    )
    older = make_correction(1, 8, loan_id="A"), make_correction(2, 8, loan_id="B")
    arrive(stream_label_corrections, feed(spark, *newer))
    arrive(
        stream_label_corrections, feed(spark, *older, make_correction(5, 11, "merge"))
    )
    assert collect_multiset(lake.gold.read(), "loan_id", "label", "correction_id") == {
        ("A", 1, 3): 1
    }
    quarantine_df = spark.read.parquet(lake.path("quarantine/streamed_corrections"))
    assert collect_multiset(quarantine_df, "correction_id", "reject_reason") == {
        (5, "unknown_op"): 1
    }


def test_corrections_reject_mismatched_label_definition(spark, lake, arrive):
    backfill(lake, source(spark, make_row()), MAY, MAY, LabelDefinition(60, 6))
    with pytest.raises(ValueError, match="60dpd_6mob, not 30dpd_6mob"):
        arrive(stream_label_corrections, feed(spark, make_correction(1, 9)))


def test_restart_recovers_labels_after_interrupted_gold_overwrite(
    spark, lake, arrive, monkeypatch
):
    backfill(
        lake, source(spark, make_row(loan_id="A"), make_row(loan_id="B")), MAY, MAY
    )

    def fail_during_overwrite(*_):
        for file in Path(lake.gold.folder(MAY)).iterdir():
            file.unlink()
        raise OSError("stopped halfway")

    overdue_correction = make_correction(1, 9, loan_id="A", overdue_amt=100)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped halfway"
    ):
        patch.setattr(lake.gold, "replace", fail_during_overwrite)
        arrive(stream_label_corrections, feed(spark, overdue_correction))
    arrive(stream_label_corrections, feed(spark))
    assert collect_loan_labels(lake.gold.read()) == [("A", 1), ("B", 0)]


def test_batch_without_label_changes_does_not_rewrite_gold_files(spark, lake, arrive):
    rows = make_row(loan_id="A"), make_row(loan_id="young", installment_num=2)
    backfill(lake, source(spark, *rows), MAY, JUNE)
    overdue_correction = make_correction(5, 9, loan_id="A", overdue_amt=100)
    arrive(stream_label_corrections, feed(spark, overdue_correction))
    mtimes_before = get_file_mtimes(lake.gold.path)
    noop_corrections = [
        overdue_correction,
        make_correction(1, 8, "delete", loan_id="A"),
        make_correction(6, 9, loan_id="young", installment_num=3),
        make_correction(7, 9, "delete", loan_id="unknown", snapshot_date=JUNE),
    ]
    arrive(stream_label_corrections, feed(spark, *noop_corrections))
    assert get_file_mtimes(lake.gold.path) == mtimes_before


def test_correction_ordering_is_consistent_across_batch_and_streaming(
    spark, lake, arrive
):
    backfill(
        lake, source(spark, make_row(loan_id="A"), make_row(loan_id="B")), MAY, MAY
    )
    merge_corrections(
        lake, feed(spark, make_correction(2, 9, loan_id="A", overdue_amt=100))
    )
    streamed_deletes = make_correction(1, 8, "delete", loan_id="A"), make_correction(
        3, 9, "delete", loan_id="B"
    )
    arrive(stream_label_corrections, feed(spark, *streamed_deletes))
    assert collect_loan_labels(lake.gold.read()) == [("A", 1)]
    assert ("silver", MAY, "stale", 2) in get_lake_status(lake)
    assert merge_corrections(lake, feed(spark)) == [MAY]
    assert ("silver", MAY, "current", 1) in get_lake_status(lake)


@pytest.mark.parametrize(
    ("job", "other"),
    [
        (stream_bronze, {"months": [*MONTHS, date(2023, 10, 1)]}),
        (stream_labels, {"definition": LabelDefinition(60, 6)}),
        (monitors.stream_curve, {"cutoff": MAY}),
        (monitors.stream_watchlist, {"threshold": 60}),
        (monitors.stream_outcomes, {"within_months": 3}),
        (monitors.stream_correction_activity, {"days": 3}),
    ],
)
def test_restart_rejects_changed_settings(spark, lake, arrive, job, other):
    uses_correction_feed = job is monitors.stream_correction_activity
    df = (
        feed(spark, make_correction(1, 9))
        if uses_correction_feed
        else source(spark, make_row())
    )
    arrive(job, df)
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(SettingsMismatchError, match="began with other"):
        arrive(job, df, **other)
    assert get_file_mtimes(lake.root).keys() == mtimes_before.keys()


def test_gold_streams_from_silver_table_while_both_queries_run(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(build_string_schema()).parquet(str(input_dir))
    queries = stream_labels(lake, stream_df, MONTHS, every="100 milliseconds")
    try:
        df = source(spark, *[make_row(loan_id=n) for n in range(8)])
        df.repartition(4).write.mode("append").parquet(str(input_dir))
        for query in queries:
            query.processAllAvailable()
        assert lake.silver.path in queries[1].lastProgress["sources"][0]["description"]
    finally:
        for query in queries:
            query.stop()
    assert collect_multiset(lake.gold.read(), "label", "snapshot_date") == {(0, MAY): 8}
