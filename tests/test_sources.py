"""Tests for reading exports and storing snapshot and scratch tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from snapmart import CsvExport
from snapmart.operators.bronze import blanks_as_null
from snapmart.sources.loan_export import read_export, write_csv
from snapmart.sources.scratch import ScratchWorkspace, materialize, write_table
from snapmart.sources.snapshot_table import MissingSnapshotError
from tests.odd_book import EDGE_CASE_STRINGS
from tests.rows import (
    collect_multiset,
    get_file_mtimes,
    make_row,
    settings,
    silver,
    source,
)

MAY = date(2023, 5, 1)
JUNE = date(2023, 6, 1)
JULY = date(2023, 7, 1)


@pytest.mark.parametrize("split_files", [False, True])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_round_trip_preserves_edge_case_strings(
    spark, tmp_path, line_breaks, split_files
):
    texts = [
        text
        for text in EDGE_CASE_STRINGS
        if line_breaks or not set(text or "") & set("\r\n")
    ]
    df = source(spark, *[make_row(loan_id=text, remark=text) for text in texts])
    export = CsvExport(
        write_csv(df, str(tmp_path / "an export"), 5), split_files=split_files
    )
    assert collect_multiset(export.read(spark)) == collect_multiset(blanks_as_null(df))


def test_only_files_without_quoted_line_breaks_are_split(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("id,note\n" + '1,"a ""b"", c"\n' * 1000)
    (tmp_path / "broken_lines.csv").write_text("id,note\n" + '2,"two\nlines"\n' * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = CsvExport(str(tmp_path), split_files=True).read(spark)
        partitions_df = df.select("id", F.spark_partition_id()).distinct()
        assert collect_multiset(partitions_df, "id") == {("1",): 4, ("2",): 1}
        assert collect_multiset(df) == {
            ("1", 'a "b", c'): 1000,
            ("2", "two\nlines"): 1000,
        }


def test_csv_path_is_read_as_strings_using_file_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('note,loan_id\n"a ""b"", c",007\n')
    assert read_export(spark, str(path)).first().asDict() == {
        "note": 'a "b", c',
        "loan_id": "007",
    }


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "export.csv").write_text("due_amt,paid_amt\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        CsvExport(str(tmp_path), ["paid_amt", "due_amt"]).read(spark).collect()


@pytest.fixture
def stored(spark, lake):
    df = silver(
        spark, make_row(loan_id="may"), make_row(loan_id="june", snapshot_date=JUNE)
    )
    assert lake.silver.replace(df, [MAY, JUNE]) == {MAY: 1, JUNE: 1}
    return lake.silver


def test_replace_overwrites_only_target_partitions(spark, stored):
    june_mtimes = get_file_mtimes(stored.folder(JUNE))
    df = silver(
        spark, make_row(loan_id="new"), make_row(loan_id="stray", snapshot_date=JUNE)
    )
    stored.replace(df, [MAY])
    assert collect_multiset(stored.read(), "loan_id") == {("new",): 1, ("june",): 1}
    assert get_file_mtimes(stored.folder(JUNE)) == june_mtimes


def test_replace_with_empty_input_clears_snapshot_for_all_readers(spark, stored):
    assert stored.replace(silver(spark), [MAY, JULY]) == {MAY: 0, JULY: 0}
    assert stored.read([MAY, JULY]).count() == 0
    assert collect_multiset(spark.read.parquet(stored.path), "loan_id") == {
        ("june",): 1
    }


def test_row_counts_include_duplicate_and_blank_rows_but_exclude_null_dates(
    spark, lake
):
    blank_row = {"snapshot_date": str(JUNE)}
    df = silver(
        spark,
        make_row(),
        make_row(),
        make_row(loan_id=None),
        blank_row,
        make_row(snapshot_date=None),
    )
    assert lake.silver.replace(df, [MAY, JUNE, JULY]) == {MAY: 3, JUNE: 1, JULY: 0}
    assert collect_multiset(lake.silver.read(), "snapshot_date") == {
        (MAY,): 3,
        (JUNE,): 1,
    }


def test_read_fails_on_missing_snapshot(stored):
    with pytest.raises(MissingSnapshotError, match="2023-07-01"):
        stored.read([MAY, JULY])


def test_read_skips_uncommitted_snapshot(spark, stored):
    silver(spark, make_row()).drop("snapshot_date").write.parquet(stored.folder(JULY))
    assert stored.dates() == [MAY, JUNE, JULY]
    assert {day: receipt.rows for day, receipt in stored.receipts().items()} == {
        MAY: 1,
        JUNE: 1,
    }
    assert stored.read().count() == 2


def test_failed_job_preserves_existing_snapshot(spark, stored):
    mtimes_before = get_file_mtimes(stored.folder(MAY))
    failing_df = stored.read().withColumn(
        "remark", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        stored.replace(failing_df, [MAY])
    assert get_file_mtimes(stored.folder(MAY)) == mtimes_before


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = silver(spark, *[make_row(loan_id=n) for n in range(50)]).repartition(2)
    assert lake.silver.replace(df.mapInArrow(fail_once, df.schema), [MAY]) == {MAY: 50}
    assert collect_multiset(lake.silver.read()) == collect_multiset(df)


def test_read_merges_schemas_across_snapshots(spark, stored):
    july_df = silver(spark, make_row(loan_id="july", snapshot_date=JULY))
    stored.replace(july_df.drop("product").withColumn("branch", F.lit("B1")), [JULY])
    assert set(collect_multiset(stored.read(), "loan_id", "product", "branch")) == {
        ("may", "cash", None),
        ("june", "cash", None),
        ("july", None, "B1"),
    }


def test_read_fails_on_conflicting_column_types(spark, stored):
    july_df = silver(spark, make_row(snapshot_date=JULY))
    stored.replace(
        july_df.withColumn("balance", F.col("balance").cast("double")), [JULY]
    )
    with pytest.raises(ValueError, match="balance"):
        stored.read()


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    (file,) = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_workspace_cleanup_deletes_only_its_own_tables(spark):
    with ScratchWorkspace(spark, "test") as workspace:
        scratch_df = workspace.table(spark.range(0, 3, 1, 1), "numbers")
        result_df = materialize(scratch_df, "result")
    assert not Path(scratch_df.inputFiles()[0].removeprefix("file:")).exists()
    assert result_df.count() == 3
