"""Scalability tests for large loan portfolios: efficient query plans and bounded task sizes."""

import csv
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from snapmart import CsvExport, backfill, build_silver, ingest_bronze
from snapmart.operators import borrowers
from snapmart.operators.corrections import replace_rows_by_key
from snapmart.operators.labels import build_labels, add_labels
from snapmart.operators.panel import loan_months
from snapmart.operators.silver import transform_to_silver
from snapmart.operators.skew import broadcast_if_small
from snapmart.plans.corrections import merge_corrections
from snapmart.queries import layers, portfolio
from snapmart.sources import snapshot_table
from snapmart.sources.loan_export import write_csv
from snapmart.streaming.layers import stream_bronze
from snapmart.streaming.runs import await_queries
from tests.odd_book import EDGE_CASE_STRINGS
from tests.rows import (
    collect_multiset,
    make_correction,
    feed,
    make_row,
    settings,
    source,
)

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)
NUM_ROWS = 60_000
NUM_LOANS = 1000
LONG_REMARK = 'called, "no answer"\n' * 50

# Simulate large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_PARTITION_CONFIG = {"spark.sql.files.maxPartitionBytes": "64k"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):\w", re.search(r"ReadSchema: (.*)", plan).group(1)))


def count_scanned_rows(df):
    """Return the output row count of the only scan in `df`, after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def largest_task_share(df):
    # Hash all columns so that Spark cannot prune the computation being measured for skew.
    tasks_df = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("hash")
    )
    task_stats_df = tasks_df.groupBy("task").agg(F.count("*"), F.max("hash"))
    row_counts = [count for _, count, _ in task_stats_df.collect()]
    assert sum(row_counts) == NUM_ROWS
    return max(row_counts) / NUM_ROWS


@pytest.fixture
def lopsided(spark):
    """Return a skewed source snapshot in which one borrower has a third of the rows."""
    row_id = F.col("id")
    values = {name: F.lit(value) for name, value in make_row().items()}
    values["loan_id"] = row_id
    values["customer_id"] = F.when(row_id % 3 == 0, -1).otherwise(row_id % 20_000)
    values["overdue_amt"] = row_id % 7 * 50
    columns = [value.cast("string").alias(name) for name, value in values.items()]
    return spark.range(0, NUM_ROWS, 1, 8).select(columns)


@pytest.fixture
def wordy_dir(spark, tmp_path):
    """Write synthetic loans to one small Parquet file that expands to 1 MB of multiline CSV."""
    loans = [
        make_row(loan_id=n, overdue_amt=n % 2 * 200, remark=LONG_REMARK)
        for n in range(NUM_LOANS)
    ]
    source(spark, *loans).coalesce(1).write.parquet(
        str(tmp_path / "loan_snapshots.parquet")
    )
    return str(tmp_path)


@pytest.fixture
def csv_rows_by_task(monkeypatch):
    """Record the row count of each partition whenever a CSV export is read."""
    counts, original_read = [], CsvExport.read

    def read_and_count(export, spark):
        df = original_read(export, spark)
        counts.extend(collect_multiset(df.select(F.spark_partition_id())).values())
        return df

    monkeypatch.setattr(CsvExport, "read", read_and_count)
    return counts


def test_silver_plan_has_no_shuffle_or_python_udf(spark, lake, plan_of):
    ingest_bronze(lake, source(spark, make_row()), [MAY])
    plan = plan_of(transform_to_silver(lake.bronze.read()))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_labels_prune_partitions_and_columns_and_push_down_mob_filter(
    spark, lake, plan_of
):
    backfill(lake, source(spark, make_row(), make_row(snapshot_date=JUNE)), MAY, JUNE)
    labels_df = build_labels(lake.silver.read([MAY]))
    plan = plan_of(labels_df)
    assert [f"={MAY}/" in file for file in labels_df.inputFiles()] == [True]
    assert get_scanned_columns(plan) == {"loan_id", "Customer_ID", "mob", "dpd"}
    assert "EqualTo(mob,6)" in plan


@pytest.mark.parametrize("corrected", [False, True])
def test_labels_skip_parquet_pages_of_other_months_on_book(
    spark, lake, lopsided, corrected
):
    mixed_mob_df = lopsided.withColumn(
        "installment_num", F.expr("string(int(loan_id) % 12)")
    )
    backfill(lake, mixed_mob_df, MAY, MAY)
    if corrected:
        merge_corrections(lake, feed(spark, make_correction(1, 9, loan_id="6")))
        build_silver(lake, [MAY])
    labels_df = build_labels(lake.silver.read())
    assert labels_df.count() == NUM_ROWS / 12
    assert count_scanned_rows(labels_df) < NUM_ROWS / 2


def test_source_report_scans_only_required_columns(spark, odd_dir, plan_of):
    plan = plan_of(portfolio.book_movement(spark, odd_dir))
    assert get_scanned_columns(plan) == {"loan_id", "balance", "snapshot_date"}


def test_top_borrowers_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 21, Partial" in plan_of(
        portfolio.top_overdue_customers(spark, odd_dir)
    )


def test_counting_rows_per_snapshot_adds_no_columns(
    lake, lopsided, plan_of, monkeypatch
):
    plans = []
    original_write = snapshot_table.overwrite_partitions

    def capture_plan_and_write(df, *args):
        plans.append(plan_of(df))
        original_write(df, *args)

    monkeypatch.setattr(snapshot_table, "overwrite_partitions", capture_plan_and_write)
    snapshot_date = F.when(F.col("customer_id") == "-1", str(MAY)).otherwise(str(JUNE))
    report = ingest_bronze(
        lake, lopsided.withColumn("snapshot_date", snapshot_date), [MAY, JUNE]
    )
    assert [entry.rows for entry in report] == [NUM_ROWS / 3, 2 * NUM_ROWS / 3]
    column_counts = re.findall(r"^Input \[(\d+)\]", plans[0], re.MULTILINE)
    assert max(map(int, column_counts)) == len(lopsided.columns)


def test_large_snapshot_is_written_in_parallel(spark, lake, lopsided):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        (report,) = ingest_bronze(lake, lopsided, [MAY])
    assert report.rows == NUM_ROWS
    assert len(lake.bronze.read().inputFiles()) >= 8


def test_small_snapshot_is_coalesced_into_one_file(spark, lake, lopsided, tmp_path):
    export = write_csv(
        lopsided.where(F.col("loan_id").endswith("000")), str(tmp_path / "export")
    )
    with settings(spark, SMALL_PARTITION_CONFIG):
        ingest_bronze(lake, export, [MAY])
    assert lake.bronze.read().count() == 59
    assert len(lake.bronze.read().inputFiles()) == 1


def test_bronze_bounds_input_partition_size_regardless_of_compression(
    spark, wordy_dir, csv_rows_by_task
):
    with settings(spark, SMALL_PARTITION_CONFIG):
        bronze_df = layers.bronze_backfill(spark, wordy_dir)
    assert collect_multiset(bronze_df, "loan_id", "remark") == {
        (str(n), LONG_REMARK): 1 for n in range(NUM_LOANS)
    }
    assert max(csv_rows_by_task) * len(LONG_REMARK) <= 64 << 10


def test_full_backfill_bounds_input_partition_size(spark, wordy_dir, csv_rows_by_task):
    with settings(spark, SMALL_PARTITION_CONFIG):
        labels_df = layers.label_store_backfill(spark, wordy_dir)
    assert collect_multiset(labels_df, "loan_id", "label") == {
        (str(n), n % 2): 1 for n in range(NUM_LOANS)
    }
    assert max(csv_rows_by_task) * len(LONG_REMARK) <= 64 << 10


@pytest.mark.parametrize(
    ("quotes", "rows_per_file"), [(80, None), (400, None), (400, NUM_ROWS)]
)
def test_csv_files_fit_one_partition_with_skewed_row_sizes(
    spark, tmp_path, quotes, rows_per_file
):
    remark = F.when(F.col("id") >= NUM_ROWS - 9000, '"' * quotes)
    df = spark.range(0, NUM_ROWS, 1, 1).select(
        F.col("id").cast("string"), remark.alias("remark")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        export = write_csv(df, str(tmp_path / "export"), rows_per_file)
    assert max(file.stat().st_size for file in tmp_path.glob("export/*.csv")) <= 1 << 20
    assert collect_multiset(CsvExport(export).read(spark)) == collect_multiset(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_large_csv_is_read_in_parallel(
    spark, lake, tmp_path, csv_rows_by_task, line_end
):
    texts = [text for text in EDGE_CASE_STRINGS if text and not set(text) & set("\r\n")]
    loans = [make_row(loan_id=text, remark=text) for text in texts] * 50
    with open(tmp_path / "an export.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, loans[0], lineterminator=line_end)
        writer.writeheader()
        writer.writerows([*loans, make_row(snapshot_date=JUNE)])
    with settings(spark, SMALL_PARTITION_CONFIG):
        ingest_bronze(lake, file.name, [MAY])
    assert collect_multiset(lake.bronze.read(), "loan_id", "remark") == {
        (text, text): 50 for text in texts
    }
    assert max(csv_rows_by_task) < 0.2 * len(loans)


@pytest.mark.parametrize(
    "record", ['2,"two\nlines"', "2,bare\rreturn", '2,"a"b', "2", " "]
)
def test_large_csv_is_split_only_if_every_line_is_a_record(spark, tmp_path, record):
    (tmp_path / "plain.csv").write_text("id,note\n" + '1,5" disk\n' * 1000)
    (tmp_path / "odd.csv").write_text(
        "id,note\n" + "2,plain\n" * 1000 + f"{record}\n", newline=""
    )
    unsplit_rows = collect_multiset(CsvExport(str(tmp_path)).read(spark))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = CsvExport(str(tmp_path)).read(spark)
        partition_counts = collect_multiset(
            df.select("id", F.spark_partition_id()).distinct(), "id"
        )
        assert (partition_counts["1",], partition_counts["2",]) == (3, 1)
        assert collect_multiset(df) == unsplit_rows


@pytest.mark.parametrize(
    ("file_size", "files"), [("64m", range(1, 3)), ("100k", range(4, 99))]
)
def test_micro_batch_respects_target_file_size(
    spark, lake, lopsided, tmp_path, file_size, files
):
    export = CsvExport(write_csv(lopsided, str(tmp_path / "export")))
    with settings(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size,
            **SMALL_PARTITION_CONFIG,
        },
    ):
        await_queries(stream_bronze(lake, export.read_stream(spark), [MAY]))
    assert lake.bronze.read().count() == NUM_ROWS
    assert len(lake.bronze.read().inputFiles()) in files


def test_skewed_borrower_is_distributed_across_partitions(spark, lopsided):
    silver_df = transform_to_silver(lopsided)
    with settings(spark, LARGE_SCALE_CONFIG):
        assert (
            largest_task_share(borrowers.cross_defaults(loan_months(silver_df))) < 0.2
        )
        assert (
            largest_task_share(borrowers.history_at_origination(add_labels(silver_df)))
            < 0.2
        )


def test_skewed_and_regular_borrowers_are_aggregated_consistently(lopsided):
    pdf = borrowers.cross_defaults(
        loan_months(transform_to_silver(lopsided))
    ).toPandas()
    dpd = pdf.groupby("Customer_ID").dpd
    ranked = pdf.sort_values("dpd").groupby("Customer_ID")
    second_max_dpd = pdf.Customer_ID.map(ranked.nth(-2).set_index("Customer_ID").dpd)
    other_max_dpd = second_max_dpd.where(
        pdf.dpd == dpd.transform("max"), dpd.transform("max")
    )
    assert pdf.customer_loans.max() == NUM_ROWS / 3
    assert (pdf.customer_loans == dpd.transform("size")).all()
    assert (pdf.customer_balance == 400 * pdf.customer_loans).all()
    assert (pdf.other_max_dpd.fillna(-1) == other_max_dpd.fillna(-1)).all()


def test_null_join_keys_do_not_cause_skew(spark, lopsided):
    is_hot_key = F.col("Customer_ID") == "-1"
    silver_df = transform_to_silver(lopsided).withColumn(
        "loan_id", F.when(~is_hot_key, F.col("loan_id"))
    )
    keys_df = transform_to_silver(source(spark, make_row(loan_id="absent")))
    with settings(spark, LARGE_SCALE_CONFIG):
        assert (
            largest_task_share(
                replace_rows_by_key(silver_df, keys_df, silver_df.limit(0))
            )
            < 0.2
        )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(100, False), (5000, False), (50_000, True)]
)
def test_table_is_broadcast_only_within_size_limit(spark, plan_of, limit, broadcast):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 100))
    with settings(spark, LARGE_SCALE_CONFIG):
        plan = plan_of(
            spark.range(1000).join(broadcast_if_small(lookup_df, limit), "id")
        )
    assert ("BroadcastHashJoin" in plan) == broadcast
