"""End-to-end CLI tests, from CSV ingestion to labels and reports."""

import csv
from datetime import date, datetime

import pytest

from snapmart.cli import main
from snapmart.queries import get_all_queries
from tests.rows import (
    collect_multiset,
    make_correction,
    feed,
    collect_loan_labels,
    make_row,
    source,
    table,
)

ROWS = [
    make_row(loan_id="007", overdue_amt=100),
    make_row(loan_id="B", snapshot_date="2023-06-01"),
]


@pytest.fixture
def run(spark, lake, tmp_path, capsys):
    """Run a command, expanding `{export}`, `{lake}` and `{tmp}` to paths; return stdout lines."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    with open(export_dir / "loans.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, list(ROWS[0]))
        writer.writeheader()
        writer.writerows(ROWS)

    def run_command(command, status=0):
        args = [
            arg.format(export=export_dir, lake=lake.root, tmp=tmp_path)
            for arg in command.split()
        ]
        assert main(args) == status
        return capsys.readouterr().out.replace("\t", " ").splitlines()

    return run_command


@pytest.mark.parametrize("date_option", ["", "--snapshot-date 2023-5-1"])
def test_missing_or_malformed_date_exits_before_writing(run, tmp_path, date_option):
    with pytest.raises(SystemExit) as exc_info:
        run("bronze --source {export} --lake {lake} " + date_option)
    assert exc_info.value.code == 2
    assert not (tmp_path / "lake").exists()


def test_command_fails_on_missing_input_snapshot(run, caplog):
    run("gold --lake {lake} --snapshot-date 2023-05-01", status=1)
    assert "no completed snapshot for 2023-05-01" in caplog.text


def test_builds_each_layer_separately(run, lake, caplog):
    common_args = "--lake {lake} --snapshot-date 2023-05-01"
    assert run(f"bronze --source {{export}} {common_args} --through 2023-06-01") == [
        "bronze 2023-05-01 built 1",
        "bronze 2023-06-01 built 1",
    ]
    assert run(f"silver {common_args} --money decimal") == ["silver 2023-05-01 built 1"]
    assert run(f"gold {common_args} --dpd 60") == ["gold 2023-05-01 built 1"]
    assert "the label store holds 1 rows" in caplog.text
    assert collect_multiset(lake.gold.read(), "loan_id", "label", "label_def") == {
        ("007", 0, "60dpd_6mob"): 1
    }


def test_backfill_catch_up_and_reporting_commands(spark, run, tmp_path):
    run("backfill --source {export} --lake {lake} --start 2023-05-01 --end 2023-05-01")
    run("catch-up --source {export} --lake {lake} --run-date 2023-06-20")
    assert run("status --lake {lake}")[-1] == "gold 2023-06-01 current 1"
    assert "2 rows" in run("show gold --lake {lake}")
    assert "|  6|        2|        1|     0.5|" in run("curve --lake {lake}")

    run("query roll_rate_matrix --data {lake} --output {tmp}/rolls")
    roll_rates_df = spark.read.parquet(str(tmp_path / "rolls"))
    assert collect_multiset(roll_rates_df) == {
        (date(2023, 5, 1), "30-59", "gone", 1, 400.0, 1.0): 1
    }


def test_redeliver_and_correct_commands_update_labels(spark, run, lake, tmp_path):
    empty_june_delivery = {
        "delivery_id": 1,
        "snapshot_date": "2023-06-01",
        "received_at": datetime(2023, 7, 1),
        "header_text": ",".join(make_row()),
    }
    table(spark, "snapshot_deliveries", [empty_june_delivery]).write.parquet(
        str(tmp_path / "files")
    )
    table(spark, "delivery_lines", []).write.parquet(str(tmp_path / "lines"))
    feed(spark, make_correction(1, 9, loan_id="007")).write.parquet(
        str(tmp_path / "feed")
    )

    run("backfill --source {export} --lake {lake} --start 2023-05-01 --end 2023-06-01")
    run("redeliver --lake {lake} --deliveries {tmp}/files --lines {tmp}/lines")
    assert run("correct --lake {lake} --feed {tmp}/feed") == ["flipped 1"]
    assert collect_loan_labels(lake.gold.read()) == [("007", 0)]


def test_stream_processes_each_file_once(run, lake):
    for _ in range(2):
        run(
            "stream labels --inbox {export} --lake {lake} --start 2023-01-01 --end 2030-01-01"
        )
    assert collect_loan_labels(lake.gold.read()) == [("007", 1), ("B", 0)]


def test_streams_corrections_into_backfilled_lake(spark, run, lake, tmp_path):
    feed(spark, make_correction(1, 9, loan_id="007")).write.parquet(
        str(tmp_path / "feed")
    )
    common_args = "--lake {lake} --start 2023-05-01 --end 2023-05-01"
    run("backfill --source {export} " + common_args)
    run("stream corrections --inbox {tmp}/feed " + common_args)
    assert collect_multiset(
        lake.gold.read(), "Customer_ID", "label", "correction_id"
    ) == {("C1", 0, 1): 1}


def test_monitor_shows_published_stream_output(run):
    run(
        "stream curve --inbox {export} --lake {lake} --start 2023-01-01 --end 2030-01-01"
    )
    assert "|  6|        2|        1|     0.5|" in run("monitor curve --lake {lake}")


def test_list_shows_every_query_with_description(run):
    descriptions = dict(line.split(" ", 1) for line in run("list"))
    assert list(descriptions) == list(get_all_queries())
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "command",
    [
        "bronze --source {tmp}/typed --snapshot-date 2023-05-01",
        "bronze --source {tmp}/typed --snapshot-date 2023-05-01 --split-files",
        "stream bronze --inbox {tmp}/typed --start 2023-05-01 --end 2023-05-01",
    ],
)
def test_preserves_multiline_quoted_fields(run, lake, tmp_path, command):
    (tmp_path / "typed").mkdir()
    (tmp_path / "typed/loans.csv").write_text(
        "remark,loan_id,customer_id,loan_start_date,tenure,installment_num,loan_amt,due_amt,"
        "paid_amt,overdue_amt,balance,snapshot_date\n"
        "plain,A,C1,2022-11-01,10,6,1000,100,100,0,400,2023-05-01\n"
        '"two\nlines",B,C1,2022-11-01,10,6,1000,100,100,0,400,2023-05-01\n'
        ',C,"C\n2",2022-11-01,10,6,1000,100,0,100,500,2023-05-01\n'
    )
    run(command + " --lake {lake}")
    assert sorted(
        collect_multiset(
            lake.bronze.read(), "loan_id", "Customer_ID", "remark"
        ).elements()
    ) == [
        ("A", "C1", "plain"),
        ("B", "C1", "two\nlines"),
        ("C", "C\n2", None),
    ]


@pytest.mark.parametrize(
    "correct",
    [
        "correct --feed {tmp}/feed",
        "stream corrections --inbox {tmp}/feed --start 2023-05-01 --end 2023-05-01",
    ],
)
def test_corrected_label_persists_across_rebuilds(spark, run, lake, tmp_path, correct):
    may_redelivery = {
        "delivery_id": 1,
        "snapshot_date": "2023-05-01",
        "header_text": ",".join(make_row()),
    }
    delivery_line = {
        "line_id": 1,
        "delivery_id": 1,
        "line_text": ",".join(ROWS[0].values()),
    }
    table(spark, "snapshot_deliveries", [may_redelivery]).write.parquet(
        str(tmp_path / "files")
    )
    table(spark, "delivery_lines", [delivery_line]).write.parquet(
        str(tmp_path / "lines")
    )
    feed(spark, make_correction(1, 9, loan_id="007")).write.parquet(
        str(tmp_path / "feed")
    )
    run("backfill --source {export} --lake {lake} --start 2023-05-01 --end 2023-05-01")
    assert collect_loan_labels(lake.gold.read()) == [("007", 1)]

    redeliver = "redeliver --deliveries {tmp}/files --lines {tmp}/lines"
    for command in (correct, "gold --snapshot-date 2023-05-01", redeliver):
        run(command + " --lake {lake}")
        assert collect_loan_labels(lake.gold.read()) == [("007", 0)]
    assert all("current" in line for line in run("status --lake {lake}"))


def test_type_option_casts_extra_columns(spark, run, lake, tmp_path):
    source_df = source(spark, make_row(loan_id="A"), make_row(loan_id="B"))
    extended_df = source_df.selectExpr(
        "*", "if(loan_id = 'A', '4.5', 'n/a') AS rate", "'12.9' AS calls"
    )
    extended_df.write.parquet(str(tmp_path / "all.parquet"))
    command = "backfill --source {tmp}/all.parquet --lake {lake}"
    command += " --start 2023-05-01 --end 2023-05-01"
    run(command + " --type rate=double --type calls=int")
    assert set(collect_multiset(lake.silver.read(), "rate", "calls")) == {
        (4.5, 12),
        (0.0, 12),
    }
    with pytest.raises(SystemExit):
        run(command + " --type rate=percent")


def test_final_outcome_accepts_query_specific_options(spark, run, tmp_path):
    rows = [
        make_row(loan_id="two behind", installment_num=7, overdue_amt=200),
        make_row(loan_id="one behind", installment_num=7, overdue_amt=100),
        make_row(loan_id="too young", installment_num=7, loan_start_date="2022-12-01"),
        make_row(loan_id="other installment", installment_num=10),
    ]
    source(spark, *rows).write.parquet(str(tmp_path / "loan_snapshots.parquet"))
    query_args = "--data {tmp} --cutoff 2022-12-01 --dpd 60 --installment 7"
    run("query final_outcome --output {tmp}/outcome " + query_args)
    outcome_df = spark.read.parquet(str(tmp_path / "outcome"))
    assert set(collect_multiset(outcome_df, "loan_id", "dpd_flag")) == {
        ("two behind", 1),
        ("one behind", 0),
    }
    with pytest.raises(SystemExit):
        run("query month_spine " + query_args)
