"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Arguments are validated before Spark starts, so an invalid date fails before any data is written.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.functions.parsing import MONEY_DECIMAL_TYPE
from snapmart.operators.curves import bad_rate_by_mob, select_cohort
from snapmart.operators.silver import DECIMAL_MONEY_TYPES, FLOAT_MONEY_TYPES
from snapmart.parameters import (
    COHORT_CUTOFF,
    STANDARD_LABEL,
    LabelDefinition,
    month_starts,
    parse_day,
)
from snapmart.plans.audits import read_label_store
from snapmart.plans.backfill import backfill, catch_up
from snapmart.plans.corrections import merge_corrections, refresh_labels
from snapmart.plans.deliveries import apply_redeliveries
from snapmart.plans.layers import (
    SnapshotReport,
    build_gold,
    build_silver,
    ingest_bronze,
)
from snapmart.plans.status import get_lake_status
from snapmart.queries import get_all_queries
from snapmart.schema import (
    REQUIRED_TYPES,
    MissingColumnsError,
    build_correction_feed_schema,
    standard_name,
)
from snapmart.session import build_session
from snapmart.sources.inbox import create_file_stream_reader
from snapmart.sources.lake import Lake
from snapmart.sources.loan_export import CsvExport
from snapmart.sources.snapshot_table import MissingSnapshotError
from snapmart.streaming import monitors
from snapmart.streaming.corrections import stream_label_corrections
from snapmart.streaming.layers import stream_bronze, stream_labels
from snapmart.streaming.runs import SettingsMismatchError, await_queries

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MONEY_TYPES = {"float": FLOAT_MONEY_TYPES, "decimal": DECIMAL_MONEY_TYPES}
_COLUMN_TYPES = {
    "int": "int",
    "float": "float",
    "double": "double",
    "decimal": MONEY_DECIMAL_TYPE,
    "date": "date",
}
_QUERY_SETTINGS = ("cutoff", "dpd", "installment")
_EXPORT_STREAMS = ("bronze", "labels", "curve", "watchlist", "outcomes")
_FEED_STREAMS = ("corrections", "correction-activity")
_MONITORS = {
    "curve": monitors.BAD_RATE_CURVE_LOG.read,
    "watchlist": monitors.WATCHLIST.read,
    "outcomes": monitors.read_outcomes,
    "correction-activity": monitors.CORRECTION_WINDOWS_LOG.read,
}


def _parse_date_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_column_type(text: str) -> tuple[str, str]:
    name, _, type_name = text.rpartition("=")
    if (
        not name
        or type_name not in _COLUMN_TYPES
        or standard_name(name) in REQUIRED_TYPES
    ):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an extra column's COLUMN=TYPE"
        )
    return standard_name(name), _COLUMN_TYPES[type_name]


_PATH_OPTION = {"required": True, "metavar": "PATH"}
_DATE_OPTION = {"type": _parse_date_arg, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--lake": {**_PATH_OPTION, "help": "folder that holds the layers"},
    "--source": {
        **_PATH_OPTION,
        "help": "the export: CSV with a header, or a path ending in .parquet",
    },
    "--split-files": {
        "action": "store_true",
        "help": "spread huge CSV files over many tasks",
    },
    "--start": {**_DATE_OPTION, "required": True, "help": "a day in the first month"},
    "--end": {**_DATE_OPTION, "required": True, "help": "a day in the last month"},
    "--snapshot-date": {
        **_DATE_OPTION,
        "required": True,
        "help": "the snapshot to build",
    },
    "--through": {
        **_DATE_OPTION,
        "help": "build every month from --snapshot-date to this day",
    },
    "--run-date": {
        **_DATE_OPTION,
        "required": True,
        "help": "months up to this day are due",
    },
    "--dpd": {
        "type": int,
        "default": STANDARD_LABEL.dpd,
        "help": "days past due of a bad loan",
    },
    "--mob": {
        "type": int,
        "default": STANDARD_LABEL.mob,
        "help": "month on book of the label",
    },
    "--money": {
        "choices": list(_MONEY_TYPES),
        "default": "float",
        "help": "type of silver's amounts",
    },
    "--type": {
        "type": _parse_column_type,
        "action": "append",
        "default": [],
        "metavar": "COLUMN=TYPE",
        "help": f"read an extra column as one of: {', '.join(_COLUMN_TYPES)}; may be repeated",
    },
    "--installment": {"type": int, "help": "the installment at which a loan has ended"},
    "--resume": {
        "action": "store_true",
        "help": "keep snapshots that are complete and current",
    },
    "--deliveries": {**_PATH_OPTION, "help": "Parquet table of redelivered files"},
    "--lines": {**_PATH_OPTION, "help": "Parquet table of those files' lines"},
    "--feed": {**_PATH_OPTION, "help": "Parquet table of corrections"},
    "--cutoff": {
        **_DATE_OPTION,
        "default": COHORT_CUTOFF,
        "help": "count loans started before this day",
    },
    "--inbox": {
        **_PATH_OPTION,
        "help": "where files arrive: exports as CSV, corrections as Parquet",
    },
    "--every": {"help": "keep running, with a batch this often, such as '10 minutes'"},
    "--data": {
        **_PATH_OPTION,
        "help": "folder with the loan system's tables, a lake, or both",
    },
    "--on": {**_DATE_OPTION, "help": "only this snapshot"},
    "--output": {
        "metavar": "PATH",
        "help": "write the whole result to this new Parquet folder",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print, unless --output is given",
    },
    "--scratch": {"metavar": "PATH", "help": "shared folder for working tables"},
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "layer": {"choices": ("bronze", "silver", "gold")},
    "monitor": {"choices": list(_MONITORS)},
    "job": {"choices": (*_EXPORT_STREAMS, *_FEED_STREAMS)},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "see `snapmart list`",
    },
}


def _source(args: Arguments) -> str | CsvExport:
    return CsvExport(args.source, split_files=True) if args.split_files else args.source


def _resolve_column_types(args: Arguments) -> dict[str, str]:
    return {**_MONEY_TYPES[args.money], **dict(args.type)}


def _get_query_settings(args: Arguments) -> dict:
    return {
        name: vars(args)[name]
        for name in _QUERY_SETTINGS
        if vars(args)[name] is not None
    }


def _get_snapshot_dates(args: Arguments) -> Sequence[date]:
    return (
        month_starts(args.snapshot_date, args.through)
        if args.through
        else [args.snapshot_date]
    )


def _print_lines(entries: Iterable[tuple]) -> None:
    for entry in entries:
        print(*entry, sep="\t")


def _report_labelling(lake: Lake, reports: Sequence[SnapshotReport]) -> None:
    _print_lines(reports)
    if reports:
        read_label_store(lake)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Build bronze, silver and gold for a range of months."""
    lake = Lake(spark, args.lake)
    reports = backfill(
        lake,
        _source(args),
        args.start,
        args.end,
        LabelDefinition(args.dpd, args.mob),
        types=_resolve_column_types(args),
        resume=args.resume,
    )
    _report_labelling(lake, reports)


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Add the months that have come due since the last completed one."""
    _print_lines(catch_up(Lake(spark, args.lake), _source(args), args.run_date))


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Copy a snapshot from the export into bronze."""
    _print_lines(
        ingest_bronze(Lake(spark, args.lake), _source(args), _get_snapshot_dates(args))
    )


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Build a silver snapshot from bronze."""
    _print_lines(
        build_silver(
            Lake(spark, args.lake),
            _get_snapshot_dates(args),
            _resolve_column_types(args),
        )
    )


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Build a snapshot's labels from silver."""
    lake = Lake(spark, args.lake)
    definition = LabelDefinition(args.dpd, args.mob)
    _report_labelling(lake, build_gold(lake, _get_snapshot_dates(args), definition))


def _redeliver(spark: SparkSession, args: Arguments) -> None:
    """Replace the snapshots that the source has sent again, in all layers."""
    files_df = spark.read.parquet(args.deliveries)
    lines_df = spark.read.parquet(args.lines)
    _print_lines(apply_redeliveries(Lake(spark, args.lake), files_df, lines_df))


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge corrections into silver, refresh the labels and count those that changed."""
    lake = Lake(spark, args.lake)
    merge_corrections(lake, spark.read.parquet(args.feed))
    _print_lines(sorted(refresh_labels(lake).groupBy("change_kind").count().collect()))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    lake = Lake(spark, args.lake)
    months = month_starts(args.start, args.end)
    if args.job in _FEED_STREAMS:
        stream_df = create_file_stream_reader(
            spark, build_correction_feed_schema()
        ).parquet(args.inbox, recursiveFileLookup=True)
    else:
        stream_df = CsvExport(args.inbox).read_stream(spark)
    definition = LabelDefinition(args.dpd, args.mob)
    job, *job_args = {
        "bronze": [stream_bronze],
        "labels": [stream_labels, definition],
        "curve": [monitors.stream_curve, args.cutoff, args.dpd],
        "watchlist": [monitors.stream_watchlist, args.dpd],
        "outcomes": [monitors.stream_outcomes, definition],
        "corrections": [stream_label_corrections, definition],
        "correction-activity": [monitors.stream_correction_activity],
    }[args.job]
    await_queries(job(lake, stream_df, months, *job_args, every=args.every))


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Show what a streaming monitor has published so far."""
    _write_or_show(_MONITORS[args.monitor](Lake(spark, args.lake)), args)


def _status(spark: SparkSession, args: Arguments) -> None:
    """List every stored snapshot with its state and rows, without reading any data."""
    _print_lines(get_lake_status(Lake(spark, args.lake)))


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print a layer's columns, row count and first rows."""
    df = Lake(spark, args.lake).layers[args.layer].read([args.on] if args.on else None)
    df.printSchema()
    print(f"{df.count()} rows")
    df.show(args.rows)


def _curve(spark: SparkSession, args: Arguments) -> None:
    """Show the bad rate by month on book, from which a label's month is chosen."""
    cohort_df = select_cohort(Lake(spark, args.lake).silver.read(), args.cutoff)
    _write_or_show(bad_rate_by_mob(cohort_df, args.dpd).orderBy("mob"), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query."""
    _write_or_show(
        get_all_queries()[args.name](spark, args.data, **_get_query_settings(args)),
        args,
    )


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "backfill": (
        _backfill,
        "--source --lake --start --end --dpd --mob --money --type --resume --split-files",
    ),
    "catch-up": (_catch_up, "--source --lake --run-date --split-files"),
    "bronze": (_bronze, "--source --lake --snapshot-date --through --split-files"),
    "silver": (_silver, "--lake --snapshot-date --through --money --type"),
    "gold": (_gold, "--lake --snapshot-date --through --dpd --mob"),
    "redeliver": (_redeliver, "--lake --deliveries --lines"),
    "correct": (_correct, "--lake --feed"),
    "stream": (
        _stream,
        "job --inbox --lake --start --end --dpd --mob --cutoff --every",
    ),
    "monitor": (_monitor, "monitor --lake --output --rows"),
    "status": (_status, "--lake"),
    "show": (_show, "layer --lake --on --rows"),
    "curve": (_curve, "--lake --dpd --cutoff --output --rows"),
    "query": (_query, "name --data --cutoff --dpd --installment --output --rows"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="snapmart",
        description="Build a store of loan delinquency labels from snapshots.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options.split(), "--scratch", "--master"):
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].set_defaults(**dict.fromkeys(_QUERY_SETTINGS))
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_lines(
            (name, inspect.getdoc(query)) for name, query in get_all_queries().items()
        )
        return 0
    if args.command == "query":
        accepted_params = inspect.signature(get_all_queries()[args.name]).parameters
        for name in _get_query_settings(args).keys() - accepted_params:
            parser.error(f"{args.name} has no setting --{name}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snapmart").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark_conf = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    spark = active_session or build_session(args.master, spark_conf)
    try:
        args.run(spark, args)
    except (SettingsMismatchError, MissingColumnsError, MissingSnapshotError) as error:
        log.error("%s", error)
        return 1
    finally:
        if active_session is None:
            spark.stop()
    return 0
