"""Replay a stored table through a streaming job, to backfill history or to test the job."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapmart.sources.inbox import create_file_stream_reader
from snapmart.sources.loan_export import CsvExport, write_csv
from snapmart.sources.scratch import new_scratch_path
from snapmart.streaming.runs import await_queries

StreamingJob = Callable[[DataFrame], Sequence[StreamingQuery]]

_NUM_BATCHES = 3


def replay(spark: SparkSession, path: str, job: StreamingJob) -> None:
    """Stream all rows of the Parquet table at `path`, in several batches and with one restart.

    The table is read in place. If it has too few files, it is first copied into smaller ones.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < _NUM_BATCHES:
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", _compute_rows_per_file(df)).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    for options in _build_run_options(df.inputFiles()):
        await_queries(
            job(
                create_file_stream_reader(spark, df.schema)
                .options(**options)
                .parquet(path)
            )
        )


def replay_as_csv(spark: SparkSession, path: str, job: StreamingJob) -> None:
    """Like `replay`, but stream the rows as CSV files in the loan system's export format."""
    df = spark.read.parquet(path)
    export = CsvExport(
        write_csv(df, new_scratch_path(spark, "replay"), _compute_rows_per_file(df))
    )
    for options in _build_run_options(export.read(spark).inputFiles()):
        await_queries(job(export.read_stream(spark, **options)))


def _compute_rows_per_file(df: DataFrame) -> int:
    """Return a per-file row limit low enough to give every core a file in every batch."""
    return math.ceil(
        df.count() / (_NUM_BATCHES * df.sparkSession.sparkContext.defaultParallelism)
    )


def _build_run_options(files: Sequence[str]) -> list[dict]:
    """Return source options for each run: a single file first, then the rest in equal batches."""
    if len(files) < 2:
        return [{}]
    first_filename = unquote(min(files).rpartition("/")[2])
    return [
        {"pathGlobFilter": re.escape(first_filename)},
        {"maxFilesPerTrigger": math.ceil((len(files) - 1) / (_NUM_BATCHES - 1))},
    ]
