"""Streaming jobs that each replay a full table in several batches, with a restart in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans.corrections import ensure_correction_id
from snapmart.plans.layers import build_gold
from snapmart.queries.book import LoanBook
from snapmart.streaming import monitors
from snapmart.streaming.corrections import stream_label_corrections
from snapmart.streaming.layers import stream_bronze, stream_labels
from snapmart.streaming.replay import replay, replay_as_csv


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV files with exactly-once semantics and return the bronze layer."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    job = partial(stream_bronze, lake, dates=book.months)
    replay_as_csv(spark, book.source, job)
    return lake.bronze.read()


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream source rows into silver and gold and return the label store."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    job = partial(stream_labels, lake, dates=book.months)
    replay(spark, book.source, job)
    return lake.gold.read()


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the correction feed into the backfilled label store and return the updated labels."""
    book = LoanBook(spark, data_dir)
    lake = book.silver_lake()
    build_gold(lake, book.months)
    job = partial(stream_label_corrections, lake, dates=book.months)
    replay(spark, book.path("loan_corrections"), job)
    return ensure_correction_id(lake.gold.read())


def stream_bad_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad-rate curve as of the final micro-batch."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    job = partial(monitors.stream_curve, lake, dates=book.months)
    replay(spark, book.source, job)
    return monitors.BAD_RATE_CURVE_LOG.read(lake)


def stream_loan_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each loan that has ever been bad, regardless of arrival order."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    job = partial(monitors.stream_watchlist, lake, dates=book.months)
    replay(spark, book.source, job)
    return monitors.WATCHLIST.read(lake)


def stream_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to the loan's final outcome as soon as both have arrived."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    job = partial(monitors.stream_outcomes, lake, dates=book.months)
    replay(spark, book.source, job)
    return monitors.read_outcomes(lake)


def stream_correction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correction counts and lag behind the corrected snapshot per sliding weekly window."""
    book = LoanBook(spark, data_dir)
    lake = book.empty_lake()
    job = partial(monitors.stream_correction_activity, lake, dates=book.months)
    replay(spark, book.path("loan_corrections"), job)
    return monitors.CORRECTION_WINDOWS_LOG.read(lake)
