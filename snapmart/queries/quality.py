"""Data quality checks on the source, the layers and the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import label_quality, ledger_quality, source_quality
from snapmart.operators.labels import build_labels
from snapmart.plans.audits import check_silver, reconcile_counts
from snapmart.queries.book import LoanBook
from snapmart.sources.scratch import new_scratch_path


def source_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type per snapshot, with supporting counts, to detect schema drift."""
    return source_quality.profile_column_types(LoanBook(spark, data_dir).bronze())


def zero_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or unparseable values zero-filled in silver, and the affected labels."""
    return source_quality.profile_zero_fills(LoanBook(spark, data_dir).bronze())


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows dropped by the monthly backfill, by reason."""
    book = LoanBook(spark, data_dir)
    return source_quality.count_dropped_rows(book.snapshots(), book.months)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the source and the three layers, per snapshot and in total."""
    book = LoanBook(spark, data_dir)
    return reconcile_counts(
        book.lake or book.backfilled_lake(), book.snapshots(), book.months
    )


def silver_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule per silver snapshot and quarantine failing rows."""
    return check_silver(
        LoanBook(spark, data_dir).silver(), new_scratch_path(spark, "failing-rows")
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months in loan histories and identify gaps that leave a loan unlabelled."""
    return ledger_quality.find_history_gaps(LoanBook(spark, data_dir).panel())


def loan_terms_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to a loan's immutable fields: borrower, start date, tenure and product."""
    return ledger_quality.find_terms_changes(LoanBook(spark, data_dir).panel())


def ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan months whose arrears or balance do not reconcile with the previous month."""
    return ledger_quality.find_unreconciled_months(LoanBook(spark, data_dir).panel())


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find good labels caused solely by a missing amount, undefined arrears or a short February."""
    return label_quality.find_suspect_good_labels(LoanBook(spark, data_dir).bronze())


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loan has exactly one label, with the reason if it does not."""
    book = LoanBook(spark, data_dir)
    return label_quality.compute_label_coverage(book.silver(), book.months[-1])


def label_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's bad rate with that of the preceding six months."""
    book = LoanBook(spark, data_dir)
    labels = build_labels(book.silver())
    return label_quality.compute_bad_rate_drift(labels, book.months)
