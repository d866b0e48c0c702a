"""Queries for choosing a label definition and building alternative labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import borrowers, curves, definitions, labels
from snapmart.operators.refinancing import build_loan_families
from snapmart.parameters import BAD_DPD_THRESHOLD, COHORT_CUTOFF, FINAL_INSTALLMENT
from snapmart.plans.label_sets import build_label_sets
from snapmart.queries.book import LoanBook
from snapmart.sources.scratch import new_scratch_path


def cohort_dpd_flags(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = COHORT_CUTOFF,
    dpd: int = BAD_DPD_THRESHOLD,
) -> DataFrame:
    """Return silver rows of loans originated before `cutoff`, flagged at `dpd`+ days past due."""
    return curves.with_dpd_flag(
        curves.select_cohort(LoanBook(spark, data_dir).silver(), cutoff), dpd
    )


def bad_rate_curve(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = COHORT_CUTOFF,
    dpd: int = BAD_DPD_THRESHOLD,
) -> DataFrame:
    """Compute the cohort's bad rate by month on book from stored silver, to pick a label month."""
    book = LoanBook(spark, data_dir)
    silver_df = (book.lake or book.silver_lake()).silver.read(book.months)
    return curves.bad_rate_by_mob(curves.select_cohort(silver_df, cutoff), dpd).orderBy(
        "mob"
    )


def final_outcome(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = COHORT_CUTOFF,
    dpd: int = BAD_DPD_THRESHOLD,
    installment: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Return the cohort's rows at the final installment, flagged if the loan's outcome was bad."""
    cohort_df = curves.select_cohort(LoanBook(spark, data_dir).silver(), cutoff)
    return curves.final_installments(cohort_df, dpd, installment)


def bad_rate_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-rate curve and its month-over-month change for each requested threshold."""
    book = LoanBook(spark, data_dir)
    requests_df = book.table("label_definitions")
    return curves.bad_rate_by_threshold(
        curves.select_cohort(book.silver()), requests_df
    )


def label_definition_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each requested definition identifies loans with a bad final outcome."""
    book = LoanBook(spark, data_dir)
    requests_df = book.table("label_definitions")
    return definitions.evaluate_definitions(
        curves.select_cohort(book.silver()), requests_df
    )


def label_definition_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the requested definitions, preferring the earliest mature one with enough agreement."""
    book = LoanBook(spark, data_dir)
    requests_df = book.table("label_definitions")
    cohort_df = curves.select_cohort(book.silver())
    return definitions.rank_definitions(
        definitions.evaluate_definitions(cohort_df, requests_df),
        curves.bad_rate_by_threshold(cohort_df, requests_df),
    )


def multi_definition_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label store containing the labels for every requested definition."""
    book = LoanBook(spark, data_dir)
    requests_df = book.table("label_definitions")
    path = new_scratch_path(spark, "label-sets")
    return build_label_sets(book.silver(), requests_df, book.months, path)


def ever_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a loan as bad if it was bad at any time up to its label month."""
    return labels.build_ever_bad_labels(LoanBook(spark, data_dir).panel())


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan labels to one label per borrower."""
    return borrowers.borrower_labels(
        labels.build_labels(LoanBook(spark, data_dir).silver())
    )


def repeat_borrower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with the borrower's label history as of loan origination."""
    labelled_df = labels.add_labels(LoanBook(spark, data_dir).silver())
    return borrowers.history_at_origination(labelled_df)


def refinance_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans linked by refinancing so that rolled-over debt still gets an outcome."""
    return build_loan_families(LoanBook(spark, data_dir).silver())
