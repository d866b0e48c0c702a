"""Portfolio delinquency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import (
    borrowers,
    curves,
    histories,
    portfolio,
    segments,
    sketches,
    transitions,
)
from snapmart.operators.labels import add_labels
from snapmart.queries.book import LoanBook
from snapmart.sources.scratch import new_scratch_path, write_table


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and cumulative bad rates by monthly vintage and month on book."""
    return curves.bad_rate_by_vintage(LoanBook(spark, data_dir).panel())


def time_to_first_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the never-bad survival curve by month on book, censoring recent and closed loans."""
    book = LoanBook(spark, data_dir)
    return curves.survival_curve(book.panel(), book.months[0])


def bad_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count-based and amount-weighted bad rates by product and tenure, with subtotals."""
    labelled_df = add_labels(LoanBook(spark, data_dir).silver())
    return segments.compute_bad_rate_by_product_and_tenure(labelled_df)


def bad_rate_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate by exact loan amount decile."""
    return segments.compute_bad_rate_by_amount_decile(
        add_labels(LoanBook(spark, data_dir).silver())
    )


def delinquency_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly aging report: loans, balances and arrears by DPD bucket."""
    return portfolio.compute_aging(LoanBook(spark, data_dir).panel())


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between DPD buckets."""
    book = LoanBook(spark, data_dir)
    return transitions.compute_roll_rates(book.panel(), book.months[-1])


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly collections with the collectible amount, by opening DPD bucket."""
    return portfolio.compute_collection_rates(LoanBook(spark, data_dir).panel())


def book_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance bridge between snapshots for new, exited and continuing loans."""
    book = LoanBook(spark, data_dir)
    return portfolio.compute_balance_bridge(book.panel(), book.months)


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's arrears episodes with their duration, severity and outcome."""
    book = LoanBook(spark, data_dir)
    return histories.find_arrears_episodes(book.panel(), book.months[-1])


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan with its latest status and 24-month repayment history."""
    book = LoanBook(spark, data_dir)
    return histories.build_repayment_histories(
        book.panel(), book.months[0], book.months[-1]
    )


def customer_cross_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add borrower exposure to each loan month and flag performing loans of bad borrowers."""
    return borrowers.cross_defaults(LoanBook(spark, data_dir).panel())


def top_overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 borrowers by arrears in each snapshot, with their share of the total."""
    return borrowers.largest_arrears(LoanBook(spark, data_dir).panel())


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct total and bad borrowers per snapshot and trailing year from sketches."""
    monthly_sketches_df = sketches.build_borrower_sketches(
        LoanBook(spark, data_dir).silver()
    )
    stored_sketches_df = write_table(
        monthly_sketches_df, new_scratch_path(spark, "borrower-sketches")
    )
    return sketches.estimate_trailing_borrowers(stored_sketches_df)


def approx_arrears_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of overdue amounts and days past due per snapshot."""
    return sketches.estimate_arrears_quantiles(LoanBook(spark, data_dir).silver())


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: borrowers with at least 0.5% of all rows, who can skew every rate."""
    return sketches.find_frequent_borrowers(LoanBook(spark, data_dir).silver())
