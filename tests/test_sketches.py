"""Tests that compare sketch-based estimates with exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmart.operators import sketches
from snapmart.parameters import month_number
from snapmart.queries import portfolio
from tests.comparison import query_duckdb


def test_distinct_borrowers(spark, data_dir):
    pdf = query_duckdb("FROM silver WHERE Customer_ID IS NOT NULL", data_dir)
    months = pdf.snapshot_date.map(month_number)
    estimates = portfolio.approx_distinct_borrowers(spark, data_dir).collect()
    assert sorted(snapshot_date for snapshot_date, *_ in estimates) == sorted(
        set(pdf.snapshot_date)
    )
    for snapshot_date, *estimated_counts in estimates:
        exact_counts = []
        for window_months in (1, 12):
            period = pdf[
                (month_number(snapshot_date) - months).between(0, window_months - 1)
            ]
            exact_counts += [
                period.Customer_ID.nunique(),
                period[period.dpd >= 30].Customer_ID.nunique(),
            ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


def test_estimates_date_range_from_monthly_sketches(spark):
    month_offset = (F.col("id") / 100_000).cast("int")
    loans_df = spark.range(300_000).select(
        F.add_months(F.lit(date(2023, 1, 1)), month_offset).alias("snapshot_date"),
        (F.col("id") - month_offset * 50_000).cast("string").alias("Customer_ID"),
        F.lit(0).alias("dpd"),
    )
    sketches_df = sketches.build_borrower_sketches(loans_df)
    estimate = sketches.estimate_borrowers_between(
        sketches_df, date(2023, 2, 1), date(2023, 3, 1)
    ).first()
    assert list(estimate) == pytest.approx([150_000, 0], rel=0.05)


def test_arrears_quantiles(spark, data_dir):
    pdf = query_duckdb("FROM silver WHERE overdue_amt > 0", data_dir)
    melted_pdf = pdf.melt("snapshot_date", ["overdue_amt", "dpd"]).dropna()
    groups = dict(list(melted_pdf.groupby(["snapshot_date", "variable"]).value))
    estimates = portfolio.approx_arrears_quantiles(spark, data_dir).collect()
    expected_keys = [(*group, pct) for group in groups for pct in (50, 75, 90, 99)]
    assert sorted(estimate[:3] for estimate in estimates) == expected_keys
    for snapshot_date, measure, pct, count, estimate in estimates:
        sorted_values = np.sort(groups[snapshot_date, measure])
        ranks = np.flatnonzero(sorted_values == estimate) + 1
        assert count == len(sorted_values)
        assert np.abs(ranks - count * pct / 100).min() <= 0.005 * count + 1


def assert_finds_frequent_borrowers(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_borrowers = {borrower for borrower, *_ in estimates}
    assert (
        reported_borrowers
        >= {
            borrower
            for borrower, count in exact_counts.items()
            if count >= 0.005 * total
        }
        != set()
    )
    for borrower, estimated_rows, total_rows in estimates:
        assert exact_counts[borrower] >= 0.004 * total
        assert abs(estimated_rows - exact_counts[borrower]) <= 0.0005 * total
        assert total_rows == total


def test_finds_frequent_borrowers(spark, data_dir):
    exact_counts = query_duckdb(
        "SELECT Customer_ID FROM silver", data_dir
    ).Customer_ID.value_counts()
    assert_finds_frequent_borrowers(
        portfolio.approx_heavy_customers(spark, data_dir).collect(), dict(exact_counts)
    )


def test_finds_frequent_borrowers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    borrower = F.when(row_id % 200 == 0, -1).when(row_id % 3 == 0, -2).otherwise(row_id)
    loans_df = spark.range(400_000).select(borrower.cast("string").alias("Customer_ID"))
    exact_counts = loans_df.toArrow().to_pandas().Customer_ID.value_counts().to_dict()
    assert_finds_frequent_borrowers(
        sketches.find_frequent_borrowers(loans_df).collect(), exact_counts
    )


@pytest.mark.parametrize(
    "query",
    [
        portfolio.approx_distinct_borrowers,
        portfolio.approx_arrears_quantiles,
        portfolio.approx_heavy_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
