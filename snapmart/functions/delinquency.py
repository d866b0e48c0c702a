"""Loan delinquency metrics derived from the amounts in a single snapshot row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.functions.columns import first_true_name
from snapmart.functions.months import month_index
from snapmart.parameters import BAD_DPD_THRESHOLD

BUCKETS = ("current", "1-29", "30-59", "60-89", "90+", "unknown")


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of installments in arrears, rounded up, or 0 if undefined."""
    return F.coalesce(
        F.ceil(F.try_divide(overdue_amount, due_amount)).try_cast("int"), F.lit(0)
    )


def first_missed_date(snapshot_date: Column, num_missed: Column) -> Column:
    """Return the oldest unpaid installment's due date, or null if none or before year 1."""
    months_since_year_one = month_index(snapshot_date) - 12
    return F.when(
        num_missed.between(1, months_since_year_one),
        F.add_months(snapshot_date, -num_missed),
    )


def days_past_due(
    snapshot_date: Column, overdue_amount: Column, first_missed: Column
) -> Column:
    """Return calendar days since `first_missed` (null if unknown), or 0 if nothing is overdue."""
    return F.when(
        overdue_amount > 0, F.datediff(snapshot_date, first_missed)
    ).otherwise(0)


def is_bad(
    threshold: int | Column = BAD_DPD_THRESHOLD, dpd: Column | str = "dpd"
) -> Column:
    """Check whether days past due is at least `threshold`. Nulls evaluate to false."""
    dpd = F.col(dpd) if isinstance(dpd, str) else dpd
    return F.coalesce(dpd >= threshold, F.lit(False))


def bad_flag(
    threshold: int | Column = BAD_DPD_THRESHOLD, dpd: Column | str = "dpd"
) -> Column:
    """Return `is_bad` as a 0/1 flag."""
    return is_bad(threshold, dpd).cast("int")


def bucket(dpd: Column) -> Column:
    """Map days past due to a delinquency bucket in `BUCKETS`."""
    conditions = (dpd <= 0, dpd < 30, dpd < 60, dpd < 90, dpd >= 90, dpd.isNull())
    return first_true_name(dict(zip(BUCKETS, conditions)))
