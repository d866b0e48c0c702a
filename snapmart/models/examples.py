"""Helpers for building point-in-time training examples from the loan-month panel.

Features use a window ending at the score date and targets use a window strictly after it, which
prevents data leakage. Both windows share a single shuffle on `loan_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.functions.months import month_index


def _loan_month_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy(month_index("snapshot_date"))


def running_max(column_name: str) -> Column:
    """Return a column's running maximum per loan, up to and including the current month."""
    return F.max(column_name).over(_loan_month_window())


def lead_by_months(value: Column, months: int, mob: int) -> Column:
    """Return `value` exactly `months` later if the loan is then at month on book `mob`, or null."""
    target_window = _loan_month_window().rangeBetween(months, months)
    return F.max(F.when(F.col("mob") == mob, value)).over(target_window)


def warning_signs() -> dict[str, Column]:
    """Return boolean delinquency indicators by name. They are non-null and robust to outliers."""
    missed = F.col("installments_missed")
    max_missed = running_max("installments_missed")
    due, paid = F.col("due_amt"), F.col("paid_amt")
    return {
        "in_arrears": F.col("overdue_amt") > 0,
        "two_behind": missed >= 2,
        "three_behind": missed >= 3,
        "ever_behind": max_missed >= 1,
        "ever_two_behind": max_missed >= 2,
        "paid_short": paid < due * 0.99,
        "nothing_due": due <= 0,
    }
