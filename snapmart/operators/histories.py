"""Per-loan arrears episodes and repayment histories, built from the loan-month panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import clip, first_true_name
from snapmart.functions.months import month_index
from snapmart.operators.panel import (
    loan_history_window,
    next_month_values,
    previous_month_values,
)
from snapmart.parameters import month_number


def find_arrears_episodes(panel_df: DataFrame, last_date: date) -> DataFrame:
    """Find each run of consecutive months in arrears, with its duration, severity and `outcome`.

    The outcome is `cured` if the loan is on the book without arrears the next month, `open` if the
    episode extends to `last_date` (the latest snapshot), and `gone` otherwise.
    """
    in_arrears = F.col("overdue_amt") > 0
    was_in_arrears = F.coalesce(
        previous_month_values("overdue_amt")["overdue_amt"] > 0, F.lit(False)
    )
    outcome_conditions = {
        "cured": F.bool_and("stays_on_book"),
        "open": F.max("snapshot_date") == F.lit(last_date),
    }
    return (
        panel_df.withColumns(
            {
                "continues": was_in_arrears,
                "stays_on_book": next_month_values("overdue_amt").isNotNull(),
            }
        )
        .filter(in_arrears)
        .withColumn(
            "episode_no",
            F.count_if(~F.col("continues")).over(loan_history_window()).cast("int"),
        )
        .groupBy("loan_id", "episode_no")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").cast("int").alias("month_count"),
            F.max("dpd").alias("max_dpd"),
            F.max("overdue_amt").alias("max_overdue"),
            first_true_name(outcome_conditions, otherwise="gone").alias("outcome"),
        )
    )


def build_repayment_histories(panel_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return each loan's latest state and a `history` string covering `start` to `end`.

    Each character is one month: a digit is the number of missed installments (capped at 9), `?`
    means days past due are unknown, and `.` means the loan was not on the book.
    """
    missed_digit = clip(F.col("installments_missed"), 0, 9).cast("string")
    status_code = F.when(F.col("dpd").isNull(), "?").otherwise(missed_digit)
    month_offset = F.greatest(
        month_index("snapshot_date") - month_number(start), F.lit(-1)
    )
    padded_code = F.lpad(
        status_code,
        month_offset - F.lag(month_offset, 1, -1).over(loan_history_window()),
        ".",
    )
    full_history_window = loan_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_length = month_number(end) - month_number(start) + 1
    return (
        panel_df.withColumn("piece", padded_code)
        .withColumns(
            {
                "pieces": F.collect_list("piece").over(full_history_window),
                "first_date": F.min("snapshot_date").over(full_history_window),
                "last_date": F.max("snapshot_date").over(full_history_window),
            }
        )
        .filter(F.col("snapshot_date") == F.col("last_date"))
        .select(
            "loan_id",
            "Customer_ID",
            "first_date",
            "last_date",
            "mob",
            "balance",
            "dpd",
            F.rpad(F.concat_ws("", "pieces"), history_length, ".").alias("history"),
        )
    )
