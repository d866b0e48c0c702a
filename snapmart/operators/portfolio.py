"""Monthly portfolio reports built from the loan-month panel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import clip, sum_if
from snapmart.functions.delinquency import bucket
from snapmart.operators.panel import next_month_values, previous_month_values
from snapmart.operators.spine import build_date_spine


def compute_aging(panel_df: DataFrame) -> DataFrame:
    """Aggregate loan counts, balances and arrears by snapshot and delinquency bucket."""
    snapshot_balance = F.sum("balance_sum").over(Window.partitionBy("snapshot_date"))
    return (
        panel_df.groupBy("snapshot_date", bucket(F.col("dpd")).alias("bucket"))
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("balance").alias("balance_sum"),
            F.sum("overdue_amt").alias("overdue_sum"),
        )
        .withColumn("balance_share", F.try_divide("balance_sum", snapshot_balance))
    )


def compute_collection_rates(panel_df: DataFrame) -> DataFrame:
    """Compute collection efficiency by snapshot and the previous month's delinquency bucket.

    The collectible amount is the month's installment plus opening arrears. Prepayments do not
    count as collections.
    """
    opening_arrears = F.coalesce(F.col("before.overdue_amt").cast("double"), F.lit(0.0))
    collectible_amount = F.greatest(
        F.col("due_amt").cast("double") + opening_arrears, F.lit(0.0)
    )
    opening_bucket = F.when(F.col("before").isNull(), "new").otherwise(
        bucket(F.col("before.dpd"))
    )
    return (
        panel_df.withColumn("before", previous_month_values("dpd", "overdue_amt"))
        .groupBy("snapshot_date", opening_bucket.alias("opening_bucket"))
        .agg(
            F.count("*").alias("loan_count"),
            F.sum(collectible_amount).alias("claimed"),
            F.sum(
                clip(F.col("paid_amt").cast("double"), 0.0, collectible_amount)
            ).alias("collected"),
        )
        .withColumn("efficiency", F.try_divide("collected", "claimed"))
    )


def compute_balance_bridge(panel_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Reconcile monthly opening and closing balances by entering, exiting and continuing loans.

    `dates` must be consecutive months. The first has no prior month and is omitted from the output.
    """
    balance = F.col("balance").cast("double")
    is_entering = F.col("before").isNull()
    is_exiting = F.col("after").isNull()
    monthly_totals_df = (
        panel_df.withColumns(
            {
                "before": previous_month_values("balance"),
                "after": next_month_values("balance"),
            }
        )
        .groupBy("snapshot_date")
        .agg(
            F.count_if(is_entering).alias("entered_count"),
            F.count_if(is_exiting).alias("leaving_count"),
            F.count_if(~is_entering).alias("stayed_count"),
            sum_if(is_entering, balance).alias("entered_balance"),
            sum_if(is_exiting, balance).alias("leaving_balance"),
            sum_if(~is_entering, balance - F.col("before.balance")).alias(
                "stayed_change"
            ),
            F.sum(balance).alias("closing_balance"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per month.
    month_window = Window.orderBy("snapshot_date")
    return (
        build_date_spine(panel_df.sparkSession, dates)
        .join(monthly_totals_df, "snapshot_date", "left")
        .fillna(0)
        .select(
            "snapshot_date",
            "entered_count",
            F.lag("leaving_count").over(month_window).alias("left_count"),
            "stayed_count",
            F.lag("closing_balance").over(month_window).alias("opening_balance"),
            "entered_balance",
            F.lag("leaving_balance").over(month_window).alias("left_balance"),
            "stayed_change",
            "closing_balance",
        )
        .filter(F.col("opening_balance").isNotNull())
    )
