"""Label quality checks: suspect labels, per-loan coverage and monthly drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import with_pushdown_barrier, first_true_name
from snapmart.functions.delinquency import is_bad
from snapmart.functions.parsing import parse_float
from snapmart.operators.labels import add_labels
from snapmart.operators.silver import transform_to_silver
from snapmart.operators.spine import build_date_spine
from snapmart.parameters import STANDARD_LABEL, LabelDefinition


def find_suspect_good_labels(
    bronze_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Find rows labelled good for a `reason` other than repayment.

    `overdue_filled`: the overdue amount was missing or unparseable. `undefined_dpd`: there are
    arrears but no amount is due. `short_month`: the missed installments would reach the threshold
    at 30 days each, but the period includes February.
    """
    thirty_day_dpd = F.col("installments_missed").cast("long") * 30
    reason_conditions = {
        "overdue_filled": F.col("overdue_filled"),
        "undefined_dpd": F.col("dpd").isNull(),
        "short_month": (F.col("dpd") > 0) & (thirty_day_dpd >= definition.dpd),
    }
    flagged_df = bronze_df.withColumn(
        "overdue_filled", parse_float(F.col("overdue_amt")).isNull()
    )
    return (
        add_labels(transform_to_silver(flagged_df), definition)
        .withColumn(
            "reason",
            with_pushdown_barrier(
                F.when(F.col("label") == 0, first_true_name(reason_conditions))
            ),
        )
        .filter(F.col("reason").isNotNull())
        .select(
            "loan_id",
            "Customer_ID",
            "snapshot_date",
            "due_amt",
            "overdue_amt",
            "dpd",
            "reason",
        )
    )


def compute_label_coverage(
    silver_df: DataFrame, last_date: date, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Count each loan's labels, with a `status` explaining any count other than one.

    `last_date` is the latest snapshot; a loan still on the book at that date may be labelled later.
    """
    is_label_row = F.col("mob") == definition.mob
    label_count = F.col("label_rows")
    status_conditions = {
        "conflicting": F.col("bad_rows").between(1, label_count - 1),
        "repeated": label_count > 1,
        "labelled": label_count == 1,
        "seen_too_late": F.col("min_mob") > definition.mob,
        "month_missing": F.col("max_mob") > definition.mob,
        "too_young": F.col("still_on_book"),
    }
    status = first_true_name(status_conditions, otherwise="left_early")
    return (
        silver_df.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.count_if(is_label_row).alias("label_rows"),
            F.count_if(is_label_row & is_bad(definition.dpd)).alias("bad_rows"),
            F.min("mob").alias("min_mob"),
            F.max("mob").alias("max_mob"),
            F.bool_or(F.col("snapshot_date") == F.lit(last_date)).alias(
                "still_on_book"
            ),
        )
        .select("loan_id", "label_rows", "min_mob", "max_mob", status.alias("status"))
    )


def compute_bad_rate_drift(
    labels_df: DataFrame, dates: Sequence[date], lookback_months: int = 6
) -> DataFrame:
    """Compare each snapshot's bad rate with the trailing bad rate using a binomial `z_score`."""
    counts_df = labels_df.groupBy("snapshot_date").agg(
        F.count("*").alias("label_count"), F.sum("label").alias("bad_count")
    )
    # An unpartitioned window is safe here: there is only one row per month.
    lookback_window = Window.orderBy("snapshot_date").rowsBetween(-lookback_months, -1)
    prior_rate = F.col("prior_rate")
    standard_error = F.sqrt(F.try_divide(prior_rate * (1 - prior_rate), "label_count"))
    return (
        build_date_spine(labels_df.sparkSession, dates)
        .join(counts_df, "snapshot_date", "left")
        .fillna(0)
        .withColumn("bad_rate", F.try_divide("bad_count", "label_count"))
        .withColumn(
            "prior_rate",
            F.try_divide(
                F.sum("bad_count").over(lookback_window),
                F.sum("label_count").over(lookback_window),
            ),
        )
        .withColumn(
            "z_score", F.try_divide(F.col("bad_rate") - prior_rate, standard_error)
        )
    )
