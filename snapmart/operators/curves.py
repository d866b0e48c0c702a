"""Bad rate and survival curves by month on book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.delinquency import bad_flag, is_bad
from snapmart.operators.panel import loan_history_window
from snapmart.parameters import BAD_DPD_THRESHOLD, COHORT_CUTOFF, FINAL_INSTALLMENT


def select_cohort(silver_df: DataFrame, cutoff: date = COHORT_CUTOFF) -> DataFrame:
    """Select the rows of loans that started before `cutoff`, early enough to have matured."""
    return silver_df.filter(F.col("loan_start_date") < F.lit(cutoff))


def with_dpd_flag(
    silver_df: DataFrame, threshold: int = BAD_DPD_THRESHOLD
) -> DataFrame:
    """Add `dpd_flag`: 1 for rows at least `threshold` days past due, at any month on book."""
    return silver_df.withColumn("dpd_flag", bad_flag(threshold))


def final_installments(
    silver_df: DataFrame,
    threshold: int = BAD_DPD_THRESHOLD,
    installment: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Return the final-installment rows, where `dpd_flag` is each loan's final outcome."""
    return with_dpd_flag(
        silver_df.filter(F.col("installment_num") == installment), threshold
    )


def bad_rate_by_mob(
    silver_df: DataFrame, threshold: int = BAD_DPD_THRESHOLD
) -> DataFrame:
    """Compute the share of bad rows per month on book. Also supports streaming DataFrames."""
    return (
        silver_df.groupBy("mob")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_bad(threshold)).alias("bad_count"),
        )
        .withColumn("bad_rate", F.col("bad_count") / F.col("row_count"))
    )


def bad_rate_by_threshold(silver_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute `bad_rate_by_mob` and the monthly `rate_change` for each requested `dpd_threshold`.

    Rows are pre-aggregated by month on book and days past due before exploding the thresholds.
    """
    thresholds = requests_df.agg(F.collect_set("dpd_threshold")).scalar()
    curve_window = Window.partitionBy("dpd_threshold").orderBy("mob")
    is_consecutive = F.lag("mob").over(curve_window) + 1 == F.col("mob")
    bad_rate = F.col("bad_rate")
    return (
        silver_df.groupBy("mob", "dpd")
        .count()
        .withColumn("thresholds", thresholds)
        .withColumn("dpd_threshold", F.explode("thresholds"))
        .groupBy("dpd_threshold", "mob")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") * bad_flag(F.col("dpd_threshold"))).alias("bad_count"),
        )
        .withColumn("bad_rate", F.col("bad_count") / F.col("row_count"))
        .withColumn(
            "rate_change",
            F.when(is_consecutive, bad_rate - F.lag(bad_rate).over(curve_window)),
        )
    )


def bad_rate_by_vintage(
    panel_df: DataFrame, threshold: int = BAD_DPD_THRESHOLD
) -> DataFrame:
    """Compute current and ever-bad rates per origination month (`vintage`) and month on book."""
    return (
        panel_df.withColumn(
            "ever_bad", F.bool_or(is_bad(threshold)).over(loan_history_window())
        )
        .filter(F.col("loan_start_date").isNotNull())
        .groupBy(F.trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(
            F.count("*").alias("loan_months"),
            F.count_if(is_bad(threshold)).alias("bad_count"),
            F.count_if("ever_bad").alias("ever_bad_count"),
        )
        .withColumn("bad_rate", F.col("bad_count") / F.col("loan_months"))
        .withColumn("ever_bad_rate", F.col("ever_bad_count") / F.col("loan_months"))
    )


def survival_curve(
    panel_df: DataFrame, observed_from: date, threshold: int = BAD_DPD_THRESHOLD
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of never-bad loans by month on book.

    Loans that started before `observed_from` are excluded because their early months were not
    observed. Immature and closed loans are right-censored: they count as at risk while observed.
    """
    is_observed = (F.col("mob") >= 0) & (
        F.col("loan_start_date") >= F.lit(observed_from)
    )
    exit_counts_df = (
        panel_df.filter(is_observed)
        .groupBy("loan_id")
        .agg(
            F.min(F.when(is_bad(threshold), F.col("mob"))).alias("first_bad_mob"),
            F.max("mob").alias("last_mob"),
        )
        .groupBy(F.coalesce("first_bad_mob", "last_mob").alias("mob"))
        .agg(F.count("*").alias("loans"), F.count("first_bad_mob").alias("event_count"))
    )
    # Unpartitioned windows are safe here: there is only one row per month on book.
    hazard = F.col("event_count") / F.col("at_risk")
    return exit_counts_df.withColumn(
        "at_risk", F.sum("loans").over(Window.orderBy(F.desc("mob")))
    ).select(
        "mob",
        "at_risk",
        "event_count",
        (F.col("loans") - F.col("event_count")).alias("censored_count"),
        F.product(1 - hazard).over(Window.orderBy("mob")).alias("survival"),
    )
