"""Evaluate candidate label definitions against final loan outcomes and rank them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import sum_if
from snapmart.functions.delinquency import is_bad
from snapmart.operators.labels import get_requested_definitions
from snapmart.parameters import FINAL_INSTALLMENT, FINAL_OUTCOME, LabelDefinition


def evaluate_definitions(
    silver_df: DataFrame,
    requests_df: DataFrame,
    outcome: LabelDefinition = FINAL_OUTCOME,
) -> DataFrame:
    """Compute each requested definition's confusion matrix against `outcome`.

    Only loans observed at both months on book are included. `hit_rate` (precision) is the share of
    flagged loans that end bad; `capture_rate` (recall) is the share of loans ending bad that were
    flagged. Loans are pre-aggregated to counts before the join to definitions fans them out.
    """
    definitions_df = get_requested_definitions(requests_df)
    is_outcome_month = F.col("mob") == outcome.mob
    mobs_df = definitions_df.select(
        F.explode(F.array("mob", F.lit(outcome.mob))).alias("mob")
    ).distinct()
    final_outcome = F.max(F.when(is_outcome_month, is_bad(outcome.dpd))).over(
        Window.partitionBy("loan_id")
    )
    loan_counts_df = (
        silver_df.filter(F.col("loan_id").isNotNull())
        .join(mobs_df, "mob", "left_semi")
        .groupBy("loan_id", "mob")
        .agg(F.max("dpd").alias("dpd"))
        .withColumn("ends_bad", final_outcome)
        .dropna(subset="ends_bad")
        .groupBy("mob", "dpd", "ends_bad")
        .count()
    )
    is_flagged = is_bad(F.col("dpd_threshold"))
    ends_bad = F.col("ends_bad")
    true_pos = F.col("true_pos")
    return (
        definitions_df.join(loan_counts_df, "mob", "left")
        .groupBy("dpd_threshold", "mob")
        .agg(
            sum_if(is_flagged & ends_bad, "count").alias("true_pos"),
            sum_if(is_flagged & ~ends_bad, "count").alias("false_pos"),
            sum_if(~is_flagged & ends_bad, "count").alias("false_neg"),
            sum_if(~is_flagged & ~ends_bad, "count").alias("true_neg"),
        )
        .withColumn("hit_rate", F.try_divide(true_pos, true_pos + F.col("false_pos")))
        .withColumn(
            "capture_rate", F.try_divide(true_pos, true_pos + F.col("false_neg"))
        )
    )


def rank_definitions(
    metrics_df: DataFrame,
    curves_df: DataFrame,
    final_mob: int = FINAL_INSTALLMENT,
    min_maturity: float = 0.9,
    min_agreement: float = 0.75,
) -> DataFrame:
    """Rank the output of `evaluate_definitions` using the curves from `bad_rate_by_threshold`.

    - `maturity`: the threshold's bad rate as a fraction of its value at `final_mob`. Until the
      curve plateaus, a label understates the bad rate; the default allows a 10% shortfall.
    - `agreement`: the F1 score against the final outcome, which penalizes false positives and
      false negatives. The default corresponds to precision and recall of about 75%.

    A definition that meets both minimums is `sound`. A later month on book always improves both
    metrics but costs every model a month of loans, so the earliest sound definition is
    `recommended`, with ties broken by highest agreement. The rest are ranked by how close they are
    to the minimums. If none is sound, the closest is recommended unless it has no true positives.
    """
    bad_rate = F.col("bad_rate")
    final_rate = F.max(F.when(F.col("mob") == final_mob, bad_rate)).over(
        Window.partitionBy("dpd_threshold")
    )
    maturity_df = curves_df.select(
        "dpd_threshold",
        "mob",
        bad_rate,
        F.try_divide(bad_rate, final_rate).alias("risen"),
    )
    twice_true_pos = 2 * F.col("true_pos")
    f1 = F.try_divide(
        twice_true_pos, twice_true_pos + F.col("false_pos") + F.col("false_neg")
    )
    # An unpartitioned window is safe here: there is only one row per definition.
    criteria_score = F.least(
        F.col("maturity") / min_maturity, F.col("agreement") / min_agreement, F.lit(1.0)
    )
    rank_window = Window.orderBy(
        criteria_score.desc(), "mob", F.desc("agreement"), "dpd_threshold"
    )
    return (
        metrics_df.join(maturity_df, ["dpd_threshold", "mob"], "left")
        .select(
            "dpd_threshold",
            "mob",
            "bad_rate",
            "hit_rate",
            "capture_rate",
            F.least(F.coalesce("risen", F.lit(0.0)), F.lit(1.0)).alias("maturity"),
            F.coalesce(f1, F.lit(0.0)).alias("agreement"),
        )
        .withColumn("sound", criteria_score == 1)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .withColumn("recommended", (F.col("agreement") > 0) & (F.col("rank_no") == 1))
    )
