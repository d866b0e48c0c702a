"""Borrower-level aggregations of loan data.

A single borrower may hold a large share of the portfolio, causing data skew. Rows are therefore
either pre-aggregated before shuffling by borrower, or salted to spread hot keys across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import array_sum
from snapmart.functions.delinquency import is_bad
from snapmart.operators.skew import salted_join, collect_salts, add_salt
from snapmart.parameters import BAD_DPD_THRESHOLD
from snapmart.sources.scratch import materialize


def borrower_labels(labels: DataFrame) -> DataFrame:
    """Return one label per borrower (bad if any loan is), plus first bad date and latest label."""
    loans = (
        labels.dropna(subset=["loan_id", "Customer_ID"])
        .groupBy("Customer_ID", "loan_id")
        .agg(
            F.min(F.when(F.col("label") == 1, F.col("snapshot_date"))).alias(
                "first_bad"
            ),
            F.max(F.when(F.col("label") == 1, F.col("snapshot_date"))).alias(
                "last_bad"
            ),
            F.max("snapshot_date").alias("latest"),
        )
    )
    return loans.groupBy("Customer_ID").agg(
        F.count("*").alias("loan_count"),
        F.count("first_bad").alias("bad_loan_count"),
        (F.count("first_bad") > 0).cast("int").alias("label"),
        F.min("first_bad").alias("first_bad_date"),
        F.max("latest").alias("latest_date"),
        F.max("last_bad").eqNullSafe(F.max("latest")).cast("int").alias("latest_label"),
    )


def history_at_origination(labelled_df: DataFrame) -> DataFrame:
    """Enrich each label row with the borrower's label history before the loan's start date.

    A self-join on labels would be quadratic in a borrower's loan count. Instead, each row joins to
    a single borrower summary with at most one entry per snapshot.
    """
    columns = ["loan_id", "Customer_ID", "loan_start_date", "snapshot_date", "label"]
    labels = materialize(
        labelled_df.select(columns).filter(F.col("Customer_ID").isNotNull()), "labels"
    )
    salted_df = add_salt(labels, "loan_id")
    history_df = (
        salted_df.groupBy("Customer_ID", F.col("snapshot_date").alias("day"))
        .agg(
            F.count("*").alias("labels"), F.sum("label").alias("bads"), collect_salts()
        )
        .groupBy("Customer_ID")
        .agg(
            F.collect_list(F.struct("day", "labels", "bads")).alias("months"),
            collect_salts(),
        )
    )
    prior_months = F.filter(
        "months", lambda month: month["day"] < F.col("loan_start_date")
    )
    bad_months = F.filter("known", lambda month: month["bads"] > 0)
    return (
        salted_join(
            salted_df.filter(F.col("loan_start_date").isNotNull()),
            history_df,
            ["Customer_ID"],
        )
        .withColumn("known", prior_months)
        .select(
            *columns,
            array_sum("known.labels", "long").alias("prior_labels"),
            array_sum("known.bads", "long").alias("prior_bad"),
            F.array_max(bad_months["day"]).alias("last_bad_date"),
        )
    )


def cross_defaults(panel: DataFrame, threshold: int = BAD_DPD_THRESHOLD) -> DataFrame:
    """Return each loan month with the borrower's total exposure and maximum DPD on other loans.

    `cross_default` flags a loan that is not bad itself when another of the borrower's loans is bad
    in the same month. A loan with a null `Customer_ID` forms its own group.
    """
    dpd = F.col("dpd")
    fallback_key = F.when(F.col("Customer_ID").isNull(), F.col("loan_id")).alias(
        "alone"
    )
    group_key = F.struct("Customer_ID", "snapshot_date", fallback_key).alias("group")
    salted_df = add_salt(panel.select(group_key, "loan_id", dpd, "balance"), "loan_id")
    # DPD values correspond to whole months, so the date range bounds the size of this set.
    distinct_dpds = F.sort_array(F.collect_set(dpd), asc=False)
    max_dpd_loan_id = F.min(F.when(dpd.isNotNull(), F.struct(-dpd, "loan_id"))).loan_id
    is_max_dpd_tied = max_dpd_loan_id != F.max(F.struct(dpd, "loan_id")).loan_id
    totals = salted_df.groupBy("group").agg(
        F.count("*").alias("loans"),
        F.sum("balance").alias("total"),
        F.get(distinct_dpds, 0).alias("worst"),
        F.get(distinct_dpds, F.when(is_max_dpd_tied, 0).otherwise(1)).alias(
            "runner_up"
        ),
        collect_salts(),
    )
    other_max_dpd = F.when(dpd == F.col("worst"), F.col("runner_up")).otherwise(
        F.col("worst")
    )
    return (
        salted_join(salted_df, totals.filter(F.col("loans") > 1), ["group"], "left")
        .select(
            "loan_id",
            "group.snapshot_date",
            "group.Customer_ID",
            dpd,
            F.coalesce("loans", F.lit(1)).alias("customer_loans"),
            F.coalesce("total", "balance").alias("customer_balance"),
            other_max_dpd.alias("other_max_dpd"),
        )
        .withColumn(
            "cross_default", is_bad(threshold, "other_max_dpd") & ~is_bad(threshold)
        )
    )


def largest_arrears(panel: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` borrowers by arrears per snapshot, with their share of borrower arrears.

    The snapshot total is included as rank 0 to avoid a second pass. Spark applies the rank limit in
    each task before the shuffle, so no single task receives all of a snapshot's borrowers.
    """
    snapshot_window = Window.partitionBy("snapshot_date")
    rank_window = snapshot_window.orderBy(
        F.col("Customer_ID").isNotNull(), F.desc("overdue_sum"), "Customer_ID"
    )
    return (
        panel.filter((F.col("overdue_amt") > 0) & F.col("Customer_ID").isNotNull())
        .groupingSets(
            [["snapshot_date", "Customer_ID"], ["snapshot_date"]],
            "snapshot_date",
            "Customer_ID",
        )
        .agg(
            F.count("*").alias("loan_count"), F.sum("overdue_amt").alias("overdue_sum")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n + 1)
        .select(
            "snapshot_date",
            (F.col("position") - 1).alias("rank_no"),
            "Customer_ID",
            "loan_count",
            "overdue_sum",
            (F.col("overdue_sum") / F.first("overdue_sum").over(rank_window)).alias(
                "overdue_share"
            ),
        )
        .filter(F.col("rank_no") > 0)
    )
