"""Approximate aggregations that use fixed-size sketches to avoid shuffling the full dataset."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.delinquency import is_bad
from snapmart.functions.months import month_index
from snapmart.parameters import BAD_DPD_THRESHOLD

# 2 ** 14 registers: about 8 kB per HyperLogLog sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14

# Per-task frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_borrower_sketches(
    silver_df: DataFrame, dpd_threshold: int = BAD_DPD_THRESHOLD
) -> DataFrame:
    """Build HyperLogLog sketches of `borrowers` and `bad_borrowers` for each snapshot."""
    borrower_id = F.col("Customer_ID")
    bad_borrower_id = F.when(is_bad(dpd_threshold), borrower_id)
    return (
        silver_df.filter(borrower_id.isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.hll_sketch_agg(borrower_id, _HLL_PRECISION).alias("borrowers"),
            F.hll_sketch_agg(bad_borrower_id, _HLL_PRECISION).alias("bad_borrowers"),
        )
    )


def estimate_borrowers_between(
    sketches_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate distinct borrower and bad borrower counts across a range of snapshots."""
    return sketches_df.filter(F.col("snapshot_date").between(start, end)).agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("borrowers", "bad_borrowers")
        ]
    )


def estimate_trailing_borrowers(sketches_df: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct borrowers and bad borrowers per snapshot and over a trailing window."""
    # An unpartitioned window is safe here because there is only one row per snapshot.
    trailing_window = Window.orderBy(month_index("snapshot_date")).rangeBetween(
        1 - months, 0
    )

    def estimate_over_window(name: str) -> Column:
        merged_sketch = F.hll_union_agg(name).over(trailing_window)
        return F.hll_sketch_estimate(merged_sketch).alias(f"{name}_{months}m")

    sketch_columns = ("borrowers", "bad_borrowers")
    return sketches_df.select(
        "snapshot_date",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_columns],
        *map(estimate_over_window, sketch_columns),
    )


def estimate_arrears_quantiles(
    silver_df: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate overdue amount and days past due percentiles per snapshot, for rows in arrears.

    Each `estimate` is an observed value whose rank is within about `rank_error` of the true
    percentile, as a fraction of the row count.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", quantiles, math.ceil(1 / rank_error))
    return (
        silver_df.filter(F.col("overdue_amt") > 0)
        .select(
            "snapshot_date",
            F.col("overdue_amt").cast("double"),
            F.col("dpd").cast("double"),
        )
        .unpivot("snapshot_date", ["overdue_amt", "dpd"], "measure", "value")
        .groupBy("snapshot_date", "measure")
        .agg(F.count("value").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("position")])
        .select("snapshot_date", "measure", "pct", "value_count", "estimate")
    )


def find_frequent_borrowers(
    silver_df: DataFrame, share: float = 0.005, slack: float = 0.1
) -> DataFrame:
    """Find borrowers with at least `share` of all rows, without shuffling by borrower.

    Each task builds a fixed-size frequent-items sketch. The error in `estimated_rows` is at most
    `slack * share` of the row count. There are no false negatives, and any false positive is
    within twice that error of `share`. The result has at most 2 / `share` rows.
    """
    error_bound = share * slack
    if not (error_bound >= 1e-5 and share <= 1 and 0 < slack <= 0.25):
        raise ValueError(
            "slack may be up to 0.25, and share * slack must be at least 0.00001"
        )
    max_items_tracked = math.ceil(4 / error_bound)
    k = math.ceil(2 / share)
    total_rows = F.col("total_rows")
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        silver_df.filter(F.col("Customer_ID").isNotNull())
        .select(
            "Customer_ID",
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(Customer_ID, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so empty input yields no group, rather than one with no sketch to merge.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("total_rows"), F.expr(top_k_sql).alias("top"))
        .select(F.inline("top").alias("Customer_ID", "estimated_rows"), total_rows)
        .filter(F.col("estimated_rows") >= (share - error_bound) * total_rows)
    )
