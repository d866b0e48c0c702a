"""Bad rates segmented by product, tenure and loan amount. The input comes from `add_labels`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import sum_if
from snapmart.sources.scratch import materialize

# Positive floats span 277 powers of two, so there are fewer than 18,000 bands, and no band can hold
# more than 200,000 distinct floats.
_BANDS_PER_DOUBLING = 64


def compute_bad_rate_by_product_and_tenure(labelled_df: DataFrame) -> DataFrame:
    """Compute the bad rate by count and loan amount per product and tenure, with all subtotals."""
    group_level = F.lit(["product_tenure", "product", "tenure", "all"])[
        F.grouping_id().cast("int")
    ]
    segment_totals_df = labelled_df.groupBy("product", "tenure").agg(
        F.count("*").alias("labels"),
        F.sum("label").alias("bads"),
        F.sum("loan_amt").alias("lent"),
        sum_if(F.col("label") == 1, "loan_amt").alias("lent_to_bads"),
    )
    return (
        segment_totals_df.cube("product", "tenure")
        .agg(
            group_level.alias("group_level"),
            F.sum("labels").alias("label_count"),
            F.sum("bads").alias("bad_count"),
            F.try_divide(F.sum("lent_to_bads"), F.sum("lent")).alias(
                "bad_amount_share"
            ),
        )
        .select(
            "group_level",
            "product",
            "tenure",
            "label_count",
            "bad_count",
            (F.col("bad_count") / F.col("label_count")).alias("bad_rate"),
            "bad_amount_share",
        )
    )


def compute_bad_rate_by_amount_decile(labelled_df: DataFrame) -> DataFrame:
    """Compute the bad rate per exact loan amount decile; equal amounts share a decile.

    `ntile` would sort every row in a single task. Instead, an amount's rank is the row count of
    all lower amount bands, from a small lookup table, plus a running count within its own band.
    """
    amounts_df = materialize(
        labelled_df.groupBy("loan_amt")
        .agg(F.count("*").alias("labels"), F.sum("label").alias("bads"))
        .filter(F.col("loan_amt") > 0)
        .withColumn("band", F.floor(F.log2("loan_amt") * _BANDS_PER_DOUBLING)),
        "loan-amounts",
    )
    label_count = F.col("labels")
    band_offsets_df = (
        amounts_df.groupBy("band")
        .agg(F.sum(label_count).alias("labels"))
        .select(
            "band",
            (F.sum(label_count).over(Window.orderBy("band")) - label_count).alias(
                "in_lower_bands"
            ),
            F.sum(label_count).over(Window.partitionBy()).alias("total"),
        )
    )
    rank_in_band = (
        F.sum(label_count).over(Window.partitionBy("band").orderBy("loan_amt"))
        - label_count
    )
    return (
        amounts_df.join(F.broadcast(band_offsets_df), "band")
        .withColumn("smaller", F.col("in_lower_bands") + rank_in_band)
        .groupBy(F.expr("1 + 10 * smaller DIV total").cast("int").alias("decile"))
        .agg(
            F.min("loan_amt").alias("min_amt"),
            F.max("loan_amt").alias("max_amt"),
            F.sum(label_count).alias("label_count"),
            F.sum("bads").alias("bad_count"),
        )
        .withColumn("bad_rate", F.col("bad_count") / F.col("label_count"))
    )
