"""Gold layer: label each loan good or bad at the label definition's month on book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.delinquency import bad_flag
from snapmart.operators.panel import loan_history_window
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.schema import LABEL_COLUMNS


def add_labels(
    silver_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Filter silver rows to the definition's month on book and add `label` and `label_def`."""
    return silver_df.filter(F.col("mob") == definition.mob).withColumns(
        {"label": bad_flag(definition.dpd), "label_def": F.lit(definition.name)}
    )


def build_labels(
    silver_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Build the label store rows. Loans with unknown days past due are labelled good."""
    return add_labels(silver_df, definition).select(*LABEL_COLUMNS)


def get_requested_definitions(requests_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (`dpd_threshold`, `mob`) pairs with their `label_def`."""
    pairs_df = requests_df.select("dpd_threshold", "mob").dropna().distinct()
    return pairs_df.withColumn(
        "label_def", F.format_string("%ddpd_%dmob", "dpd_threshold", "mob")
    )


def build_labels_per_definition(
    silver_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Build label rows for all requested definitions in a single pass over silver."""
    return (
        silver_df.join(get_requested_definitions(requests_df), "mob")
        .withColumn("label", bad_flag(F.col("dpd_threshold")))
        .select(*LABEL_COLUMNS)
    )


def build_ever_bad_labels(
    panel_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Label each loan by its maximum days past due up to its label month, so cured loans stay bad.

    `point_label` is the point-in-time label for that month. If a stalled `mob` counter repeats the
    label month, the first occurrence is used.
    """
    history_window = loan_history_window()
    is_label_month = F.col("mob") == definition.mob
    return (
        panel_df.withColumns(
            {
                "months_seen": F.row_number().over(history_window),
                "max_dpd": F.max("dpd").over(history_window),
                "label_months": F.count_if(is_label_month).over(history_window),
            }
        )
        .filter(is_label_month & (F.col("label_months") == 1))
        .select(
            "loan_id",
            "Customer_ID",
            "snapshot_date",
            "months_seen",
            "max_dpd",
            bad_flag(definition.dpd, "max_dpd").alias("label"),
            bad_flag(definition.dpd).alias("point_label"),
        )
    )
