"""The loan-month panel: silver deduplicated to exactly one row per loan and snapshot.

The panel is the input to every per-loan time series analysis. Deduplication uses a partial
aggregation, so duplicates are combined before the shuffle. Each loan then has at most one row per
snapshot, which bounds the size of every per-loan window regardless of skew in the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.schema import AMOUNT_COLUMNS, LOAN_MONTH_KEY

PANEL_VALUE_COLUMNS = (
    "Customer_ID",
    "loan_start_date",
    "product",
    "tenure",
    "mob",
    *AMOUNT_COLUMNS,
    "installments_missed",
    "dpd",
)


def loan_months(silver_df: DataFrame) -> DataFrame:
    """Deduplicate silver rows by non-null loan ID and date, taking the maximum of each column.

    This keeps the highest days past due. `row_count` is the number of rows merged and `conflicting`
    indicates whether they differed. Columns unused downstream are pruned and never computed.
    """
    if "product" not in silver_df.columns:
        silver_df = silver_df.withColumn("product", F.lit(None).cast("string"))
    max_values = [F.max(name).alias(name) for name in PANEL_VALUE_COLUMNS]
    # The rows are identical if and only if the minimum row equals the column-wise maximums.
    has_conflict = F.min(F.struct(*PANEL_VALUE_COLUMNS)) != F.struct(*max_values)
    return (
        silver_df.filter(F.col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            *max_values,
            F.count("*").alias("row_count"),
            has_conflict.alias("conflicting"),
        )
    )


def loan_history_window() -> WindowSpec:
    """Return a per-loan window in ascending snapshot order; aggregates over it are cumulative."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def _adjacent_month_values(columns: tuple[str, ...], offset: int) -> Column:
    adjacent_values = F.lead(F.struct(*columns), offset).over(loan_history_window())
    adjacent_date = F.lead("snapshot_date", offset).over(loan_history_window())
    return F.when(
        adjacent_date == F.add_months("snapshot_date", offset), adjacent_values
    )


def previous_month_values(*columns: str) -> Column:
    """Return a struct of the loan's values for the previous calendar month, or null if missing."""
    return _adjacent_month_values(columns, -1)


def next_month_values(*columns: str) -> Column:
    """Return a struct of the loan's values for the next calendar month, or null if missing."""
    return _adjacent_month_values(columns, 1)
