"""Date spine utilities that expand date ranges into monthly snapshot dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.columns import first_true_name
from snapmart.functions.months import date_array, month_index
from snapmart.functions.parsing import read_date, read_text


def build_date_spine(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Return one `snapshot_date` row per date, for reports that must show months with no data."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(date_array(dates)).alias("snapshot_date")
    )


def expand_requests_to_months(requests_df: DataFrame) -> DataFrame:
    """Expand each request's `start_date` to `end_date` range into one row per month start.

    The start date is truncated to its month. A reversed or unparseable range produces no rows.
    """
    start = read_date(F.col("start_date"))
    end = read_date(F.col("end_date"))
    month_span = month_index(end) - month_index(start)
    return requests_df.select(
        "request_id",
        F.trunc(start, "month").alias("first_month"),
        F.explode(F.when(month_span >= 0, F.sequence(F.lit(0), month_span))).alias(
            "step"
        ),
    ).select("request_id", F.add_months("first_month", "step").alias("snapshot_date"))


def get_rejected_requests(requests_df: DataFrame) -> DataFrame:
    """Return requests with a missing or unparseable date, each with its `reject_reason`."""
    reject_reasons = {}
    for date_column in ("start_date", "end_date"):
        reject_reasons[f"missing_{date_column}"] = read_text(
            F.col(date_column)
        ).isNull()
        reject_reasons[f"unreadable_{date_column}"] = read_date(
            F.col(date_column)
        ).isNull()
    return requests_df.withColumn(
        "reject_reason", first_true_name(reject_reasons)
    ).dropna(subset="reject_reason")
