"""Streaming monitors that maintain metrics and watchlists under `monitors/` in the lake.

All state is held by Spark's built-in aggregations, deduplication and joins, so no row passes
through Python, and each batch is pre-aggregated within its tasks before the stateful shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.columns import first_true_name
from snapmart.functions.delinquency import bad_flag, is_bad
from snapmart.functions.months import month_index
from snapmart.operators.bronze import build_bronze_rows
from snapmart.operators.corrections import get_valid_corrections
from snapmart.operators.curves import bad_rate_by_mob, select_cohort
from snapmart.operators.silver import transform_to_silver
from snapmart.parameters import (
    BAD_DPD_THRESHOLD,
    COHORT_CUTOFF,
    FINAL_OUTCOME,
    STANDARD_LABEL,
    LabelDefinition,
)
from snapmart.sources.lake import Lake
from snapmart.streaming.change_log import ChangeLog
from snapmart.streaming.runs import start

BAD_RATE_CURVE_LOG = ChangeLog(
    "bad_rate_curve", "mob", "mob int, row_count long, bad_count long, bad_rate double"
)
WATCHLIST = ChangeLog(
    "watchlist",
    "loan_id",
    "loan_id string, first_bad_date date, bad_months int, last_date date, last_dpd int,"
    " status string",
)
CORRECTION_WINDOWS_LOG = ChangeLog(
    "correction_windows",
    "window_start",
    "window_start date, upsert_count long, delete_count long, max_lag_days int",
)

_OUTCOMES_TABLE = "monitors/label_outcomes"
_OUTCOMES_SCHEMA = (
    "loan_id string, label_date date, outcome_date date, label int, outcome int"
)


def stream_curve(
    lake: Lake,
    source: DataFrame,
    dates: Sequence[date],
    cutoff: date = COHORT_CUTOFF,
    threshold: int = BAD_DPD_THRESHOLD,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write the cohort's complete bad-rate curve to `BAD_RATE_CURVE_LOG` after each batch."""
    curve = bad_rate_by_mob(
        select_cohort(transform_to_silver(build_bronze_rows(source, dates)), cutoff),
        threshold,
    )
    settings = {"dates": dates, "cutoff": cutoff.isoformat(), "threshold": threshold}
    return [
        start(
            BAD_RATE_CURVE_LOG.writer(lake, curve, "complete"),
            lake,
            BAD_RATE_CURVE_LOG.name,
            every,
            **settings,
        )
    ]


def stream_watchlist(
    lake: Lake,
    source: DataFrame,
    dates: Sequence[date],
    threshold: int = BAD_DPD_THRESHOLD,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain `WATCHLIST`: every loan that has ever been bad, with its latest status.

    The state per loan is its latest row and its set of bad dates. Neither is affected by arrival
    order or duplicates, and the set has at most one entry per snapshot.
    """
    last_dpd = F.col("latest.dpd")
    status_conditions = {
        "bad": is_bad(threshold, last_dpd),
        "unknown": last_dpd.isNull(),
    }
    watchlist = (
        transform_to_silver(build_bronze_rows(source, dates))
        .filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.collect_set(F.when(is_bad(threshold), F.col("snapshot_date"))).alias(
                "bad_dates"
            ),
            F.max(F.struct("snapshot_date", "dpd")).alias("latest"),
        )
        .filter(F.size("bad_dates") > 0)
        .select(
            "loan_id",
            F.array_min("bad_dates").alias("first_bad_date"),
            F.size("bad_dates").alias("bad_months"),
            F.col("latest.snapshot_date").alias("last_date"),
            last_dpd.alias("last_dpd"),
            first_true_name(status_conditions, otherwise="recovered").alias("status"),
        )
    )
    writer = WATCHLIST.writer(lake, watchlist)
    return [
        start(writer, lake, WATCHLIST.name, every, dates=dates, threshold=threshold)
    ]


def stream_outcomes(
    lake: Lake,
    source: DataFrame,
    dates: Sequence[date],
    label: LabelDefinition = STANDARD_LABEL,
    outcome: LabelDefinition = FINAL_OUTCOME,
    within_months: int = 6,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Join each label to the loan's final installment, regardless of arrival order.

    Both sides are deduplicated before the stream-stream join, so each match is written once and
    the join state holds at most two rows per loan and snapshot.
    """
    silver = transform_to_silver(build_bronze_rows(source, dates)).filter(
        F.col("loan_id").isNotNull()
    )

    def build_join_side(definition: LabelDefinition, name: str) -> DataFrame:
        date_col = F.col("snapshot_date")
        flag = bad_flag(definition.dpd)
        df = silver.filter(F.col("mob") == definition.mob)
        return df.select(
            "loan_id", date_col.alias(f"{name}_date"), flag.alias(name)
        ).dropDuplicates()

    lag_months = month_index("outcome_date") - month_index("label_date")
    matches = (
        build_join_side(label, "label")
        .join(build_join_side(outcome, "outcome"), "loan_id")
        .filter(lag_months.between(1, within_months))
        .select("loan_id", "label_date", "outcome_date", "label", "outcome")
    )
    writer = matches.writeStream.format("parquet").option(
        "path", lake.path(_OUTCOMES_TABLE)
    )
    settings = {
        "label_def": label.name,
        "outcome": outcome.name,
        "within_months": within_months,
    }
    return [start(writer, lake, "label_outcomes", every, dates=dates, **settings)]


def read_outcomes(lake: Lake) -> DataFrame:
    """Read the label-outcome matches written by `stream_outcomes`."""
    return lake.spark.read.schema(_OUTCOMES_SCHEMA).parquet(lake.path(_OUTCOMES_TABLE))


def stream_correction_activity(
    lake: Lake,
    feed: DataFrame,
    dates: Sequence[date],
    days: int = 7,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain `CORRECTION_WINDOWS_LOG`: valid correction counts and max lag per sliding window.

    Windows are `days` long and start every midnight. A replayed correction is counted once.
    """
    activity = (
        get_valid_corrections(feed, dates)
        .select("correction_id", "op", "changed_at", "snapshot_date")
        .dropDuplicates(["correction_id"])
        .groupBy(F.window("changed_at", f"{days} days", "1 day"))
        .agg(
            F.count_if(F.col("op") == "upsert").alias("upsert_count"),
            F.count_if(F.col("op") == "delete").alias("delete_count"),
            F.max(F.datediff("changed_at", "snapshot_date")).alias("max_lag_days"),
        )
        .withColumn("window_start", F.col("window.start").cast("date"))
        .drop("window")
    )
    writer = CORRECTION_WINDOWS_LOG.writer(lake, activity)
    return [
        start(writer, lake, CORRECTION_WINDOWS_LOG.name, every, dates=dates, days=days)
    ]
