"""Apply late-arriving corrections to individual snapshot rows.

The change feed has `correction_id`, `op` (`upsert` or `delete`), `changed_at` and the source
columns as strings. Changes may be replayed or arrive out of order; neither affects the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.columns import first_true_name
from snapmart.functions.delinquency import bad_flag
from snapmart.functions.months import text_in_dates
from snapmart.operators.bronze import build_bronze_rows
from snapmart.operators.silver import FLOAT_MONEY_TYPES, transform_to_silver
from snapmart.operators.skew import join_bypassing_null_keys
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.schema import LABEL_COLUMNS, LOAN_MONTH_KEY

# The columns needed to identify the latest correction for each loan and snapshot.
RANKING_COLUMNS = (*LOAN_MONTH_KEY, "changed_at", "correction_id")


def _validation_rules(dates: Iterable[date]) -> dict[str, Column]:
    """Map each reject reason to the condition that a valid correction must satisfy."""
    return {
        "unknown_op": F.col("op").isin("upsert", "delete"),
        "missing_changed_at": F.col("changed_at").isNotNull(),
        "missing_loan_id": F.col("loan_id") != "",
        "unknown_snapshot": text_in_dates(F.col("snapshot_date"), dates),
    }


def get_valid_corrections(feed_df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the valid corrections for the snapshots in `dates` as bronze rows."""
    dates = list(dates)
    for condition in _validation_rules(dates).values():
        feed_df = feed_df.filter(condition)
    return build_bronze_rows(feed_df, dates)


def get_invalid_corrections(feed_df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the corrections that fail validation, unchanged except for a `reject_reason`."""
    failures = {
        reason: ~rule.eqNullSafe(True)
        for reason, rule in _validation_rules(dates).items()
    }
    return feed_df.withColumn("reject_reason", first_true_name(failures)).dropna(
        subset="reject_reason"
    )


def filter_as_of(corrections_df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep corrections made at or before `as_of`, which is timezone-naive like `changed_at`."""
    return corrections_df.filter(
        F.col("changed_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )


def get_latest_corrections(valid_df: DataFrame) -> DataFrame:
    """Return the latest correction per loan and snapshot, breaking ties by highest ID.

    Uses an aggregation instead of a window so that a hot key is reduced to one row per task
    before the shuffle.
    """
    value_columns = [name for name in valid_df.columns if name not in LOAN_MONTH_KEY]
    latest_row = F.max_by(
        F.struct(*value_columns), F.struct("changed_at", "correction_id")
    )
    latest_df = valid_df.groupBy(*LOAN_MONTH_KEY).agg(latest_row.alias("winner"))
    return latest_df.select(*LOAN_MONTH_KEY, "winner.*")


def get_latest_correction_ids(valid_df: DataFrame) -> DataFrame:
    """Run `get_latest_corrections` on the ranking columns only, to avoid shuffling the payload."""
    return get_latest_corrections(valid_df.select(*RANKING_COLUMNS))


def replace_rows_by_key(
    target_df: DataFrame, keys_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    """Drop target rows whose loan and snapshot are in `keys_df`, then append `replacements_df`."""
    unmatched_df = join_bypassing_null_keys(
        target_df, keys_df.select(*LOAN_MONTH_KEY), LOAN_MONTH_KEY, "left_anti"
    )
    return unmatched_df.unionByName(replacements_df, allowMissingColumns=True)


def build_upsert_rows(
    latest_df: DataFrame, types: Mapping[str, str] = FLOAT_MONEY_TYPES
) -> DataFrame:
    """Convert the upserts among the latest corrections to silver rows, keeping `correction_id`."""
    return transform_to_silver(
        latest_df.filter(F.col("op") == "upsert").drop("op", "changed_at"), types
    )


def compute_label_effects(
    valid_df: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
    types: Mapping[str, str] = FLOAT_MONEY_TYPES,
) -> DataFrame:
    """Compute the loan and snapshot's `label` after each correction, or null if it has none."""
    produces_label = (F.col("op") == "upsert") & (F.col("mob") == definition.mob)
    return transform_to_silver(valid_df, types).select(
        *RANKING_COLUMNS,
        "Customer_ID",
        F.when(produces_label, bad_flag(definition.dpd)).alias("label"),
    )


def build_corrected_labels(
    latest_effects_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Build label rows, with `correction_id`, from the latest `compute_label_effects` rows."""
    return (
        latest_effects_df.filter(F.col("label").isNotNull())
        .withColumn("label_def", F.lit(definition.name))
        .select(*LABEL_COLUMNS, "correction_id")
    )


def diff_labels(
    before_df: DataFrame, after_df: DataFrame, latest_corrections_df: DataFrame
) -> DataFrame:
    """Return the `added`, `removed` and `flipped` labels, with the correction responsible."""
    combined_df = (
        before_df.select(*LOAN_MONTH_KEY, F.col("label").alias("old_label"))
        .unionByName(
            after_df.select(*LOAN_MONTH_KEY, F.col("label").alias("new_label")), True
        )
        .unionByName(
            latest_corrections_df.select(*LOAN_MONTH_KEY, "correction_id"), True
        )
    )
    old_label = F.col("old_label")
    new_label = F.col("new_label")
    change_kind = first_true_name(
        {"added": old_label.isNull(), "removed": new_label.isNull()},
        otherwise="flipped",
    )
    return (
        combined_df.filter(F.col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("old_label", "new_label", "correction_id")
            ]
        )
        .filter(~old_label.eqNullSafe(new_label))
        .select(
            *LOAN_MONTH_KEY,
            old_label,
            new_label,
            change_kind.alias("change_kind"),
            "correction_id",
        )
    )
