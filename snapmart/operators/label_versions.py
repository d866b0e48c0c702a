"""Label version history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.schema import LOAN_MONTH_KEY

# Corrections per key are unbounded, so no window may span all of a key's changes. Changes are
# bucketed and sorted by minute, and the per-key windows see only one summary row per minute.
_MINUTE_KEY = [*LOAN_MONTH_KEY, "minute"]
_BASELINE_MINUTE = -(2**62)


def build_label_versions(labels_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Build one row per label version of each loan and snapshot, numbered by `version_no`.

    `labels_df` is the uncorrected label store and `effects_df` comes from `compute_label_effects`.
    `valid_from` is null for the original label and `valid_to` for the current one. A correction
    that leaves the label unchanged creates no version, and intervals without a label have no row.
    """
    changes_df = _find_changes_within_minutes(
        _build_label_states(labels_df, effects_df)
    )
    starts_version = ~F.col("is_first") | F.col("first_is_change")
    return (
        changes_df.join(_add_cross_minute_context(changes_df), _MINUTE_KEY)
        .filter(starts_version & F.col("label").isNotNull())
        .select(
            *LOAN_MONTH_KEY,
            (F.col("versions_at_start") + F.col("later_versions"))
            .cast("int")
            .alias("version_no"),
            "label",
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next_in_minute", "next_after_minute").alias("valid_to"),
        )
    )


def _build_label_states(labels_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Return each key's label (or null) at baseline and after each change timestamp."""
    baseline_df = labels_df.filter(F.col("loan_id").isNotNull()).select(
        *LOAN_MONTH_KEY, "label"
    )
    changes_df = effects_df.select(
        *LOAN_MONTH_KEY, "label", "changed_at", "correction_id"
    )
    changed_at = F.col("changed_at")
    epoch_minute = (
        F.unix_date(changed_at.cast("date")).cast("long") * 1440
        + F.hour(changed_at) * 60
        + F.minute(changed_at)
    )
    return (
        baseline_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(*LOAN_MONTH_KEY, "changed_at")
        .agg(F.max(F.struct("correction_id", "label"))["label"].alias("label"))
        .withColumn("minute", F.coalesce(epoch_minute, F.lit(_BASELINE_MINUTE)))
    )


def _find_changes_within_minutes(states_df: DataFrame) -> DataFrame:
    """Keep the first state and any subsequent label changes within each minute bucket."""
    minute_window = Window.partitionBy(*_MINUTE_KEY).orderBy("changed_at")
    label = F.col("label")
    is_first = F.col("is_first")
    return (
        states_df.withColumns(
            {
                "is_first": F.row_number().over(minute_window) == 1,
                "is_change": ~label.eqNullSafe(F.lag(label).over(minute_window)),
            }
        )
        .filter(is_first | F.col("is_change"))
        .withColumns(
            {
                "next_in_minute": F.lead("changed_at").over(minute_window),
                "later_versions": F.count_if(~is_first & label.isNotNull()).over(
                    minute_window
                ),
            }
        )
    )


def _add_cross_minute_context(changes_df: DataFrame) -> DataFrame:
    """Compute the values for each minute bucket that depend on the key's other buckets.

    These are whether its first state is a change, its version offset and the next change time.
    """
    minute_summary_df = changes_df.groupBy(*_MINUTE_KEY).agg(
        F.max(F.when(F.col("is_first"), F.col("label"))).alias("first_label"),
        F.max(F.when(F.col("next_in_minute").isNull(), F.col("label"))).alias(
            "last_label"
        ),
        F.min("changed_at").alias("first_at"),
        F.min("next_in_minute").alias("second_at"),
        F.max("later_versions").alias("all_later_versions"),
    )
    key_window = Window.partitionBy(*LOAN_MONTH_KEY).orderBy("minute")
    later_minutes_window = (
        Window.partitionBy(*LOAN_MONTH_KEY)
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_label = F.col("first_label")
    first_is_change = F.col("first_is_change")
    later_version_count = F.col("all_later_versions")
    version_count = (first_is_change & first_label.isNotNull()).cast(
        "int"
    ) + later_version_count
    first_change_at = F.when(first_is_change, F.col("first_at")).otherwise(
        F.col("second_at")
    )
    return minute_summary_df.withColumn(
        "first_is_change", ~first_label.eqNullSafe(F.lag("last_label").over(key_window))
    ).select(
        *_MINUTE_KEY,
        "first_is_change",
        (F.sum(version_count).over(key_window) - later_version_count).alias(
            "versions_at_start"
        ),
        F.min(first_change_at).over(later_minutes_window).alias("next_after_minute"),
    )
