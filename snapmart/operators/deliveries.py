"""Validate and parse snapshots that the source redelivers as raw CSV files.

`deliveries_df` has one row per file: `delivery_id`, the declared `snapshot_date`, `received_at` and
`header_text`. `lines_df` has one row per data line: `line_id`, `delivery_id` and `line_text`.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import with_pushdown_barrier, first_true_name
from snapmart.functions.csv_records import split_record
from snapmart.functions.months import text_in_dates
from snapmart.operators.bronze import blanks_as_null
from snapmart.operators.silver import cast_columns
from snapmart.schema import (
    DERIVED_COLUMNS,
    LABEL_COLUMNS,
    REQUIRED_TYPES,
    DEFAULT_EXTRA_COLUMNS,
)

_LINE_COLUMNS = ("line_id", "delivery_id")


def validate_deliveries(deliveries_df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Validate each file's snapshot date and header, ignoring column order and case.

    Adds `status`, the header's `names` in order, its `missing` and `extra` names, and `is_latest`,
    which marks the latest accepted file per date. `snapshot_date` is cast to a date, or set to
    null if it is not in `dates`.
    """
    declared_date = F.col("snapshot_date")
    header_names = F.transform(
        F.split(F.coalesce("header_text", F.lit("")), ","),
        lambda name: F.translate(
            F.trim(name), string.ascii_uppercase, string.ascii_lowercase
        ),
    )
    non_empty_names = F.array_remove("names", "")
    required_names = F.lit([name.lower() for name in REQUIRED_TYPES])
    failures = {
        "bad_date": declared_date.isNull(),
        "missing_column": F.size("missing") > 0,
        "repeated_column": F.size(F.array_distinct(non_empty_names))
        < F.size(non_empty_names),
    }
    latest_first_window = Window.partitionBy("snapshot_date", "status").orderBy(
        F.desc("received_at"), F.desc("delivery_id")
    )
    return (
        deliveries_df.withColumn("names", header_names)
        .withColumns(
            {
                "snapshot_date": F.when(
                    text_in_dates(declared_date, dates), declared_date.try_cast("date")
                ),
                "missing": F.sort_array(
                    F.array_except(required_names, non_empty_names)
                ),
                "extra": F.sort_array(F.array_except(non_empty_names, required_names)),
            }
        )
        .withColumn("status", first_true_name(failures, otherwise="accepted"))
        .withColumn(
            "is_latest",
            (F.col("status") == "accepted")
            & (F.row_number().over(latest_first_window) == 1),
        )
    )


def build_delivery_report(validated_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Report the validation result and line count for each file."""
    line_counts_df = lines_df.groupBy("delivery_id").count()
    return validated_df.join(line_counts_df, "delivery_id", "left").select(
        "delivery_id",
        "status",
        F.array_join("missing", ",").alias("missing_columns"),
        F.array_join("extra", ",").alias("extra_columns"),
        "is_latest",
        F.coalesce("count", F.lit(0)).alias("line_count"),
    )


def _header_position(name: str) -> Column:
    """Return the zero-based index of `name` in the header, or -1 if it is absent."""
    return (F.array_position("names", name) - 1).cast("int")


def _parse_and_validate_lines(
    validated_df: DataFrame, lines_df: DataFrame, header_names: Sequence[str]
) -> DataFrame:
    """Parse accepted files' lines, adding `fields`, `reject_reason` and `positions`.

    `positions` holds the index of each of `header_names` and is resolved once per file. Lines are
    parsed independently in their existing partitions, so a large file is spread across tasks and
    a malformed line cannot corrupt the next one.
    """
    accepted_df = validated_df.filter(F.col("status") == "accepted").select(
        "delivery_id",
        F.col("snapshot_date").cast("string").alias("claimed_date"),
        _header_position("snapshot_date").alias("date_position"),
        F.array(*map(_header_position, header_names)).alias("positions"),
    )
    line_date = F.trim(F.get("fields", "date_position"))
    failures = {
        "null_line": F.col("line_text").isNull(),
        "broken_quoting": F.col("fields").isNull(),
        "wrong_snapshot_date": ~line_date.eqNullSafe(F.col("claimed_date")),
    }
    return (
        lines_df.join(accepted_df, "delivery_id")
        .withColumn("fields", with_pushdown_barrier(split_record(F.col("line_text"))))
        .withColumn("reject_reason", first_true_name(failures))
    )


def _build_column_mapping(extra_columns: Sequence[str]) -> dict[str, str]:
    """Map header names to column names, prefixing extra columns with `source_` on collision."""
    column_mapping = {name.lower(): name for name in REQUIRED_TYPES}
    used_names = {
        *column_mapping,
        *_LINE_COLUMNS,
        *DERIVED_COLUMNS,
        *LABEL_COLUMNS,
        "correction_id",
    }
    for extra_column in extra_columns:
        name = extra_column
        while name.casefold() in used_names:
            name = f"source_{name}"
        used_names.add(name.casefold())
        column_mapping[extra_column] = name
    return column_mapping


def parse_delivered_rows(
    validated_df: DataFrame,
    lines_df: DataFrame,
    extra_columns: Sequence[str] = DEFAULT_EXTRA_COLUMNS,
) -> DataFrame:
    """Parse accepted files' valid lines into bronze rows, with `line_id` and `delivery_id` first.

    `extra_columns` lists optional header names to keep; they are null for files that lack them.
    """
    column_mapping = _build_column_mapping(extra_columns)
    fields = [
        F.get("fields", F.col("positions")[index]).alias(name)
        for index, name in enumerate(column_mapping.values())
    ]
    parsed_df = (
        _parse_and_validate_lines(validated_df, lines_df, list(column_mapping))
        .filter(F.col("reject_reason").isNull())
        .select(*_LINE_COLUMNS, *fields)
        .withColumn("snapshot_date", F.col("snapshot_date").try_cast("date"))
    )
    return blanks_as_null(parsed_df)


def get_rejected_lines(validated_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return accepted files' lines that `parse_delivered_rows` drops, with a `reject_reason`."""
    return (
        _parse_and_validate_lines(validated_df, lines_df, [])
        .filter(F.col("reject_reason").isNotNull())
        .select(*_LINE_COLUMNS, "line_text", "reject_reason")
    )


def diff_snapshots(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return each snapshot's loans added, removed or changed in `delivered_df` versus `stored_df`.

    Both inputs are bronze rows. They are compared as sets after casting the required columns, so
    number formatting, extra columns and duplicate rows do not count as changes. Two partial
    aggregations replace a full outer join, which would be many-to-many for a duplicated loan.
    """
    combined_df = (
        stored_df.select(*REQUIRED_TYPES, F.lit(True).alias("is_stored"))
        .unionByName(
            delivered_df.select(*REQUIRED_TYPES, F.lit(False).alias("is_stored"))
        )
        .filter(F.col("loan_id").isNotNull())
    )
    only_delivered = F.col("stored_rows") == 0
    only_stored = F.col("delivered_rows") == 0
    change_kind = first_true_name(
        {"added": only_delivered, "removed": only_stored}, otherwise="changed"
    )
    return (
        cast_columns(combined_df)
        .groupBy(*REQUIRED_TYPES)
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("delivered_rows"),
        )
        .groupBy("snapshot_date", "loan_id")
        .agg(
            F.bool_or(only_delivered | only_stored).alias("differs"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("delivered_rows").alias("delivered_rows"),
        )
        .filter("differs")
        .select(
            "snapshot_date",
            "loan_id",
            change_kind.alias("change_kind"),
            "stored_rows",
            "delivered_rows",
        )
    )
