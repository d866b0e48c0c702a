"""Profile source data quality: column types, and data dropped or zero-filled on load to silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.columns import column_named, first_true_name, sum_if
from snapmart.functions.months import text_in_dates
from snapmart.functions.parsing import (
    NUMBER_FORMAT,
    parse_as,
    read_date,
    read_int,
    read_text,
)
from snapmart.parameters import STANDARD_LABEL
from snapmart.schema import NUMBER_COLUMNS, REQUIRED_TYPES


def _name_at_position(column_names: Sequence[str]) -> Column:
    return F.lit([name.lower() for name in column_names])[F.col("position")].alias(
        "column_name"
    )


def _count_value_class(value_class: str) -> Column:
    return sum_if(F.col("value_class") == value_class, "rows").alias(
        f"{value_class}_count"
    )


def profile_column_types(bronze_df: DataFrame) -> DataFrame:
    """Count values by class and infer a data type for each snapshot and raw column.

    A change in a column's `inferred_type` between snapshots indicates schema drift in the source.
    """
    text = F.col("text")
    digits_only = ~(text.contains(".") | text.contains("e") | text.contains("E"))
    is_int = digits_only & text.try_cast("double").between(-(2**31), 2**31 - 1)
    value_class = (
        F.when(text.isNull(), "null")
        # Numbers and dates sort before letters, so most IDs short-circuit here without parsing.
        .when(text >= "A", "text")
        .when(text.rlike(NUMBER_FORMAT), F.when(is_int, "int").otherwise("number"))
        .when(read_date(text).isNotNull(), "date")
        .otherwise("text")
    )
    int_count = F.col("int_count")
    number_count = F.col("number_count")
    date_count = F.col("date_count")
    non_null_count = F.nullif(
        int_count + number_count + date_count + F.col("text_count"), F.lit(0)
    )
    type_conditions = {
        "int": int_count == non_null_count,
        "double": int_count + number_count == non_null_count,
        "date": date_count == non_null_count,
    }
    string_columns = [name for name, dtype in bronze_df.dtypes if dtype == "string"]
    exploded_values = F.posexplode(F.array(*map(column_named, string_columns))).alias(
        "position", "text"
    )
    return (
        bronze_df.select("snapshot_date", exploded_values)
        .groupBy("snapshot_date", "position", value_class.alias("value_class"))
        .agg(F.count("*").alias("rows"))
        .groupBy("snapshot_date", _name_at_position(string_columns))
        .agg(*map(_count_value_class, ("null", "int", "number", "date", "text")))
        .withColumn(
            "inferred_type", first_true_name(type_conditions, otherwise="string")
        )
    )


def profile_zero_fills(
    bronze_df: DataFrame, label_mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Count silver's zeros per snapshot and numeric column as missing, unparseable or true zeros.

    `filled_label_rows` counts the zero-filled values in rows that become labels.
    """

    def classify_zero(name: str) -> Column:
        parsed_value = parse_as(F.col(name), REQUIRED_TYPES[name])
        conditions = {"unreadable": parsed_value.isNull() & F.col(name).isNotNull()}
        return first_true_name(
            {
                **conditions,
                "missing": parsed_value.isNull(),
                "true_zero": parsed_value == 0,
            }
        )

    is_label_row = (read_int(F.col("installment_num")) == label_mob).alias(
        "in_label_row"
    )
    is_zero_filled = F.col("value_class").isin("missing", "unreadable")
    # Aggregate before unpivoting, since there are few distinct combinations of value classes.
    return (
        bronze_df.groupBy(
            "snapshot_date",
            is_label_row,
            *[classify_zero(name).alias(name) for name in NUMBER_COLUMNS],
        )
        .agg(F.count("*").alias("rows"))
        .select(
            "*", F.posexplode(F.array(*NUMBER_COLUMNS)).alias("position", "value_class")
        )
        .groupBy("snapshot_date", _name_at_position(NUMBER_COLUMNS))
        .agg(
            *map(_count_value_class, ("missing", "unreadable", "true_zero")),
            sum_if(is_zero_filled & F.col("in_label_row"), "rows").alias(
                "filled_label_rows"
            ),
        )
    )


def count_dropped_rows(source_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count the source rows excluded by a backfill of `dates`, grouped by raw date string."""
    raw_date = F.col("raw_date")
    parsed_date = read_date(raw_date)
    drop_reasons = {
        "missing": raw_date == "",
        "unreadable": parsed_date.isNull(),
        "before_range": parsed_date < F.lit(min(dates)),
        "after_range": parsed_date > F.lit(max(dates)),
    }
    return (
        source_df.withColumn("raw_date", F.coalesce("snapshot_date", F.lit("")))
        .filter(~text_in_dates(raw_date, dates))
        .groupBy(raw_date)
        .agg(
            first_true_name(drop_reasons, otherwise="off_cycle").alias("reason"),
            F.count("*").alias("row_count"),
            F.count_distinct(read_text(F.col("loan_id"))).alias("loan_count"),
        )
    )
