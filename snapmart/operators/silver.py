"""Bronze-to-silver transformations: enforce column types and derive delinquency columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions import delinquency
from snapmart.functions.columns import join_true_names, column_named
from snapmart.functions.parsing import MONEY_DECIMAL_TYPE, parse_columns, parse_float
from snapmart.operators.bronze import blanks_as_null, standardize_column_names
from snapmart.schema import AMOUNT_COLUMNS, EXTRA_TYPES, REQUIRED_TYPES

FLOAT_MONEY_TYPES = {**REQUIRED_TYPES, **EXTRA_TYPES}
DECIMAL_MONEY_TYPES = {
    **FLOAT_MONEY_TYPES,
    **dict.fromkeys(AMOUNT_COLUMNS, MONEY_DECIMAL_TYPE),
}


def _get_columns_to_cast(raw_df: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    return {
        name: types[name]
        for name, dtype in raw_df.dtypes
        if types.get(name, dtype) != dtype
    }


def cast_columns(
    raw_df: DataFrame, types: Mapping[str, str] = FLOAT_MONEY_TYPES
) -> DataFrame:
    """Cast the columns in `types`, setting unparseable values to null; pass the others through."""
    raw_df = standardize_column_names(raw_df)
    return parse_columns(raw_df, _get_columns_to_cast(raw_df, types))


def cast_columns_with_errors(
    raw_df: DataFrame, types: Mapping[str, str] = FLOAT_MONEY_TYPES
) -> DataFrame:
    """Apply `cast_columns` and list the columns that failed to parse in `unreadable_columns`."""
    raw_df = blanks_as_null(standardize_column_names(raw_df))
    columns_to_cast = list(_get_columns_to_cast(raw_df, types))
    not_null_flags = {
        f"_had_text_{i}": column_named(name).isNotNull()
        for i, name in enumerate(columns_to_cast)
    }
    cast_failures = {
        name: F.col(flag) & column_named(name).isNull()
        for name, flag in zip(columns_to_cast, not_null_flags)
    }
    return (
        cast_columns(raw_df.withColumns(not_null_flags), types)
        .withColumn("unreadable_columns", join_true_names(cast_failures))
        .drop(*not_null_flags)
    )


def add_delinquency_columns(typed_df: DataFrame) -> DataFrame:
    """Add month on book, missed installments, the first missed date and days past due."""
    snapshot_date = F.col("snapshot_date")
    overdue_amt = F.col("overdue_amt")
    installments_missed = delinquency.installments_missed(overdue_amt, F.col("due_amt"))
    first_missed_date = delinquency.first_missed_date(
        snapshot_date, F.col("installments_missed")
    )
    return (
        typed_df.withColumns(
            {
                "mob": F.col("installment_num"),
                "installments_missed": installments_missed,
            }
        )
        .withColumn("first_missed_date", first_missed_date)
        .withColumn(
            "dpd",
            delinquency.days_past_due(
                snapshot_date, overdue_amt, F.col("first_missed_date")
            ),
        )
    )


def transform_to_silver(
    bronze_df: DataFrame, types: Mapping[str, str] = FLOAT_MONEY_TYPES
) -> DataFrame:
    """Transform each bronze row into one silver row, without a shuffle.

    Missing and unparseable numbers become 0. `dpd` is derived after that fill and stays null where
    a loan is in arrears while nothing is due. Pass `DECIMAL_MONEY_TYPES` for exact amounts.
    """
    return add_delinquency_columns(cast_columns(bronze_df, types).fillna(0))


def compare_decimal_and_float_dpd(bronze_df: DataFrame) -> DataFrame:
    """Return decimal-based delinquency alongside `float_dpd`, the days past due from 32-bit floats.

    With floating-point rounding, arrears of exactly three installments often divide to just above
    3, which then counts as a fourth missed month.
    """
    snapshot_date = F.col("snapshot_date")
    float_overdue = F.col("float_overdue")
    float_due = F.col("float_due")
    with_raw_amounts_df = bronze_df.withColumns(
        {"float_overdue": F.col("overdue_amt"), "float_due": F.col("due_amt")}
    )
    first_missed_date = delinquency.first_missed_date(
        snapshot_date, F.col("float_missed")
    )
    return (
        transform_to_silver(with_raw_amounts_df, DECIMAL_MONEY_TYPES)
        .withColumns(
            {
                "float_overdue": parse_float(float_overdue),
                "float_due": parse_float(float_due),
            }
        )
        .withColumn(
            "float_missed", delinquency.installments_missed(float_overdue, float_due)
        )
        .select(
            "loan_id",
            "Customer_ID",
            "snapshot_date",
            "mob",
            *AMOUNT_COLUMNS,
            "installments_missed",
            "first_missed_date",
            "dpd",
            delinquency.days_past_due(
                snapshot_date, float_overdue, first_missed_date
            ).alias("float_dpd"),
        )
    )
