"""Schema definitions for the loan system export and the layers built from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Required columns, in export order, mapped to their data types in silver.
REQUIRED_TYPES = {
    "loan_id": "string",
    "Customer_ID": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}
AMOUNT_COLUMNS = tuple(
    name for name, dtype in REQUIRED_TYPES.items() if dtype == "float"
)
NUMBER_COLUMNS = tuple(
    name for name, dtype in REQUIRED_TYPES.items() if dtype in ("int", "float")
)

# Extra columns pass through the layers as strings unless a type is declared here.
EXTRA_TYPES = {"late_fee": "double"}
DEFAULT_EXTRA_COLUMNS = ("product", "refinanced_from", "remark")

SOURCE_COLUMNS = (*REQUIRED_TYPES, *DEFAULT_EXTRA_COLUMNS)
DERIVED_COLUMNS = ("mob", "installments_missed", "first_missed_date", "dpd")
LABEL_COLUMNS = ("loan_id", "Customer_ID", "label", "label_def", "snapshot_date")

# Logical primary key. The source does not guarantee uniqueness.
LOAN_MONTH_KEY = ["loan_id", "snapshot_date"]

_CANONICAL_COLUMN_NAMES = {
    name.lower(): name for name in (*SOURCE_COLUMNS, *EXTRA_TYPES)
}


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns required to build the layers."""


def standard_name(name: str) -> str:
    """Return the canonical column name, ignoring case and space padding, or `name` if unknown."""
    return _CANONICAL_COLUMN_NAMES.get(name.strip(" ").lower(), name)


def require_columns(columns: Iterable[str]) -> None:
    """Raise MissingColumnsError if any required column is missing from `columns`."""
    present = {standard_name(name) for name in columns}
    missing = [name for name in REQUIRED_TYPES if name not in present]
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")


def build_string_schema(columns: Iterable[str] = SOURCE_COLUMNS) -> StructType:
    """Build an all-string schema so that raw values such as `007` and `n/a` are preserved."""
    return StructType([StructField(name, StringType()) for name in columns])


def build_correction_feed_schema() -> StructType:
    """Build the correction feed schema: CDC metadata fields followed by the export columns."""
    cdc_fields = [
        StructField("correction_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampNTZType()),
    ]
    return StructType([*cdc_fields, *build_string_schema()])
