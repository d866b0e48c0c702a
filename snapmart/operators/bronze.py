"""Bronze layer transformations: raw source records, split by snapshot date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.months import text_in_dates
from snapmart.functions.parsing import parse_columns
from snapmart.schema import require_columns, standard_name


def standardize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename known columns to their canonical names; raise MissingColumns if any is absent."""
    columns = raw_df.columns
    require_columns(columns)
    return raw_df.toDF(*map(standard_name, columns))


def blanks_as_null(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings to null, since CSV does not distinguish between the two."""
    return parse_columns(
        raw_df, {name: dtype for name, dtype in raw_df.dtypes if dtype == "string"}
    )


def build_bronze_rows(source_df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the source rows for the given snapshot dates.

    Only `snapshot_date` is parsed. Malformed values, duplicate rows and missing ids are preserved
    so that downstream layers can be rebuilt with different rules without re-ingesting the source.
    """
    date_str = F.col("snapshot_date").cast("string")
    filtered_df = standardize_column_names(source_df).filter(
        text_in_dates(date_str, dates)
    )
    return blanks_as_null(
        filtered_df.withColumn("snapshot_date", date_str.try_cast("date"))
    )
