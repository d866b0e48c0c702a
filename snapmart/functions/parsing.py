"""Parse numbers and dates from source strings. Invalid values become null.

Spark's casts are too permissive for ledger data (`NaN`, `12f`, `0x1p3`, `2023-1`), and in ANSI
mode the values they do reject fail the job. Strings are therefore validated against a format and
then cast with `try_cast`, which gives the same results whether ANSI mode is on or off.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.columns import column_named

# Accepted formats. Leading and trailing spaces are ignored.
NUMBER_FORMAT = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
DATE_FORMAT = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"

MONEY_DECIMAL_TYPE = "decimal(18,2)"

_DOUBLE_PRECISION_DIGITS = 15


def read_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(text != "", text)


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.when(text.rlike(DATE_FORMAT), text.try_cast("date"))


def _is_number(text: Column) -> Column:
    # The regex is several times more expensive than the cast, so skip it where the cast alone is
    # strict enough: strings that start and end with a digit and are not hexadecimal.
    can_skip_regex = (
        (text >= "0")
        & F.substring(text, -1, 1).between("0", "9")
        & ~(text.contains("x") | text.contains("X"))
    )
    return can_skip_regex | text.rlike(NUMBER_FORMAT)


def parse_float(text: Column, kind: str = "float") -> Column:
    """Parse `text` to the nearest `float` or `double`, returning null on overflow."""
    number = F.trim(F.when(_is_number(text), text)).try_cast(kind)
    return F.when((number > -math.inf) & (number < math.inf), number)


def read_int(text: Column) -> Column:
    """Parse a number and truncate it to a 32-bit integer, returning null on overflow."""
    # A double would round `5.99999999999999999` up to 6. Zeroing the twelfth significant digit,
    # which is always fractional within the int range, prevents the carry.
    carry_safe = F.regexp_replace(
        text, r"^([ +\-0.]*[1-9](?:\.?[0-9]){10}\.?)[0-9]", r"$1\0"
    )
    digits = F.when(
        F.octet_length(text) > _DOUBLE_PRECISION_DIGITS, carry_safe
    ).otherwise(text)
    return F.trim(F.when(_is_number(text), digits)).try_cast("double").try_cast("int")


def read_cents(text: Column) -> Column:
    """Parse a decimal of up to 16 integer digits, rounding to cents (half away from zero)."""
    # Check the magnitude as a double first: casting `1e-99999999` would expand all its digits.
    magnitude = F.abs(parse_float(text, "double"))
    return F.when(magnitude < 0.001, F.lit(0).cast(MONEY_DECIMAL_TYPE)).when(
        magnitude < 1e17, text.try_cast(MONEY_DECIMAL_TYPE)
    )


def parse_as(text: Column, kind: str) -> Column:
    """Read `text` as `string`, `date`, `int`, `float`, `double` or `decimal(18,2)`."""
    if kind in ("float", "double"):
        return parse_float(text, kind)
    return {
        "string": read_text,
        "date": read_date,
        "int": read_int,
        MONEY_DECIMAL_TYPE: read_cents,
    }[kind](text)


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse each column listed in `types` from string to its target type."""
    spark = df.sparkSession
    return df.withColumns(
        {name: _get_parse_expr(spark, name, kind) for name, kind in types.items()}
    )


@lru_cache(maxsize=256)
def _get_parse_expr(spark: SparkSession, name: str, kind: str) -> Column:
    """Return a column's parse expression, cached per session.

    Every job uses the same expressions, and building each one takes many JVM calls.
    """
    return parse_as(column_named(name).cast("string"), kind)
