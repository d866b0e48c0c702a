"""Calendar arithmetic on snapshot dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index that matches `parameters.month_number`."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in dates)


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array from SQL literals, which avoids time zone shifts."""
    return F.expr(f"CAST(array({_date_literals(dates)}) AS array<date>)")


def text_in_dates(text: Column, dates: Iterable[date]) -> Column:
    """Check whether raw `text` matches one of `dates`. Return null for null input.

    Only one date format is valid, so a set lookup avoids parsing every row.
    """
    return F.trim(text).isin([day.isoformat() for day in dates])


def column_in_dates(column_name: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that supports partition pruning."""
    return F.expr(f"{column_name} IN ({_date_literals(dates) or 'NULL'})")
