"""Run parameters: the snapshot dates to process and the definition of a bad loan."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime


def parse_day(day: str | date) -> date:
    """Return `day` as a date; raise ValueError unless it is a date or a valid YYYY-MM-DD string."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    if isinstance(day, str) and re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day.strip(" ")
    ):
        try:
            return date.fromisoformat(day.strip(" "))
        except ValueError as error:
            raise ValueError(f"{day!r} is not a real YYYY-MM-DD day: {error}") from None
    raise ValueError(f"{day!r} is not a date written YYYY-MM-DD")


def month_number(day: date) -> int:
    """Return a sequential month index, so that differences are in calendar months."""
    return day.year * 12 + day.month - 1


def month_starts(start: str | date, end: str | date) -> tuple[date, ...]:
    """Return the first day of each month from `start`'s month to `end`'s; empty if reversed."""
    first_month = month_number(parse_day(start))
    last_month = month_number(parse_day(end))
    return tuple(
        date(month // 12, month % 12 + 1, 1)
        for month in range(first_month, last_month + 1)
    )


@dataclass(frozen=True, order=True)
class LabelDefinition:
    """A loan is bad if it is at least `dpd` days past due at month on book `mob`."""

    dpd: int = 30
    mob: int = 6

    @property
    def name(self) -> str:
        """The value of `label_def` in the label store, such as `30dpd_6mob`."""
        return f"{self.dpd}dpd_{self.mob}mob"


# Default settings for a standard run.
STANDARD_LABEL = LabelDefinition()
STANDARD_MONTHS = month_starts("2023-01-01", "2024-12-01")
BAD_DPD_THRESHOLD = STANDARD_LABEL.dpd
COHORT_CUTOFF = date(2024, 1, 1)
FINAL_INSTALLMENT = 10
FINAL_OUTCOME = LabelDefinition(BAD_DPD_THRESHOLD, FINAL_INSTALLMENT)
