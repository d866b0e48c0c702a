from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapmart import LabelDefinition, month_starts
from snapmart.parameters import STANDARD_MONTHS, parse_day
from snapmart.plans.audits import plan_requests
from tests.rows import collect_multiset, table

DATE_STRATEGY = st.dates(date(2019, 1, 1), date(2026, 12, 31))


@pytest.mark.parametrize(
    "text", ["2023-1-1", "20230101", "2023/01/01", "2023-02-30", "", None]
)
def test_parse_day_rejects_invalid_or_malformed_dates(text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parse_day(text)


@given(DATE_STRATEGY, DATE_STRATEGY)
def test_month_starts_returns_first_day_of_each_month_in_range(start, end):
    first_day = start.replace(day=1)
    days = (
        first_day + timedelta(offset) for offset in range((end - first_day).days + 1)
    )
    assert month_starts(start, end) == tuple(day for day in days if day.day == 1)


def test_standard_months_span_two_years():
    assert len(STANDARD_MONTHS) == 24


def test_label_definition_name_includes_dpd_and_mob():
    assert LabelDefinition().name == "30dpd_6mob"
    assert LabelDefinition(dpd=60, mob=8).name == "60dpd_8mob"


def test_invalid_requests_are_quarantined_and_reversed_month_ranges_are_empty(
    spark, tmp_path
):
    date_ranges = [
        ("2024-05-15", "2024-05-02"),
        ("2024-05-15", "2024-04-01"),
        (None, "2024-05-01"),
        ("2024-05-01", "soon"),
    ]
    requests = [
        {"request_id": request_id, "start_date": start, "end_date": end}
        for request_id, (start, end) in enumerate(date_ranges)
    ]
    quarantine_path = str(tmp_path / "rejected")

    months_df = plan_requests(
        table(spark, "backfill_requests", requests), quarantine_path
    )

    assert collect_multiset(months_df) == {(0, date(2024, 5, 1)): 1}
    rejected_rows = collect_multiset(
        spark.read.parquet(quarantine_path), "request_id", "reject_reason"
    )
    assert rejected_rows == {
        (2, "missing_start_date"): 1,
        (3, "unreadable_end_date"): 1,
    }
