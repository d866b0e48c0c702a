"""Test each report on a small synthetic loan dataset against hand-calculated results.

The monthly installment is 100, so an overdue amount of 100 is 31 days past due on 1 February, 28 on
1 March and 30 on 1 May. An overdue amount of 200 is 61 days past due on 1 May.
"""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from snapmart.parameters import month_starts
from snapmart.queries import changes, labels, models, portfolio, quality
from tests import odd_book
from tests.comparison import collect_rows
from tests.rows import make_correction, make_row

JAN, FEB, MAR, APR, MAY, JUN, JUL = month_starts("2023-01-01", "2023-07-01")
BEFORE_LAST, LAST = month_starts("2024-11-01", "2024-12-01")
HEADER = ",".join(make_row())


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Provide a function that runs a query on the given snapshots and tables and returns its rows."""

    def run_query(query, rows, **tables):
        dataset = odd_book.write(
            tmp_path_factory.mktemp("book"), {"loan_snapshots": rows, **tables}
        )
        return to_rounded_multiset(collect_rows(query(spark, dataset)))

    return run_query


def to_rounded_multiset(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
    )


def expected_multiset(*rows):
    return to_rounded_multiset(rows)


def month(loan_id, snapshot_date=MAY, mob=6, overdue=0, **overrides):
    return make_row(
        loan_id=loan_id,
        snapshot_date=snapshot_date,
        installment_num=mob,
        overdue_amt=overdue,
        **overrides,
    )


def duplicate_and_reorder(*rows):
    """Duplicate and reorder rows to check that a report ignores duplicates and input order."""
    return [*reversed(rows), *rows]


def make_delivery(delivery_id, snapshot_date, header=HEADER, hour=0):
    metadata = {"received_at": datetime(2025, 1, 1, hour), "header_text": header}
    return {"delivery_id": delivery_id, "snapshot_date": str(snapshot_date), **metadata}


def lines(delivery_id, *rows):
    return [
        {"delivery_id": delivery_id, "line_text": ",".join(row.values())}
        for row in rows
    ]


def make_label_requests(*pairs):
    return [{"dpd_threshold": dpd, "mob": mob} for dpd, mob in pairs]


def test_label_store_as_of_ignores_changes_after_cutoff(ask):
    at_cutoff = {"changed_at": datetime(2024, 6, 15)}
    after_cutoff = {"changed_at": datetime(2024, 6, 15, 0, 0, 1)}
    corrections = [
        {**make_correction(1, 0, loan_id="A", overdue_amt=100), **at_cutoff},
        {**make_correction(2, 0, "delete", loan_id="A"), **after_cutoff},
        make_correction(3, 0, "delete", loan_id="B"),
    ]
    rows = [
        month("A"),
        month("B"),
        month(None),
        month(None),
        month("late", date(2024, 7, 1)),
    ]
    assert ask(
        changes.label_store_as_of, rows, loan_corrections=corrections
    ) == expected_multiset(
        ("A", "C1", 1, "30dpd_6mob", MAY), *[(None, "C1", 0, "30dpd_6mob", MAY)] * 2
    )


def test_label_history_merges_unchanged_versions_and_ignores_replays(ask):
    corrections = duplicate_and_reorder(
        make_correction(1, 1),
        make_correction(2, 2, "delete"),
        make_correction(3, 2, overdue_amt=100),
        make_correction(4, 3, overdue_amt=200),
        make_correction(5, 4, installment_num=7),
        make_correction(6, 5),
    )
    at_2am, at_4am, at_5am = (datetime(2023, 7, 1, hour) for hour in (2, 4, 5))
    assert ask(
        changes.label_version_history, [month("L1")], loan_corrections=corrections
    ) == expected_multiset(
        ("L1", MAY, 1, 0, None, at_2am),
        ("L1", MAY, 2, 1, at_2am, at_4am),
        ("L1", MAY, 3, 0, at_5am, None),
    )


def test_redelivery_diff_compares_values_ignoring_formatting(ask):
    stored_rows = [
        month("same"),
        month("paid"),
        month("gone"),
        month("gone"),
        month("june", JUN),
    ]
    delivered_rows = [
        month("same", mob="6.0"),
        month("same"),
        month("paid", balance=300),
        month("new"),
    ]
    deliveries = [make_delivery(1, MAY), make_delivery(2, JUN)]
    result = ask(
        changes.redelivery_diff,
        stored_rows,
        snapshot_deliveries=deliveries,
        delivery_lines=lines(1, *delivered_rows),
    )
    assert result == expected_multiset(
        (MAY, "paid", "changed", 1, 1),
        (MAY, "gone", "removed", 2, 0),
        (MAY, "new", "added", 0, 1),
        (JUN, "june", "removed", 1, 0),
    )


def test_header_check_ignores_column_order_and_case(ask):
    deliveries = [
        make_delivery(1, MAY, " , ".join(reversed(HEADER.upper().split(","))), hour=5),
        make_delivery(2, MAY),
        make_delivery(
            3, MAY, HEADER.replace("tenure", "term").replace("balance", ""), hour=9
        ),
        make_delivery(4, JUN, HEADER + ",Product"),
        make_delivery(5, "2023-06-02"),
    ]
    delivery_lines = lines(2, make_row(), make_row())
    result = ask(
        changes.delivery_header_check,
        [],
        snapshot_deliveries=deliveries,
        delivery_lines=delivery_lines,
    )
    assert result == expected_multiset(
        (1, "accepted", "", "product", True, 0),
        (2, "accepted", "", "product", False, 2),
        (3, "missing_column", "balance,tenure", "product,term", False, 0),
        (4, "repeated_column", "", "product", False, 0),
        (5, "bad_date", "", "product", False, 0),
    )


def test_type_profile_counts_each_value_under_one_type(ask):
    rows = [
        make_row(loan_id="007", tenure=" 10 ", loan_amt="3000000000", due_amt="NaN"),
        make_row(loan_id="8", tenure="", loan_amt="5", due_amt="1.5"),
    ]
    result = ask(quality.source_type_profile, rows)
    assert result >= expected_multiset(
        (MAY, "loan_id", 0, 2, 0, 0, 0, "int"),
        (MAY, "tenure", 1, 1, 0, 0, 0, "int"),
        (MAY, "loan_amt", 0, 1, 1, 0, 0, "double"),
        (MAY, "due_amt", 0, 0, 1, 0, 1, "string"),
        (MAY, "loan_start_date", 0, 0, 0, 2, 0, "date"),
        (MAY, "remark", 2, 0, 0, 0, 0, "string"),
    )
    assert [sum(row[2:7]) for row in result] == [2] * 13


def test_zero_fill_audit_separates_missing_unparseable_and_true_zeros(ask):
    rows = [
        month("A", paid_amt=None),
        month("B", mob=5, paid_amt="n/a"),
        month("C", paid_amt="-0"),
    ]
    nonzero_columns = ("tenure", "installment_num", "loan_amt", "due_amt", "balance")
    assert ask(quality.zero_fill_audit, rows) == expected_multiset(
        (MAY, "paid_amt", 1, 1, 1, 1),
        (MAY, "overdue_amt", 0, 0, 3, 0),
        *[(MAY, column, 0, 0, 0, 0) for column in nonzero_columns],
    )


def test_every_row_dropped_from_bronze_has_a_reason(ask):
    snapshot_dates = [
        MAY,
        None,
        "",
        "2023/05/01",
        "2022-12-15",
        "2024-12-02",
        " 2023-05-15",
        " 2023-05-15",
    ]
    rows = [
        *[month("A", value) for value in snapshot_dates],
        month("", "2023/05/01"),
        month("a", None),
    ]
    result = ask(quality.dropped_rows_report, rows)
    assert result == expected_multiset(
        ("", "missing", 3, 2),
        ("2023/05/01", "unreadable", 2, 1),
        ("2022-12-15", "before_range", 1, 1),
        ("2024-12-02", "after_range", 1, 1),
        (" 2023-05-15", "off_cycle", 2, 1),
    )
    assert sum(count for _, _, count, _ in result) + 1 == len(rows)


def test_gaps_are_detected_between_snapshots_of_same_loan(ask):
    rows = [
        month("A", JAN, 3),
        month("A", MAR, 5),
        month("A", JUN, 8),
        month("a", APR, 6),
    ]
    assert ask(
        quality.snapshot_gaps, duplicate_and_reorder(*rows)
    ) == expected_multiset(("A", FEB, FEB, 1, False), ("A", APR, MAY, 2, True))


def test_loan_terms_are_compared_with_previous_non_null_value(ask):
    rows = [
        month("A", JAN),
        month("A", FEB, tenure="n/a", product="Cash", customer_id=None),
        month("A", APR, tenure=12, loan_start_date="2022-12-01"),
    ]
    assert ask(
        quality.loan_terms_changes, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        ("A", "product", FEB, JAN, "cash", "Cash"),
        ("A", "product", APR, FEB, "Cash", "cash"),
        ("A", "tenure", APR, JAN, "10", "12"),
        ("A", "loan_start_date", APR, FEB, "2022-11-01", "2022-12-01"),
    )


def test_ledger_breaks_flag_mismatches_above_tolerance_in_consecutive_months(ask):
    rows = [
        month("A", JAN, balance=900),
        month("A", FEB, overdue=40.5, paid_amt=60, balance=840),
        month("A", MAR, overdue=50.5, balance=738),
        month("A", MAY, balance=1),
    ]
    assert ask(
        quality.ledger_breaks, duplicate_and_reorder(*rows)
    ) == expected_multiset(("A", MAR, 10.0, -2.0))


def test_unreliable_good_labels_are_flagged_with_reason(ask):
    rows = [
        month("sound"),
        month("bad", APR, overdue=100),
        month("march", MAR, overdue=100),
        month("holiday", overdue=100, due_amt=0),
        *[month(None, overdue="n/a")] * 2,
    ]
    assert ask(quality.doubtful_labels, rows) == expected_multiset(
        ("march", "C1", MAR, 100.0, 100.0, 28, "short_month"),
        ("holiday", "C1", MAY, 0.0, 100.0, None, "undefined_dpd"),
        *[(None, "C1", MAY, 100.0, 0.0, 0, "overdue_filled")] * 2,
    )


def test_label_coverage_explains_missing_or_multiple_labels(ask):
    rows = [
        *[month("A"), month("A", JUN, overdue=100), month("B"), month("B"), month("C")],
        *[month("D", mob=7), month("E", mob=None), month("E", JUL, 8), month(None)],
        *[month("F", LAST, 2), month("G", mob=2)],
    ]
    result = ask(quality.label_coverage, rows)
    assert result == expected_multiset(
        ("A", 2, 6, 6, "conflicting"),
        ("B", 2, 6, 6, "repeated"),
        ("C", 1, 6, 6, "labelled"),
        ("D", 0, 7, 7, "seen_too_late"),
        ("E", 0, 0, 8, "month_missing"),
        ("F", 0, 2, 2, "too_young"),
        ("G", 0, 2, 2, "left_early"),
    )
    labelled_rows = [
        row for row in rows if row["installment_num"] == "6" and row["loan_id"]
    ]
    assert sum(row[1] for row in result) == len(labelled_rows)


def test_monthly_bad_rate_is_compared_with_previous_six_months(ask):
    rows = [
        month("A", JAN, overdue=100),
        *[month(None, JAN)] * 4,
        month("B", FEB, overdue=100),
    ]
    result = ask(quality.label_rate_monitor, [*rows, month("later", LAST)])
    assert result.total() == 24
    assert result >= expected_multiset(
        (JAN, 5, 1, 0.2, None, None),
        (FEB, 1, 1, 1.0, 0.2, 0.8 / math.sqrt(0.2 * 0.8)),
        (JUL, 0, 0, None, 2 / 6, None),
        (date(2023, 8, 1), 0, 0, None, 1.0, None),
        (LAST, 1, 0, 0.0, None, None),
    )


def test_threshold_grid_has_one_bad_rate_curve_per_threshold(ask):
    rows = [
        month("A", mob=1),
        month(None, mob=1, overdue=100),
        month("A", mob=2, overdue=200),
    ]
    rows += [month("A", mob=4), month("young", mob=1, loan_start_date="2024-01-01")]
    definitions = make_label_requests((30, 6), (30, 8), (60, None), (None, 6))
    result = ask(labels.bad_rate_threshold_grid, rows, label_definitions=definitions)
    assert result == expected_multiset(
        *[(30, 1, 2, 1, 0.5, None), (30, 2, 1, 1, 1.0, 0.5), (30, 4, 1, 0, 0.0, None)],
        *[(60, 1, 2, 0, 0.0, None), (60, 2, 1, 1, 1.0, 1.0), (60, 4, 1, 0, 0.0, None)],
    )
    assert ask(labels.bad_rate_curve, rows) == Counter(
        r[1:5] for r in result if r[0] == 30
    )


def test_capture_counts_only_loans_observed_at_label_and_final_mob(ask):
    overdue_by_loan = {
        "A": (200, 100),
        "B": (100, 0),
        "C": (0, 100),
        "D": (0, 0),
        "E": (0, 100),
    }
    rows = [
        month(loan_id, MAY, 6, early) for loan_id, (early, _) in overdue_by_loan.items()
    ]
    rows += [
        month(loan_id, JUL, 10, final)
        for loan_id, (_, final) in overdue_by_loan.items()
    ]
    rows += [month("unfinished", overdue=100), month("D", JUN, overdue=100, due_amt=0)]
    definitions = make_label_requests((30, 6), (30, 6), (60, 6), (30, 48), (None, 6))
    result = ask(
        labels.label_definition_capture,
        duplicate_and_reorder(*rows),
        label_definitions=definitions,
    )
    assert result == expected_multiset(
        (30, 6, 1, 1, 2, 1, 1 / 2, 1 / 3),
        (60, 6, 1, 0, 2, 2, 1.0, 1 / 3),
        (30, 48, 0, 0, 0, 0, None, None),
    )


def make_book_with_plateau(plateau_mob):
    """Build snapshots for ten loans, with one turning permanently bad each month up to `plateau_mob`."""
    return [
        month(loan_id, mob=mob, overdue=200 * (loan_id <= min(mob, plateau_mob)))
        for loan_id in range(1, 11)
        for mob in range(1, 11)
    ]


@pytest.mark.parametrize("flat_from", [3, 7])
def test_recommends_mob_where_bad_rate_plateaus(ask, flat_from):
    definitions = make_label_requests(
        *[(dpd, mob) for dpd in (30, 90) for mob in range(1, 11)]
    )
    rows = make_book_with_plateau(flat_from)
    result = ask(labels.label_definition_choice, rows, label_definitions=definitions)
    assert [row[:2] for row in result if row[-1]] == [(30, flat_from)]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (labels.bad_rate_threshold_grid, 1200),
        (labels.label_definition_capture, 1200),
        (labels.label_definition_choice, 1200),
        (labels.multi_definition_label_store, 12_000),
    ],
)
def test_queries_support_many_label_definitions(ask, query, rows):
    definitions = make_label_requests(
        *[(dpd, mob) for dpd in range(1, 121) for mob in range(1, 11)]
    )
    assert (
        ask(query, make_book_with_plateau(5), label_definitions=definitions).total()
        == rows
    )


def test_ever_bad_label_persists_after_cure_and_ignores_later_snapshots(ask):
    rows = [
        month("cured", FEB, 3, 100),
        month("cured"),
        month("holiday", overdue=9, due_amt=0),
    ]
    rows += [month("stalled"), month("stalled", JUN, overdue=100)]
    assert ask(
        labels.ever_bad_labels, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        ("cured", "C1", MAY, 2, 31, 1, 0),
        ("holiday", "C1", MAY, 1, None, 0, 0),
        ("stalled", "C1", MAY, 1, 0, 0, 0),
    )


def test_customer_is_labelled_bad_if_any_loan_is_bad(ask):
    rows = [month("A", APR, overdue=100), month("B", overdue=100), month("C", JUN)]
    rows += [month("C", JUL, customer_id="c1"), month(None, JUL, overdue=100)]
    assert ask(
        labels.customer_labels, duplicate_and_reorder(*rows)
    ) == expected_multiset(("C1", 3, 2, 1, APR, JUN, 0), ("c1", 1, 0, 0, None, JUL, 0))


def test_borrower_history_uses_only_labels_before_loan_start(ask):
    rows = [month("old", JAN, overdue=100, loan_start_date=None), month(None, FEB)]
    rows += [month(loan_id, JUL, loan_start_date=MAR) for loan_id in "AB"]
    rows += [month("C", JUL, loan_start_date=FEB), month("D", customer_id=None)]
    assert ask(labels.repeat_borrower_history, rows) == expected_multiset(
        (None, "C1", date(2022, 11, 1), FEB, 0, 0, 0, None),
        *[(loan_id, "C1", MAR, JUL, 0, 2, 1, JAN) for loan_id in "AB"],
        ("C", "C1", FEB, JUL, 0, 1, 1, JAN),
    )


def test_vintage_curves_count_cured_loans_as_ever_bad(ask):
    rows = [
        month("A", APR, 5, 100, loan_start_date=None),
        month("A"),
        month("B", overdue=100),
    ]
    rows += [
        month("C", loan_start_date="2022-11-30"),
        month("D", mob=5, loan_start_date=JAN),
    ]
    assert ask(
        portfolio.vintage_curves, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        (date(2022, 11, 1), 6, 3, 1, 2, 1 / 3, 2 / 3), (JAN, 5, 1, 0, 0, 0.0, 0.0)
    )


def test_survival_curve_counts_each_loan_once_as_event_or_censored(ask):
    snapshots = [
        ("A", FEB, 1, 100),
        ("A", APR, 3, 100),
        ("B", MAR, 2, 0),
        ("C", FEB, 1, 0),
    ]
    snapshots += [("C", APR, 3, 100), ("D", APR, 3, 0)]
    rows = [
        *[month(*args, loan_start_date=JAN) for args in snapshots],
        month("older", overdue=100),
    ]
    assert ask(
        portfolio.time_to_first_bad, duplicate_and_reorder(*rows)
    ) == expected_multiset((1, 4, 1, 0, 0.75), (2, 3, 0, 1, 0.75), (3, 2, 1, 1, 0.375))


def test_segments_sum_to_grand_total_at_each_grouping_level(ask):
    rows = [month("A", overdue=100, loan_amt=3000), month("B", tenure=None)]
    rows += [month("C", product=None, loan_amt=0)]
    assert ask(portfolio.bad_rate_by_segment, rows) == expected_multiset(
        ("product_tenure", "cash", 10, 1, 1, 1.0, 1.0),
        ("product_tenure", "cash", 0, 1, 0, 0.0, 0.0),
        ("product_tenure", None, 10, 1, 0, 0.0, None),
        ("product", "cash", None, 2, 1, 0.5, 0.75),
        ("product", None, None, 1, 0, 0.0, None),
        ("tenure", None, 10, 2, 1, 0.5, 1.0),
        ("tenure", None, 0, 1, 0, 0.0, 0.0),
        ("all", None, None, 3, 1, 1 / 3, 0.75),
    )


def test_equal_amounts_share_a_decile(ask):
    amounts = [0, 1, 2, *[5] * 15, 7, 8, 9]
    rows = [
        month(None, overdue=100 * (amount in (2, 7)), loan_amt=amount)
        for amount in amounts
    ]
    assert ask(portfolio.bad_rate_by_amount_decile, rows) == expected_multiset(
        (1, 1.0, 2.0, 2, 1, 0.5),
        (2, 5.0, 5.0, 15, 0, 0.0),
        (9, 7.0, 7.0, 1, 1, 1.0),
        (10, 8.0, 9.0, 2, 0, 0.0),
    )


def test_delinquency_aging_buckets_loans_by_days_past_due(ask):
    rows = [
        month("A", overdue=-50),
        month("B"),
        month("C", overdue=300),
        month("D", overdue=400),
    ]
    rows += [month("E", overdue=5, due_amt=0), month("A", MAR, overdue=100, balance=0)]
    assert ask(
        portfolio.delinquency_aging, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        (MAY, "current", 2, 800.0, -50.0, 0.4),
        (MAY, "60-89", 1, 400.0, 300.0, 0.2),
        (MAY, "90+", 1, 400.0, 400.0, 0.2),
        (MAY, "unknown", 1, 400.0, 5.0, 0.2),
        (MAR, "1-29", 1, 0.0, 100.0, None),
    )


def test_collected_amount_is_capped_at_collectible_amount(ask):
    rows = [month("A", APR, overdue=100, paid_amt=-5), month("A", paid_amt=150)]
    rows += [month("B", APR, overdue=-300, paid_amt=400), month("B"), month("B", JUL)]
    assert ask(
        portfolio.collection_efficiency, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        (APR, "new", 2, 200.0, 100.0, 0.5),
        (MAY, "30-59", 1, 200.0, 150.0, 0.75),
        (MAY, "current", 1, 0.0, 0.0, None),
        (JUL, "new", 1, 100.0, 100.0, 1.0),
    )


def test_book_movement_reconciles_opening_and_closing_balances(ask):
    rows = [month("A", JAN, balance=500), month("B", JAN, balance=70), month("A", FEB)]
    rows += [month("C", FEB, balance=900), month("B", MAR, balance=60)]
    result = ask(portfolio.book_movement, duplicate_and_reorder(*rows))
    assert result >= expected_multiset(
        (FEB, 1, 1, 1, 570.0, 900.0, 70.0, -100.0, 1300.0),
        (MAR, 1, 2, 0, 1300.0, 60.0, 1300.0, 0.0, 60.0),
        (APR, 0, 1, 0, 60.0, 0.0, 60.0, 0.0, 0.0),
        (LAST, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
    )
    assert [
        opening + added - removed + change - closing
        for *_, opening, added, removed, change, closing in result
    ] == [0] * 23


def test_cure_or_missing_month_ends_delinquency_episode(ask):
    overdue_by_date = {JAN: 100, FEB: 200, MAR: 0, APR: 50, JUN: 100, LAST: 100}
    rows = [
        month("A", snapshot_date, overdue=overdue)
        for snapshot_date, overdue in overdue_by_date.items()
    ]
    assert ask(
        portfolio.delinquency_episodes, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        ("A", 1, JAN, FEB, 2, 62, 200.0, "cured"),
        ("A", 2, APR, APR, 1, 31, 50.0, "gone"),
        ("A", 3, JUN, JUN, 1, 31, 100.0, "gone"),
        ("A", 4, LAST, LAST, 1, 30, 100.0, "open"),
    )


def test_loan_status_history_has_one_character_per_month(ask):
    rows = [month("A", FEB, overdue=-100), month("A", MAR, overdue=1200)]
    rows += [
        month("A", MAY, overdue=5, due_amt=0),
        month("A", JUN, 7, 150, customer_id=None),
    ]
    assert ask(
        portfolio.loan_status_history, duplicate_and_reorder(*rows)
    ) == expected_multiset(("A", None, FEB, JUN, 7, 400.0, 61, ".09.?2" + "." * 18))


def test_cross_default_compares_loan_with_other_loans_of_same_customer(ask):
    rows = [
        month("A", overdue=200),
        month("B", overdue=100),
        month("C", overdue=5, due_amt=0),
    ]
    rows += [month(loan_id, overdue=100, customer_id="tied") for loan_id in "DE"]
    rows += [month("F", overdue=100, customer_id=None), month("G", customer_id=None)]
    rows += [month("A", JUN), month("C", JUN, overdue=5, due_amt=0)]
    assert ask(
        portfolio.customer_cross_default, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        ("A", MAY, "C1", 61, 3, 1200.0, 30, False),
        ("B", MAY, "C1", 30, 3, 1200.0, 61, False),
        ("C", MAY, "C1", None, 3, 1200.0, 61, True),
        *[(loan_id, MAY, "tied", 30, 2, 800.0, 30, False) for loan_id in "DE"],
        ("F", MAY, None, 30, 1, 400.0, None, False),
        ("G", MAY, None, 0, 1, 400.0, None, False),
        ("A", JUN, "C1", 0, 2, 800.0, None, False),
        ("C", JUN, "C1", None, 2, 800.0, 0, False),
    )


def test_top_overdue_customers_returns_twenty_with_share_of_total(ask):
    rows = [month(i, overdue=10, customer_id=f"c{i:02}") for i in range(25)]
    rows += [month("A", overdue=150), month("B", overdue=100), month("C", overdue=-70)]
    rows += [month("D", overdue=999, customer_id=None)]
    assert ask(
        portfolio.top_overdue_customers, duplicate_and_reorder(*rows)
    ) == expected_multiset(
        (MAY, 1, "C1", 2, 250.0, 0.5),
        *[(MAY, i + 2, f"c{i:02}", 1, 10.0, 0.02) for i in range(19)],
    )


def test_forecast_applies_transitions_and_preserves_loan_count(ask):
    rows = [month(loan_id, BEFORE_LAST) for loan_id in "ABCD"]
    rows += [month("A", LAST), month("B", LAST), month("C", LAST, overdue=100)]
    result = ask(models.delinquency_forecast, duplicate_and_reorder(*rows))
    assert result.total() == 12 * 7
    assert result >= expected_multiset(
        *[
            ("cash", 1, "current", 1.0),
            ("cash", 1, "30-59", 1.5),
            ("cash", 1, "gone", 0.5),
        ],
        *[
            ("cash", 2, "current", 0.5),
            ("cash", 2, "30-59", 1.75),
            ("cash", 2, "gone", 0.75),
        ],
    )
    for horizon in range(1, 13):
        assert sum(row[3] for row in result if row[1] == horizon) == pytest.approx(3)
