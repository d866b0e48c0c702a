"""A small loan dataset with data quality issues. All IDs, amounts and corrupt text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapmart.schema import NUMBER_COLUMNS, SOURCE_COLUMNS

COLUMNS = [name.lower() for name in SOURCE_COLUMNS]

_STRING_FIELDS = [(name, pa.string()) for name in COLUMNS]
_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "loan_snapshots": _STRING_FIELDS,
    "loan_corrections": [
        ("correction_id", pa.int64()),
        ("op", pa.string()),
        ("changed_at", _TIMESTAMP_TYPE),
        *_STRING_FIELDS,
    ],
    "snapshot_deliveries": [
        ("delivery_id", pa.int64()),
        ("snapshot_date", pa.string()),
        ("received_at", _TIMESTAMP_TYPE),
        ("header_text", pa.string()),
    ],
    "delivery_lines": [
        ("line_id", pa.int64()),
        ("delivery_id", pa.int64()),
        ("line_text", pa.string()),
    ],
    "label_definitions": [
        ("definition_id", pa.int64()),
        ("dpd_threshold", pa.int32()),
        ("mob", pa.int32()),
    ],
    "backfill_requests": [
        ("request_id", pa.int64()),
        ("start_date", pa.string()),
        ("end_date", pa.string()),
    ],
}

BLANKS = [None, "", " "]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *"n/a NaN Infinity -inf 1,250.00 12f 6d 0x10 0x1p3 1e . - 1.2.3 --5 ٦ ６".split(),
    *"6 6.0 6.9 +6 006 .5 5. -0 -0.0 -3 -250.00 0.6e1 1.2E+03 0.005 1e-60 1e400".split(),
    *"2147483647 2147483648 -2147483648 -2147483649 99999999999".split(),
    *"5.99999999999999999 2147483647.99999999 599999999999999999999e-20".split(),
    " 6 ",
    "\t6",
    "6\n",
    "6 6",
]
EDGE_CASE_DATES = [
    *BLANKS,
    *"2023-13-01 2023-02-30 2023/05/01 2023-5-1 2023-05 20230501 0000-01-01 +2023-05-01".split(),
    *"2023-05-15 2023-03-31 2022-12-01 2025-01-01 0001-01-01 9999-12-31 2023-05-01T00".split(),
    " 2023-05-01 ",
    "2023-05-01\n",
    "2023-05-01 00:00:00",
]
EDGE_CASE_STRINGS = [
    *BLANKS,
    *'007 7 l1 NULL " "" a,b a"b \\ \\" c:\\ #note é e\u0301 \uffee 🙂'.split(),
    " L1",
    "L1 ",
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    'long, "quoted" ' * 900,
]


def _month_start(offset: int) -> str:
    """Return the first day of the month `offset` months after January 2023."""
    return f"{2023 + offset // 12}-{offset % 12 + 1:02d}-01"


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    column = rng.choice(COLUMNS)
    if column in NUMBER_COLUMNS:
        return {**row, column: rng.choice(EDGE_CASE_NUMBERS)}
    return {
        **row,
        column: rng.choice(
            EDGE_CASE_DATES if column.endswith("date") else EDGE_CASE_STRINGS
        ),
    }


def _generate_loan_rows(loan_num: int, rng: random.Random) -> list[dict]:
    start_month = rng.randrange(-4, 23)
    tenure = rng.choice([4, 10, 10, 10, 12])
    installment = rng.choice([100, 33.33, 695.38])
    missed_payment_prob = rng.choice([0, 0.1, 0.6])
    terms = {
        "loan_id": f"L{loan_num}",
        "customer_id": rng.choice(
            ["umbrella", f"C{rng.randrange(60)}", f"C{loan_num}"]
        ),
        "loan_start_date": _month_start(start_month),
        "tenure": str(tenure),
        "loan_amt": f"{installment * tenure:.2f}",
        "product": rng.choice(["cash", "cash", "auto", None]),
        "refinanced_from": rng.choice(
            [None, None, f"L{loan_num - 1}", f"L{loan_num + 7}"]
        ),
        "remark": None,
    }
    rows = []
    overdue = 0.0
    balance = installment * tenure
    for mob in range(tenure + 2):
        due = installment if 1 <= mob <= tenure else 0
        paid = (
            0
            if rng.random() < missed_payment_prob
            else rng.choice([due, due + overdue])
        )
        overdue = overdue + due - paid
        balance = balance - paid
        amounts = {
            "due_amt": due,
            "paid_amt": paid,
            "overdue_amt": overdue,
            "balance": balance,
        }
        rows.append(
            {
                **terms,
                **{name: f"{amount:.2f}" for name, amount in amounts.items()},
                "installment_num": str(mob),
                "snapshot_date": _month_start(start_month + mob),
            }
        )
    return rows


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for loan_num in range(240):
        for row in _generate_loan_rows(loan_num, rng):
            for _ in range(rng.choices([0, 1, 2, 4], [3, 85, 10, 2])[0]):
                rows.append(_corrupt_row(row, rng) if rng.random() < 0.3 else row)
    rng.shuffle(rows)
    return [*rows, dict.fromkeys(COLUMNS), dict.fromkeys(COLUMNS, "")]


def _generate_corrections(snapshots: list[dict], rng: random.Random) -> list[dict]:
    label_rows = [row for row in snapshots if row["installment_num"] == "6"]
    targets = [*label_rows[:80], *label_rows[:3] * 30, *snapshots[:40]]
    delays = [
        timedelta(seconds=seconds)
        for seconds in (0, 0.5, 20, 60, 3600, 86400, 4_000_000)
    ]
    corrections = []
    for correction_id in rng.sample(range(10_000), 500):
        row = {**rng.choice(targets), "overdue_amt": rng.choice(["0", "1500"])}
        changed_at = datetime(2024, 6, 15) + rng.randint(-4, 4) * rng.choice(delays)
        corrections.append(
            {
                **(_corrupt_row(row, rng) if rng.random() < 0.3 else row),
                "correction_id": correction_id,
                "op": rng.choices(["upsert", "delete", "UPSERT", None], [15, 4, 1, 1])[
                    0
                ],
                "changed_at": None if rng.random() < 0.05 else changed_at,
            }
        )
    return [*corrections, *rng.sample(corrections, 60)]


def _record(values: list[str | None], rng: random.Random) -> str | None:
    def format_field(value: str) -> str:
        skip_quoting = '"' not in value and "," not in value and rng.random() < 0.9
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    line = ",".join(format_field(value or "") for value in values)
    malformed = [
        None,
        "",
        line[: len(line) // 2],
        line[:-3],
        f"{line},more",
        f'{line}"',
        f'"{line}',
    ]
    return rng.choice(malformed) if rng.random() < 0.1 else line


def _generate_deliveries(
    snapshots: list[dict], rng: random.Random
) -> tuple[list[dict], list[dict]]:
    required_columns = COLUMNS[:11]
    file_specs = [
        ("2023-06-01", COLUMNS),
        ("2023-06-01", [f" {name.upper()} " for name in reversed(COLUMNS)]),
        (" 2023-09-01", required_columns),
        (
            "2023-11-01",
            ["Late_Fee", "", *required_columns, "", "branch_code", "dpd", "a.b"],
        ),
        ("2024-01-01", [*COLUMNS, "late_fee"]),
        ("2024-03-01", [*required_columns, "BALANCE"]),
        ("2024-04-01", required_columns[1:]),
        ("2024-05-15", COLUMNS),
        (None, COLUMNS),
    ]
    deliveries, lines = [], []
    for delivery_id, (snapshot_date, header) in enumerate(file_specs):
        deliveries.append(
            {"snapshot_date": snapshot_date, "header_text": ",".join(header)}
        )
        lines.append({"delivery_id": delivery_id, "line_text": ",".join(header)})
        for row in snapshots:
            if (
                row["snapshot_date"] == (snapshot_date or "").strip()
                or rng.random() < 0.002
            ):
                row = _corrupt_row(row, rng) if rng.random() < 0.3 else row
                row = {
                    **row,
                    "late_fee": rng.choice(EDGE_CASE_NUMBERS),
                    "branch_code": "B1",
                }
                values = [row.get(name.strip().lower(), "x") for name in header]
                lines.append(
                    {"delivery_id": delivery_id, "line_text": _record(values, rng)}
                )
    deliveries.append({"snapshot_date": "2024-07-01", "header_text": ",".join(COLUMNS)})
    deliveries.append({"snapshot_date": "2024-08-01", "header_text": None})
    lines.append({"delivery_id": 99, "line_text": "of no file"})
    metadata = {"received_at": datetime(2025, 1, 1)}
    return (
        [
            {"delivery_id": i, **delivery, **metadata}
            for i, delivery in enumerate(deliveries)
        ],
        [{"line_id": i, **line} for i, line in enumerate(lines)],
    )


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    deliveries, lines = _generate_deliveries(snapshots, rng)
    definitions = [
        (30, 6),
        (30, 6),
        (60, 6),
        (0, 0),
        (-5, 10),
        (90, 48),
        (None, 6),
        (45, None),
    ]
    start_dates = [
        day for day in EDGE_CASE_DATES if day not in ("0001-01-01", "9999-12-31")
    ]
    date_ranges = [
        (start, end)
        for start in start_dates
        for end in ("2023-05-02", "2024-12-01", None)
    ]
    return {
        "loan_snapshots": snapshots,
        "loan_corrections": _generate_corrections(snapshots, rng),
        "snapshot_deliveries": deliveries,
        "delivery_lines": lines,
        "label_definitions": [
            {"definition_id": i, "dpd_threshold": dpd, "mob": mob}
            for i, (dpd, mob) in enumerate(definitions)
        ],
        "backfill_requests": [
            {"request_id": i, "start_date": start, "end_date": end}
            for i, (start, end) in enumerate(date_ranges)
        ],
    }


def write(output_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all tables to `output_dir` as Parquet (empty if omitted) and return the directory."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
