"""Test the parsers against pure-Python references on all short strings of edge-case characters."""

import csv
import itertools
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapmart.functions.csv_records import split_record
from snapmart.functions.parsing import MONEY_DECIMAL_TYPE, parse_as
from tests.comparison import collect_rows
from tests.odd_book import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.rows import settings


def generate_all_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


NUMBERS = [
    *EDGE_CASE_NUMBERS,
    *generate_all_strings("05.-+eExpf \t", 4),
    "3.4e38",
    "3.5e38",
    "1e16",
    "1e-999999",
]
# Values that exceed double precision, on both sides of an integer boundary.
NUMBERS += [
    f"{sign}{integer_part}{fraction}{exponent}"
    for sign in ("", "-", " +00")
    for integer_part in (0, 5, 9, 100, 2147483647, 2147483648)
    for fraction in (
        "." + "9" * 17,
        "." + "9" * 60,
        "." + "0" * 20,
        ".5" + "0" * 20,
        "9" * 20,
    )
    for exponent in ("", "e1", "E-20 ")
]
DATES = [
    *EDGE_CASE_DATES,
    *[
        f"{y}-{m:02d}-{d:02d}"
        for y in (1900, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ],
]


def parse_decimal(text):
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return Decimal(text)
    except ArithmeticError:
        return None


def expected_float(value):
    return (
        float(np.float32(float(value)))
        if abs(value) < Decimal("3.4028235e38")
        else None
    )


def expected_int(value):
    return math.trunc(value) if -(2**31) - 1 < value < 2**31 else None


def expected_cents(value):
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP) if abs(value) < 10**16 else None
    )


def expected_date(text):
    try:
        parsed = date.fromisoformat((text or "").strip(" "))
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text.strip(" ") else None


def evaluate(spark, texts, expression):
    df = spark.createDataFrame(pa.table({"text": texts})).repartition(4)
    return dict(collect_rows(df.select("text", expression)))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "convert"),
    [
        ("float", expected_float),
        ("int", expected_int),
        (MONEY_DECIMAL_TYPE, expected_cents),
    ],
)
def test_number_parsing_matches_reference(spark, ansi, kind, convert):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, NUMBERS, parse_as(F.col("text"), kind))
    assert actual == {
        t: None if parse_decimal(t) is None else convert(parse_decimal(t))
        for t in NUMBERS
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_matches_reference(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, DATES, parse_as(F.col("text"), "date"))
    assert actual == {text: expected_date(text) for text in DATES}


def expected_fields(line):
    outside_quotes = re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*"(?=,|$)', "", line)
    return None if '"' in outside_quotes else next(csv.reader([line], strict=True))


def test_csv_parsing_matches_reference(spark):
    lines = generate_all_strings('a," ', 6)
    fields = split_record(F.col("text"))
    assert evaluate(spark, lines, fields) == {
        line: expected_fields(line) for line in lines
    }


def test_long_quoted_field_is_not_truncated(spark):
    line = 'a,"' + 'x,""y' * 200_000 + '",b'
    fields = split_record(F.col("text"))
    assert evaluate(spark, [line], fields)[line] == ["a", 'x,"y' * 200_000, "b"]
