"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key label size words count score digest locator doc position term lane ticket last range row"
    " set_id measures lines removed source_size target first page _salt _metadata with.dot"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (None, "a text without an id"),
    (None, "a text without an id"),
    (None, None),
    (903, "a row that came twice"),
    (903, "a row that came twice"),
    (904, "one id"),
    (904, "with two different texts"),
    (-5, "İstanbul ÄÖÜ Σίσυφος 日本語 😀 é no break \x00 <|endoftext|>"),
    (2**62, "x" * 30_000),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random,
    count: int,
    syllables: str = "ba ke li mo nu pa re si to vu wa ze",
) -> list[str]:
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, **word_options: str) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(4, 14), **word_options)).capitalize()
        + "."
        for _ in range(num_sentences)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from `rows`, with up to three partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], metadata_col: str = "source"
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and `metadata_col`, plus `CONFLICTING_COLUMNS`."""
    df = make_df(
        spark, rows, doc_id=pa.int64(), text=pa.string(), **{metadata_col: pa.string()}
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = make_df(spark, rows, item_id=pa.int64(), text=pa.string())
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
