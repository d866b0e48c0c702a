"""Test positional index search and decontamination against a brute-force scan."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from snapmart.llm.decontamination import find_contamination, drop_contaminated
from snapmart.llm.positional_index import PositionalIndex
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    documents,
    make_df,
    ascii_lower,
    generate_text,
)
from tests.rows import collect_multiset


def extract_terms(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))


def find_phrase_matches(phrase, words, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        positions = []
        for pos in range(start, min(start + len(phrase) + slop, len(words))):
            if phrase[len(positions) : len(positions) + 1] == [words[pos]]:
                positions.append(pos)
        if len(positions) == len(phrase):
            yield positions


def expected_contamination(text, items, window):
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        for start in range(
            max(len(extract_terms(item)) - window + 1, bool(extract_terms(item)))
        ):
            for positions in find_phrase_matches(
                extract_terms(item)[start : start + window], words, 0
            ):
                hit_positions.update(positions)
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        str(sorted(matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_phrase_occurrences(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", (9, 5, 3, 1, 1), k=rng.randint(0, 60)) for _ in range(40)
    ]
    phrases = [
        rng.choices("abcdef", (9, 5, 3, 2, 1, 1), k=n % 6 + 1) for n in range(40)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    phrases_df = make_df(
        spark, enumerate(phrases), phrase=pa.int64(), words=pa.list_(pa.string())
    )
    matches = index.search(phrases_df, slop).join(index.documents(), "doc")
    assert sorted(
        collect_rows(matches.select("phrase", "key.doc_id", "positions", "gaps"))
    ) == [
        (phrase_id, doc_id, positions, positions[-1] - positions[0] + 1 - len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for positions in find_phrase_matches(phrase, words, slop)
    ]


def test_contamination_report_matches_brute_force_scan(spark):
    rng = random.Random(1)
    items = [(item_id, generate_text(rng, 4)) for item_id in (2, 10, 33)]
    item_words = [text.split() for _, text in items]
    items += [
        items[0],
        (4, items[1][1]),
        (5, "One id"),
        (None, "CAME twice"),
        (6, None),
        (7, "?!"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(rng, 3000)} {items[0][1].upper()}"),
        (2, " -- ".join(item_words[1][3:13])),
        (3, " ".join(item_words[1][3:12])),
        (
            4,
            " ".join(
                [
                    *item_words[2][:12],
                    "between",
                    *item_words[0][:10],
                    *item_words[2][2:14],
                ]
            ),
        ),
        (5, " ".join([*item_words[2][:5], "between", *item_words[2][5:10]])),
    ]
    report = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    item_ids_str = report.item_ids.cast("string")
    assert collect_multiset(
        report.select("doc_id", "n_words", "n_hit", item_ids_str, "contaminated")
    ) == Counter(
        (doc_id, *expected_contamination(text, items, 10)) for doc_id, text in rows
    )
    assert set(collect_multiset(report.filter("contaminated"), "doc_id")) == {
        (1,),
        (2,),
        (4,),
        (903,),
        (904,),
    }


def test_shared_instructions_are_counted_once_per_word(spark):
    instructions = "read the question below and then pick the one answer that fits best"
    items = [(item_id, f"{instructions} q{item_id}") for item_id in range(2000)]
    rows = [
        (1, f"{instructions} and so on " * 1000),
        (2, f"{instructions} q7"),
        (3, "q7"),
    ]
    report = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    actual = collect_multiset(report.selectExpr("doc_id", "n_hit", "size(item_ids)"))
    assert actual == {(1, 13_000, 2000): 1, (2, 14, 2000): 1, (3, 0, 0): 1}


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    items = make_benchmark_df(
        spark, [(1, "with different texts"), (2, "text without an")]
    )
    clean_rows = [row for row in EDGE_CASE_ROWS if "with" not in (row[1] or "")]
    result = drop_contaminated(documents(spark, EDGE_CASE_ROWS), items, slop=1)
    assert collect_multiset(result) == collect_multiset(documents(spark, clean_rows))


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).count() == len(rows)
