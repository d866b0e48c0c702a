"""Test patience alignment and the removal of duplicate passages injected into unrelated texts."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapmart.llm.line_dedup import remove_repeated_passages, find_repeated_blocks
from snapmart.llm.patience import find_common_blocks
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words
from tests.rows import collect_multiset


def lines(rng, count):
    return [" ".join(generate_words(rng, 10)) for _ in range(count)]


def run_line_dedup(spark, texts, **options):
    rows = [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
    result = remove_repeated_passages(documents(spark, rows), **options)
    return {
        doc_id: text.split("\n")
        for doc_id, text in collect_rows(result.select("doc_id", "text"))
    }


@given(
    st.lists(st.integers(0, 9), max_size=30), st.lists(st.integers(0, 9), max_size=30)
)
def test_common_blocks_match_and_are_ordered_on_both_sides(left, right):
    blocks = find_common_blocks(left, right)
    prev_ends = (0, 0)
    for left_start, right_start, length in blocks:
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
            != []
        )
        assert left_start >= prev_ends[0] and right_start >= prev_ends[1]
        prev_ends = left_start + length, right_start + length
    assert bool(blocks) == bool(set(left) & set(right))


def test_alignment_anchors_on_unique_lines_and_extends_over_repeated_lines():
    assert find_common_blocks([7, 0, 1, 0, 2, 8, 3], [3, 0, 0, 1, 0, 2, 9]) == [
        (1, 2, 4)
    ]


def test_keeps_duplicate_passages_only_in_first_document(spark):
    rng = random.Random(1)
    passages = [lines(rng, rng.randint(3, 8)) for _ in range(12)]
    footer = lines(rng, 1)
    texts, expected, seen = {}, {}, set()
    for doc_id in range(150):
        texts[doc_id] = lines(rng, 3000 if doc_id == 70 else 2)
        expected[doc_id] = list(texts[doc_id])
        for passage_id in rng.sample(range(1, 12), rng.randint(0, 3)) + [0] * (
            doc_id % 2
        ):
            unique_lines = lines(rng, 1)
            texts[doc_id] += passages[passage_id] + unique_lines
            expected[doc_id] += (
                passages[passage_id] * (passage_id not in seen) + unique_lines
            )
            seen.add(passage_id)
        texts[doc_id] += footer
        expected[doc_id] += footer
    assert run_line_dedup(spark, texts) == expected


def test_removed_lines_match_brute_force_search_of_earlier_documents(spark):
    rng = random.Random(3)
    pool = [
        " ".join(generate_words(rng, rng.choice([3, 8, 14, 30]))) for _ in range(60)
    ]
    texts, expected, seen = {}, {}, set()
    for doc_id in range(200):
        starts = rng.choices(range(60), k=4)
        sampled_lines = [
            line for start in starts for line in pool[start : start + rng.randint(1, 3)]
        ]
        text = texts[doc_id] = list(dict.fromkeys(sampled_lines))
        runs = [
            tuple(text[start:end])
            for end in range(len(text) + 1)
            for start in range(end)
        ]
        long_runs = {run for run in runs if len(" ".join(run).split()) >= 25}
        removed_lines = {line for run in long_runs & seen for line in run}
        expected[doc_id] = [line for line in text if line not in removed_lines] or [""]
        seen |= long_runs
    assert run_line_dedup(spark, texts) == expected


def test_removes_reordered_repeated_reformatted_and_short_passages(spark):
    rng = random.Random(2)
    first = lines(rng, 3)
    second = lines(rng, 3)
    unique_lines = lines(rng, 3)
    texts = {
        1: first + second,
        2: second + unique_lines[:1] + first,
        3: first + unique_lines[1:2] + first,
        4: [unique_lines[2], "", f"  {first[0]}\r", "", *first[1:], ""],
        5: first[:2] + second[1:],
        6: first + second,
    }
    expected = {
        **texts,
        2: unique_lines[:1],
        3: unique_lines[1:2],
        4: [unique_lines[2], "", ""],
        5: [""],
        6: [""],
    }
    assert run_line_dedup(spark, texts) == expected


@pytest.mark.parametrize("count", [2, 30])
def test_removes_only_whole_lines_when_passage_starts_and_ends_mid_line(spark, count):
    rng = random.Random(4)
    head, *inner, tail = (
        " ".join(generate_words(rng, size)) for size in (13, 7, 17, 13)
    )
    texts = {
        doc_id: [f"{doc_id} {head}", *inner, f"{tail} {doc_id}"]
        for doc_id in range(count)
    }
    expected = {doc_id: [text[0], text[-1]] for doc_id, text in texts.items()} | {
        0: texts[0]
    }
    assert run_line_dedup(spark, texts) == expected


def test_removes_many_short_duplicates_without_inflating_line_frequency(spark):
    texts = {doc_id: ["ba ke", "li mo nu"] for doc_id in range(40)} | {
        40: ["pa", "li mo nu"]
    }
    expected = {doc_id: [""] for doc_id in texts} | {0: texts[0], 40: ["pa"]}
    assert run_line_dedup(spark, texts) == expected


def test_removes_frequent_line_only_when_duplicated_with_adjacent_rare_line(spark):
    texts = {doc_id: [f"own {doc_id}", "footer"] for doc_id in range(6)} | {
        6: ["rare", "own 6"],
        7: ["own 7", "rare", "footer"],
        8: ["own 8", "rare", "footer"],
        9: ["rare", "own 9", "footer"],
    }
    expected = {**texts, 7: ["own 7", "footer"], 8: ["own 8"], 9: ["own 9", "footer"]}
    assert run_line_dedup(spark, texts) == expected


def test_blocks_report_line_range_and_source_document(spark):
    rows = [(None, "w\nb c\nd"), (8, "x\ny\nb c\nd\nz"), (3, "a\nb c\nd")]
    blocks = find_repeated_blocks(documents(spark, rows), min_words=3)
    actual = collect_multiset(
        blocks, "key.doc_id", "earlier.doc_id", "first_line", "last_line"
    )
    assert actual == {(8, 3, 2, 3): 1, (None, 3, 1, 2): 1}


def test_edge_case_rows_pass_through_unchanged(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    result = remove_repeated_passages(df, min_words=1)
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        df, "doc_id", "text"
    )
    assert collect_multiset(result, "n_lines", "n_lines_removed") == {
        (0, 0): 3,
        (1, 0): 8,
        (2, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, {}) == {}
