"""Test source mixing against a sequential weighted fair queuing reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapmart.llm.mixing import mix_sources
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.rows import collect_multiset


def generate_corpus(counts):
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]


def allocate_sequentially(df, targets, budget):
    shuffled = df.orderBy(F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    word_counts, queue = Counter(), []
    for row in shuffled * 3:
        size = len(split_words(row.text))
        word_counts[row.source] += size
        finish_time = word_counts[row.source] / targets[row.source]
        queue.append((finish_time, row.source is None, row.source, row.doc_id, size))
    schedule, total = [], 0
    for *_, doc_id, size in sorted(queue):
        if total + size > budget:
            break
        schedule.append((doc_id, total))
        total += size
    return schedule


def test_schedule_matches_weighted_fair_queue(spark):
    df = documents(
        spark, generate_corpus({"big": 900, "Mid": 200, "tiny": 5, "ä": 150, None: 100})
    )
    mix = mix_sources(df.repartition(5), (5, 2, 1))
    report = mix.report().toPandas()
    targets = dict(zip(report.source, report.target))
    expected_schedule = allocate_sequentially(df, targets, report["size"].sum())

    assert (
        collect_rows(mix.schedule.select("doc_id", "start").orderBy("start"))
        == expected_schedule
    )
    repeat_counts = Counter(doc_id for doc_id, _ in expected_schedule)
    assert (
        report.taken
        == report["size"] * [repeat_counts[doc_id] for doc_id in report.doc_id]
    ).all()
    assert collect_multiset(mix.documents(), "doc_id") == {
        (doc_id,): n for doc_id, n in repeat_counts.items()
    }
    by_source = report.groupby("source", dropna=False)
    assert ((by_source.taken.sum() - by_source.target.first()).abs() <= 40).all()


def test_redistributes_budget_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"B": 10, "a": 100, "b": 590, None: 300}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    report = mix_sources(documents(spark, rows), (5, 2, 1), share=1.5).report()
    targets = dict(collect_rows(report.select("source", "target")))
    assert targets == pytest.approx({"B": 30, "a": 300, "b": 270, None: 900})


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, "two words", ("a", "b", None)[doc_id % 3]) for doc_id in range(120)
    ]
    mix = mix_sources(
        documents(spark, rows), {"a": 3, None: 1}, share=1 / 3, max_epochs=1
    )
    assert collect_multiset(mix.documents(), "source") == {("a",): 30, (None,): 10}


def test_reports_every_edge_case_row_and_preserves_columns(spark):
    df = documents(
        spark, [*EDGE_CASE_ROWS, (1, "w " * 200_000), (2, None, "without words")]
    )
    mix = mix_sources(df, [1], share=3)
    sizes = [(row.doc_id, len(split_words(row.text))) for row in df.collect()]
    expected_report = Counter((doc_id, size, 3 * size) for doc_id, size in sizes)
    assert collect_multiset(mix.report(), "doc_id", "size", "taken") == expected_report
    assert mix.documents().columns == df.columns
    expected_documents = {
        row: 3 * count
        for row, count in collect_multiset(df.where("source IS NULL")).items()
    }
    assert collect_multiset(mix.documents()) == expected_documents


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), (5, 2, 1))
    assert mix.report().count() == mix.documents().count() == mix.schedule.count() == 0


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), (1, -1))
