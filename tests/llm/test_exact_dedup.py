"""Test streaming deduplication against a reference that groups by the full text."""

from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapmart.llm import exact_dedup
from snapmart.llm.exact_dedup import IncrementalDeduplicator, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lower
from tests.rows import collect_multiset

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def deduplicate_by_full_text(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    results = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        results.update(
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        )
    return results


def write_input_file(path: Path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    ids, texts = zip(*rows)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        ("_metadata", "digest", "locator"), ["extra"] * len(rows)
    )
    pq.write_table(pa.table({**columns, **extra_columns}), path)


def test_deduplicates_edge_case_rows_and_skewed_text(spark):
    cases = [
        (1, "Äpfel"),
        (2, "äpfel"),
        (3, "ÄPFEL"),
        (4, "X" * 30_000),
        (5, "a b"),
        (6, "a  b"),
    ]
    rows = [*EDGE_CASE_ROWS, *cases, *[(100 + i, "Hot") for i in range(200)]]
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    assert collect_multiset(
        find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == deduplicate_by_full_text(rows)
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY) == original_provider


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(
        find_exact_duplicates(documents(spark, [])), *RESULT_COLUMNS
    )


def test_resolves_hash_collisions_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "an inbox"
    ingested_rows = []
    batches = [
        [(5, "abc"), (1, "xyz"), (2, "ABC"), (3, "long")],
        [(9, "XYZ"), (4, "abc"), (7, "new"), (8, "LONG"), (6, None)],
    ]
    for batch_index, rows in enumerate(batches):
        write_input_file(
            input_dir / f"day={9 - batch_index}" / "part [0].parquet", rows
        )
        deduplicator = IncrementalDeduplicator(
            spark, str(input_dir), str(tmp_path / "ledger"), digest=F.length
        )
        deduplicator.catch_up()
        ingested_rows += rows
        assert collect_multiset(
            deduplicator.verdicts(), *RESULT_COLUMNS
        ) == deduplicate_by_full_text(ingested_rows)
    assert list((tmp_path / "ledger/progress/groups/state").rglob("*.changelog"))


def test_retry_after_failed_batch_is_idempotent(spark, tmp_path, monkeypatch):
    def raise_error(*_):
        raise OSError("stopped halfway")

    rows = [(1, "same"), (2, "Same"), (3, "other")]
    write_input_file(tmp_path / "documents.parquet", rows)
    deduplicator = IncrementalDeduplicator(
        spark, str(tmp_path / "documents.parquet"), str(tmp_path / "ledger")
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped halfway"
    ):
        patch.setattr(exact_dedup, "_differing", raise_error)
        deduplicator.catch_up()
    assert not collect_multiset(deduplicator.verdicts())
    deduplicator.catch_up()
    assert collect_multiset(
        deduplicator.verdicts(), *RESULT_COLUMNS
    ) == deduplicate_by_full_text(rows)


def test_fetches_texts_for_multiple_batches_in_one_pass(spark, tmp_path, monkeypatch):
    rows = [(1, "abc"), (2, "long"), (3, "ABC"), (4, "xyz"), (5, "XYZ"), (6, "abc")]
    for offset in range(0, len(rows), 2):
        write_input_file(
            tmp_path / f"inbox/{offset}.parquet", rows[offset : offset + 2]
        )
    monkeypatch.setattr(
        exact_dedup, "_fetch", fetch_spy := Mock(wraps=exact_dedup._fetch)
    )
    deduplicator = IncrementalDeduplicator(
        spark, str(tmp_path / "inbox"), str(tmp_path / "ledger"), F.length
    )
    deduplicator.catch_up(files_per_batch=1)
    deduplicator.catch_up(files_per_batch=1)
    assert len(list((tmp_path / "ledger/changes").iterdir())) == 3
    assert fetch_spy.call_count == 1
    assert collect_multiset(
        deduplicator.verdicts(), *RESULT_COLUMNS
    ) == deduplicate_by_full_text(rows)
