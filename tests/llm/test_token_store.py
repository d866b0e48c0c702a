"""Test token store round trips against tokenizing each full document directly."""

import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from snapmart.llm import token_store
from snapmart.llm.token_store import TokenStore, write_token_store
from snapmart.llm.tokenization import IdEncoder
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import settings

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
EDGE_CASE_FRAGMENTS = [
    *"aZ'sΣİ1.é \t\n\r\x0b\x1c\x85\xa0 ́가😀",
    "<|endoftext|>",
    "'ll",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_corpus(num_docs):
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, 3)) for doc_id in rng.sample(range(800), num_docs)
    ]


def assert_store_matches(store, rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    doc_ids, offsets, token_ids = zip(*collect_rows(store.read().orderBy("start")))
    assert sorted(zip(doc_ids, token_ids), key=repr) == sorted(expected, key=repr)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(offsets) == [0, *accumulate(map(len, token_ids[:-1]))]


@pytest.fixture(scope="module")
def encoders(spark):
    tokenizer_path = get_tokenizer_path()
    return IdEncoder(spark.sparkContext, tokenizer_path, 1), Tokenizer.from_file(
        tokenizer_path
    )


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder.encode(pa.array(texts, "utf8"))
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_returns_all_rows_in_doc_id_order(spark, tmp_path, name, end_id):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(100),
        (850, generate_text(random.Random(2), 8000)),
    ]
    tokenizer_path = get_tokenizer_path(name)
    with settings(spark, NO_COALESCE_CONFIG):
        store = write_token_store(
            documents(spark, rows), str(tmp_path / "a store"), tokenizer_path, end_id
        )
    assert store.index().select("file").distinct().count() > 1
    assert_store_matches(store, rows, tokenizer_path, end_id)


def test_reads_document_by_offset_and_dictionary_improves_compression(spark, tmp_path):
    rows = generate_corpus(600)
    store_dir = tmp_path / "store"
    store = write_token_store(
        documents(spark, rows), str(store_dir), get_tokenizer_path(), 1, 300, 8000
    )
    entry_df = store.index().filter(f"doc_id = {rows[0][0]}")
    entry = entry_df.first()
    frame = (store_dir / "shards" / entry.file).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    token_ids = np.frombuffer(
        zstandard.ZstdDecompressor(dictionary).decompress(frame), "<u2"
    )
    assert [row.ids for row in store.read(entry_df).collect()] == [token_ids.tolist()]

    no_dict_frames = [
        zstandard.compress(np.array(row.ids, "<u2")) for row in store.read().collect()
    ]
    assert store.index().groupBy().sum("length").first()[0] < 0.9 * sum(
        map(len, no_dict_frames)
    )


def test_dictionary_captures_shared_suffix_of_long_documents(spark, tmp_path):
    rng = random.Random(3)
    suffix = generate_text(rng, 40)
    rows = [(doc_id, "ba " * rng.randint(1500, 3000) + suffix) for doc_id in range(100)]
    store = write_token_store(
        documents(spark, rows), str(tmp_path / "store"), get_tokenizer_path(), 1
    )
    no_dict_frames = [
        zstandard.compress(np.array(row.ids, "<u2")) for row in store.read().collect()
    ]
    assert store.index().groupBy().sum("length").first()[0] < 0.3 * sum(
        map(len, no_dict_frames)
    )


def test_training_slices_fill_byte_budget_and_span_entire_document(spark, encoders):
    encoder, tokenizer = encoders
    words = ["one", "two", "three", "four"]
    docs_df = documents(
        spark, [(1, "".join(f"{word} " * 50_000 for word in words)), *EDGE_CASE_ROWS]
    )
    slices = token_store._sample_slices(docs_df, encoder, 100, 80_000)
    assert 80_000 - 2048 < sum(map(len, slices)) <= 80_000
    expected_ids = tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    assert set(expected_ids) <= set(np.frombuffer(b"".join(slices), "<u2").tolist())
    assert slices == token_store._sample_slices(
        docs_df.repartition(5), encoder, 100, 80_000
    )


def test_rejects_mismatched_files_and_existing_path(spark, tmp_path):
    store_dir = tmp_path / "store"
    docs_df = documents(spark, [(1, "one"), (2, None)])
    store = write_token_store(docs_df, str(store_dir), get_tokenizer_path(), 1)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), get_tokenizer_path(), 1)
    # Deliberately corrupt both the shard and the dictionary.
    for path in (*store_dir.glob("shards/*"), store_dir / "dictionary.zstd"):
        path.write_bytes(b"?" + path.read_bytes())
    with pytest.raises(Exception, match="another dictionary"):
        store.read().collect()
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(spark, str(store_dir))


def test_task_retry_after_shard_write_is_idempotent(spark, tmp_path, monkeypatch):
    write_shard = token_store._write_shard

    def fail_once(*args):
        yield from write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_store, "_write_shard", fail_once)
    rows = generate_corpus(20)
    store = write_token_store(
        documents(spark, rows), str(tmp_path / "store"), get_tokenizer_path(), 1
    )
    assert_store_matches(store, rows, get_tokenizer_path(), 1)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), get_tokenizer_path(), 1
    )
    assert store.read().collect() == []


def test_skewed_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    rows = [*generate_corpus(30), *[(None, "the same row again")] * 600]
    docs_df = documents(spark, rows).repartition(8)
    with settings(spark, NO_COALESCE_CONFIG):
        store = write_token_store(
            docs_df, str(tmp_path / "store"), get_tokenizer_path(), end_id=1
        )
    assert_store_matches(store, rows, get_tokenizer_path(), 1)
    assert (
        max(size for _, size in collect_rows(store.index().groupBy("file").count()))
        < len(rows) / 3
    )
