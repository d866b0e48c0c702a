"""Test the built-in queries on the sample corpus using reference SQL or held-out accuracy."""

import os
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from snapmart.llm import queries
from tests.comparison import collect_rows


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def get_held_out_rows(result_df, ground_truth):
    rows = result_df.toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    return rows[rows.held_out].merge(ground_truth, on="doc_id")


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_copies, queries.benchmark_overlap]
)
def test_query_matches_duckdb_reference(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.duckdb_sql(query.__name__))
        assert result_df.columns == expected.columns
        assert sorted(collect_rows(result_df)) == sorted(expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    rows = get_held_out_rows(
        queries.languages(spark, sample_dir), read_table(sample_dir, "documents")
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, least
):
    labels = read_table(sample_dir, "labels")
    scores_df = query(spark, sample_dir)
    rows = get_held_out_rows(scores_df, labels)
    assert (rows.predicted == rows[label]).groupby(rows[label]).mean().mean() >= least

    labels.loc[labels.doc_id.isin(rows.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read_table(sample_dir, "documents")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    rerun_df = query(spark, str(tmp_path))
    assert np.allclose(
        sorted(collect_rows(rerun_df)), sorted(collect_rows(scores_df)), atol=1e-3
    )


def test_stored_token_ids_match_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    docs = read_table(sample_dir, "documents").sort_values("doc_id")
    encodings = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(docs.doc_id, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )
    assert sorted(collect_rows(queries.stored_token_ids(spark, sample_dir))) == expected


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).toPandas()
    sources = rows.groupby("source")
    assert sources.target.first().sum() == pytest.approx(rows["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs() <= sources["size"].max()
    ).all()
    assert (rows.taken <= 3 * rows["size"]).all()


def test_token_count_is_between_word_and_character_counts(spark, sample_dir):
    rows = (
        queries.token_counts(spark, sample_dir)
        .toPandas()
        .merge(read_table(sample_dir, "documents"))
    )
    assert list(rows.n_words) == [len(text.encode().split()) for text in rows.text]
    assert rows.n_tokens.between(rows.n_words, rows.n_chars).all()


def test_later_duplicates_of_long_texts_are_emptied(spark, sample_dir):
    docs = read_table(sample_dir, "documents").sort_values("doc_id")
    rows = docs.merge(
        queries.texts_without_repeats(spark, sample_dir).toPandas(), on="doc_id"
    )
    n_words_before, n_words_after = (
        rows[name].str.split().str.len() for name in ("text_x", "text_y")
    )
    is_long_duplicate = rows.text_x.duplicated() & (n_words_before > 50)
    assert is_long_duplicate.any() and (n_words_after[is_long_duplicate] == 0).all()
    assert ((rows.text_x == rows.text_y) == (rows.n_lines_removed == 0)).all()
