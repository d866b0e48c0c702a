"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from snapmart.llm.token_store import TokenStore
from snapmart.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_benchmark_df,
    documents,
    make_df,
    generate_text,
)
from tests.rows import collect_multiset

CLEAN = range(150)
JUNK = range(200, 230)
COPIES = range(300, 310)
LEAKS = range(400, 405)


def write_tables(spark, data_dir, rows, labels, benchmark_rows):
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": make_benchmark_df(spark, benchmark_rows),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 3)
    texts = {doc_id: generate_text(rng, rng.randint(8, 20)) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_text(rng, 9).upper().replace(" ", "!! ") for doc_id in JUNK
    }
    texts |= {doc_id: texts[doc_id % 5] + " Extra." * (doc_id % 2) for doc_id in COPIES}
    texts |= {doc_id: f"{generate_text(rng, 9)} {benchmark_text}" for doc_id in LEAKS}
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3]) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in texts if doc_id % 2]
    labels += [(None, 1), (2, None)]
    rows += [rows[9], *EDGE_CASE_ROWS]
    return write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text), (2, None)])


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs_df = input_df = spark.read.parquet(f"{planted}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, planted), name)
        generated_ids = (
            docs_df.filter("doc_id BETWEEN 0 AND 899").select("doc_id").collect()
        )
        ids_by_stage[name] = sorted(doc_id for (doc_id,) in generated_ids)

    assert ids_by_stage["quality"] == sorted([*CLEAN, 9, *COPIES, *LEAKS])
    assert ids_by_stage["near_duplicates"] == [*CLEAN, *LEAKS]
    assert ids_by_stage["decontamination"] == [*CLEAN]
    source_counts = [
        sum(doc_id % 3 == i for doc_id in ids_by_stage["mixing"]) for i in range(3)
    ]
    assert source_counts == pytest.approx([150 * 5 / 8, 150 * 2 / 8, 150 / 8], abs=5)
    assert ids_by_stage["token_ids"] == ids_by_stage["mixing"]
    assert collect_multiset(corpus_pipeline.run(spark, planted)) == collect_multiset(
        docs_df
    )


def test_build_persists_token_store_and_skips_completed_steps(
    spark, planted, tmp_path, capsys
):
    output_dir = str(tmp_path / "output")
    corpus_pipeline.main([planted, output_dir])
    printed_paths = [line.split()[-1] for line in capsys.readouterr().out.splitlines()]
    checkpoints = corpus_pipeline.build(spark, planted, output_dir)
    assert [checkpoint.path for checkpoint in checkpoints] == printed_paths
    assert [checkpoint.rows for checkpoint in checkpoints[1:3]] == [
        len(CLEAN) + len(LEAKS),
        len(CLEAN),
    ]
    mixed_df = spark.read.parquet(checkpoints[-2].path)
    store = TokenStore(spark, checkpoints[-1].path)
    assert collect_multiset(store.read(), "doc_id") == collect_multiset(
        mixed_df, "doc_id"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
