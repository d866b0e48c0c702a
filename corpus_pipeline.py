"""Pipeline that transforms raw documents into token IDs for training.

Each stage takes the previous stage's output and `sf_dir`, the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns. See each stage's operator for how it handles nulls, duplicate rows and empty tables.

`run` uses scratch storage and returns a token summary. `build`, which the script entry point
calls, persists every stage's output and the token store, and is resumable.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.decontamination import drop_contaminated
from snapmart.llm.jaccard_join import drop_near_duplicates
from snapmart.llm.quality import filter_by_quality_score, featurize_documents
from snapmart.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    build_standard_mix,
    train_standard_quality_model,
    write_standard_token_store,
    round_trip_token_store,
)
from snapmart.llm.resumable import StepResult, ResumableJob
from snapmart.session import build_session
from snapmart.sources.scratch import ScratchWorkspace, materialize, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality model rejects, and texts without words. Without labels, only those."""
    model = train_standard_quality_model(
        featurize_documents(docs), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match each source's target weight."""
    return build_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return `doc_id`, `start`, `n_tokens` and `ids_crc32` per row."""
    return round_trip_token_store(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchWorkspace(spark, "pipeline") as workspace:
        for name, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> list[StepResult]:
    """Run all stages, persisting under `output_dir`. The last result points to the token store.

    Stages already completed for the same input files are skipped. Changes to the stages or the
    tokenizer are not detected and require a new `output_dir`.
    """

    def write_stage(
        stage: Callable[..., DataFrame], docs: DataFrame, path: str
    ) -> DataFrame:
        return write_table(stage(spark, docs, sf_dir), path)

    input_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    job, docs = ResumableJob(spark, output_dir, input_paths), read_table(
        spark, sf_dir, "documents"
    )
    *upstream_stages, (last_name, _) = STAGES
    for name, stage in upstream_stages:
        docs = spark.read.parquet(
            job.step(name, partial(write_stage, stage, docs)).path
        )
    job.step(last_name, lambda path: write_standard_token_store(docs, path).index())
    return job.receipts


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of tables into a token store, and print each stage's rows and path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the results; give it again to resume"
    )
    parser.add_argument(
        "--scratch", metavar="PATH", help="shared folder for working tables"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)
    spark_conf = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    spark = SparkSession.getActiveSession() or build_session(args.master, spark_conf)
    for result in build(spark, args.tables, args.output):
        print(f"{result.step:<16}{result.rows:>15,} rows  {result.path}")


if __name__ == "__main__":
    main()
