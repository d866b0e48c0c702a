"""Predefined queries over the corpus operators, each a function of `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `labels.parquet`
(`doc_id`, `quality`, `toxic`) and `benchmark.parquet` (`item_id`, `text`). The 20% holdout set
defined by `held_out` is excluded from training, so it can be used to evaluate the models.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.decontamination import find_contamination
from snapmart.llm.exact_dedup import IncrementalDeduplicator
from snapmart.llm.jaccard_join import find_near_duplicate_groups
from snapmart.llm.language_id import identify_languages, train_language_model
from snapmart.llm.line_dedup import remove_repeated_passages
from snapmart.llm.mixing import MixResult, mix_sources
from snapmart.llm.quality import (
    QualityModel,
    featurize_documents,
    score_quality,
    train_quality_model,
)
from snapmart.llm.token_counts import count_tokens, read_vocabulary
from snapmart.llm.token_store import TokenStore, write_token_store
from snapmart.llm.toxicity import score_toxicity, train_toxicity_model
from snapmart.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    source_path = f"{data_dir}/documents.parquet"
    deduplicator = IncrementalDeduplicator(
        spark, source_path, new_scratch_path(spark, "duplicates")
    )
    deduplicator.catch_up()
    return (
        deduplicator.verdicts()
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a 32,000-token vocabulary."""
    vocabulary = read_vocabulary(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by a word-trigram Jaccard similarity of at least 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, width=3, similarity=0.9).drop(
        "key", "first"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(documents, labels.filter(~held_out()))
    return _scores_to_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a token store and return each document's token offset, token count and checksum."""
    return round_trip_token_store(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).report()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high-quality prose."""
    features = featurize_documents(read_table(spark, data_dir, "documents"))
    model = train_standard_quality_model(
        features, read_table(spark, data_dir, "labels")
    )
    return _scores_to_predictions(score_quality(features, model), QUALITY_THRESHOLD)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag rows whose `doc_id` is in the 20% holdout set. Null ids are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return F.coalesce(fold == 0, F.lit(True)).alias("held_out")


def train_standard_quality_model(
    features: DataFrame, labels: DataFrame
) -> QualityModel:
    """Train on positive and unlabelled documents; negative labels are never used."""
    positive_labels = labels.filter((F.col("quality") == 1) & ~held_out())
    return train_quality_model(features.filter(~held_out()), positive_labels)


def build_standard_mix(documents: DataFrame) -> MixResult:
    """Mix sources to the corpus word count, cycling weights 5, 2, 1, for at most 3 epochs."""
    return mix_sources(documents, weights=(5, 2, 1), share=1.0, max_epochs=3)


def write_standard_token_store(
    documents: DataFrame, path: str, tokenizer_dir: str | None = None
) -> TokenStore:
    """Write a new store at `path` with a 49,408-token vocabulary and end-of-document id 1."""
    tokenizer_path = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return write_token_store(documents, path, tokenizer_path, end_id=1)


def round_trip_token_store(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to a new scratch directory, read it back and summarise each document."""
    path = new_scratch_path(documents.sparkSession, "tokens")
    return (
        write_standard_token_store(documents, path, tokenizer_dir)
        .read(packed=True)
        .select(
            "doc_id",
            "start",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        )
    )


def duckdb_sql(name: str) -> str:
    """Return the independent SQL reference implementation of the query `name`."""
    return files("snapmart.llm").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
