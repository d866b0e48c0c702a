"""Detect benchmark contamination by searching a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.columns import with_pushdown_barrier
from snapmart.llm.corpus import text_column, anti_join_keys
from snapmart.llm.positional_index import PositionalIndex, tokenize_for_index
from snapmart.operators.skew import broadcast_if_small
from snapmart.sources.scratch import ScratchWorkspace, materialize


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of `docs` and run `find_contamination_in_index` on it."""
    with ScratchWorkspace(docs.sparkSession, "index") as workspace:
        index = PositionalIndex.build(docs, workspace.path("postings"))
        return find_contamination_in_index(index, benchmark_df, window, slop)


def find_contamination_in_index(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report each indexed row's overlap with `benchmark_df`, which has `item_id` and `text`.

    Searches for every n-gram of `window` words in each item; shorter items are matched in full.
    A match may have up to `slop` intervening words. The result has the row's `doc_id`, `key`,
    `n_words`, `n_hit` (matched words, counting overlaps once), the sorted matching `item_ids`,
    and a `contaminated` flag.

    Null texts have no words and never match. Duplicate items are reported once. Items with a null
    ID produce hits but are omitted from `item_ids`. Duplicate documents and documents with null
    IDs each get their own row. An empty benchmark flags nothing.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop not negative")
    with ScratchWorkspace(benchmark_df.sparkSession, "decontamination") as workspace:
        ngrams_df = _extract_ngrams(benchmark_df, window)
        distinct_df = ngrams_df.select("words").distinct()
        phrases_df = workspace.table(
            distinct_df.withColumn("phrase", F.monotonically_increasing_id()), "ids"
        )
        items_df = workspace.table(
            ngrams_df.join(phrases_df, "words").select("phrase", "item_id"), "items"
        )
        hits_df = _aggregate_hits(index.search(phrases_df, slop), items_df)
        report_df = index.documents().join(hits_df, "doc", "left")
        report_df = report_df.select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            "key",
        )
        return materialize(report_df, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    report_df = find_contamination(docs, benchmark_df, window, slop)
    return anti_join_keys(docs, report_df.filter("contaminated"))


def _aggregate_hits(matches_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compute `n_hit` and `item_ids` for each matched `doc`.

    Positions and items are unioned rather than joined to avoid fan-out: n-grams from a
    benchmark's shared instruction prefix can belong to thousands of items.
    """
    positions_df = matches_df.select("doc", F.explode("positions").alias("position"))
    matched_items_df = (
        matches_df.select("doc", "phrase")
        .distinct()
        .join(broadcast_if_small(items_df), "phrase")
    )
    return (
        positions_df.unionByName(
            matched_items_df.drop("phrase"), allowMissingColumns=True
        )
        .groupBy("doc")
        .agg(
            F.size(F.collect_set("position")).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _extract_ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return the distinct pairs of `item_id` and n-gram (`words`)."""
    words = with_pushdown_barrier(tokenize_for_index(text_column(benchmark_df))).alias(
        "words"
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    return (
        benchmark_df.select("item_id", words)
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("words"))
        .distinct()
    )
