"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: each task converts an even share of the documents into
postings and writes them sorted by term. Postings are therefore never shuffled during the build, and
a frequent word's posting list is spread across all files. A search first intersects the posting
lists of each phrase's two rarest words, shifted by their offsets in the phrase. The remaining words
are only checked at the resulting candidate positions.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
Terms are 64-bit hashes of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.corpus import ascii_lower, doc_key_column, text_column
from snapmart.operators.skew import broadcast_if_small
from snapmart.sources.scratch import ScratchWorkspace, materialize

# List separators individually: Java regex uses a lookup table for those but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_END_OF_DOCUMENT = ""


def tokenize_for_index(text: Column) -> Column:
    """Split `text` into the normalized words used by the index."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


class PositionalIndex:
    """A positional index stored at `path`, reusable across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._stored = spark.read.parquet(path)
        self._postings = self._stored.select("term", "doc", "position")

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every row and write the index to `path`. Null text has no words.

        Each row gets a surrogate id, `doc`, so null and duplicate ids are safe. An end-of-document
        posting maps it to the row's key. The same task writes that posting, so the mapping stays
        consistent across task retries.
        """
        # Postings are ten times the size of their text, so sorting whole input files would spill.
        rebalanced = documents.select(
            doc_key_column(documents), text_column(documents)
        ).hint("rebalance", "key")
        words = F.array_append(
            tokenize_for_index(F.col("text")), _END_OF_DOCUMENT
        ).alias("words")
        (
            rebalanced.select(
                F.monotonically_increasing_id().alias("doc"), "key", words
            )
            .select("doc", "key", F.posexplode("words").alias("position", "word"))
            .select(
                F.xxhash64("word").alias("term"),
                "doc",
                "position",
                F.when(F.col("word") == _END_OF_DOCUMENT, F.col("key")).alias("key"),
            )
            .sortWithinPartitions("term")
            .write.parquet(path, compression="zstd")
        )
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the surrogate id `doc`, the `key` and `n_words` for each indexed row."""
        end_markers = self._stored.filter(
            F.col("term") == F.xxhash64(F.lit(_END_OF_DOCUMENT))
        )
        return end_markers.select(
            "doc", "key", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, each given as a unique `phrase` id and its `words`.

        A phrase matches where its words appear in order with at most `slop` intervening words in
        total. Returns one row per `phrase`, `doc` and `start`, with the earliest `positions` of the
        words and `gaps`, the number of intervening words (0 for an exact match).
        """
        words = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        terms = words.select("phrase", "offset", F.xxhash64("word").alias("term"))
        with ScratchWorkspace(self._spark, "search") as workspace:
            vocabulary = workspace.table(terms.select("term").distinct(), "vocabulary")
            query_postings = self._postings.join(
                broadcast_if_small(vocabulary), "term", "left_semi"
            )
            plans = workspace.table(
                _sort_terms_by_frequency(terms, query_postings), "plans"
            )
            candidates = workspace.table(
                _intersect_postings(plans, self._postings, slop, workspace),
                "candidates",
            )
            return materialize(
                _verify_candidates(candidates, plans, query_postings, slop, workspace),
                "matches",
            )


def _sort_terms_by_frequency(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Sort each phrase's `terms` by ascending corpus frequency; drop phrases with unseen terms."""
    return (
        terms.join(postings.groupBy("term").count(), "term", "left")
        .groupBy("phrase")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                "terms"
            )
        )
        .filter(F.col("terms")[0]["count"].isNotNull())
    )


def _intersect_postings(
    plans: DataFrame, postings: DataFrame, slop: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Intersect the two rarest terms' posting lists into (`phrase`, `doc`, `start`) candidates."""
    is_single_word = (F.size("terms") == 1).alias("only_word")
    probes = plans.select("phrase", is_single_word, F.inline(F.slice("terms", 1, 2)))
    probes = broadcast_if_small(
        workspace.table(_explode_term_offsets(probes, slop), "probes")
    )
    start = (F.col("position") - F.col("distance")).alias("start")
    return (
        postings.join(probes, "term")
        .groupBy("phrase", "only_word", "doc", start)
        .agg((F.min("offset") < F.max("offset")).alias("in_both"))
        .filter((F.col("in_both") | F.col("only_word")) & (F.col("start") >= 0))
        .select("phrase", "doc", "start")
    )


def _verify_candidates(
    candidates: DataFrame,
    plans: DataFrame,
    postings: DataFrame,
    slop: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Keep the candidates where all of the phrase's words appear in order."""
    candidate_docs = broadcast_if_small(
        workspace.table(candidates.select("doc").distinct(), "suspects")
    )
    expected_terms = candidates.join(broadcast_if_small(plans), "phrase").select(
        "phrase", "doc", "start", F.size("terms").alias("length"), F.inline("terms")
    )
    term_matches = F.sort_array(F.collect_list(F.struct("offset", "position")))
    first_position = F.get("positions", 0)
    last_position = F.get("positions", F.col("length") - 1)
    return (
        _explode_term_offsets(expected_terms, slop)
        .withColumn("position", F.col("start") + F.col("distance"))
        .join(
            postings.join(candidate_docs, "doc", "left_semi"),
            ["doc", "position", "term"],
        )
        .groupBy("phrase", "doc", "start", "length")
        .agg(_earliest_ordered_positions(term_matches).alias("positions"))
        .filter(last_position.isNotNull())
        .withColumn("gaps", last_position - first_position + 1 - F.col("length"))
        .drop("length")
    )


def _explode_term_offsets(terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per allowed `distance` from the start of its phrase."""
    max_distance = F.when(F.col("offset") > 0, F.col("offset") + slop).otherwise(0)
    return terms.drop("count").withColumn(
        "distance", F.explode(F.sequence("offset", max_distance))
    )


def _earliest_ordered_positions(term_matches: Column) -> Column:
    """Pick each word's first position after the previous word from sorted (offset, position) pairs."""

    def append_if_next(acc: Column, term_match: Column) -> Column:
        is_after_previous = term_match.position > F.coalesce(
            F.array_max(acc), F.lit(-1)
        )
        is_next = (term_match.offset == F.size(acc)) & is_after_previous
        return F.when(is_next, F.array_append(acc, term_match.position)).otherwise(acc)

    return F.aggregate(term_matches, F.array().cast("array<int>"), append_if_next)
