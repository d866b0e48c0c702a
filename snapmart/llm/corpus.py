"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.operators.skew import broadcast_if_small

KEY_TYPE = "struct<anonymous: boolean, doc_id: long, text_hash: long>"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_RANGE = 1 << 40
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents it allocates buffers of hundreds of megabytes
    in both the JVM and Python, which the executor retains during later stages.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def text_column(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")


def doc_key_column(docs: DataFrame) -> Column:
    """Build a composite key of ID and text hash to distinguish rows with duplicate or null IDs.

    Keys sort by ID, nulls last. Rows with the same ID and text share a key.
    """
    return F.struct(
        docs["doc_id"].isNull().alias("anonymous"),
        doc_id_column(docs),
        F.xxhash64(text_column(docs)).alias("text_hash"),
    ).alias("key")


def semi_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is in the materialized table `keys_df`."""
    return _filter_by_keys(docs, keys_df, "left_semi")


def anti_join_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is not in the materialized table `keys_df`."""
    return _filter_by_keys(docs, keys_df, "left_anti")


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, join_type: str) -> DataFrame:
    keys_df = broadcast_if_small(keys_df.select("key"))
    return docs.join(keys_df, doc_key_column(docs) == keys_df["key"], join_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN))


def stratified_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows, split evenly by `label`, but always at least one per label.

    Sampling uses a hash of `doc_id`, so the result is independent of partitioning. Only slightly
    more rows than needed are shuffled. Labels must not be null.
    """
    counts = dict(df.groupBy("label").count().collect())
    if not counts:
        return df
    quota = max(1, limit // len(counts))
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([(1.2 * quota + 30) / count for count in counts.values()]),
    )
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, F.xxhash64(*df.columns))
    )
    return (
        df.filter(sample_key < fractions[F.col("label")])
        .withColumn("turn", row_num)
        .filter(F.col("turn") <= quota)
        .drop("turn")
    )
