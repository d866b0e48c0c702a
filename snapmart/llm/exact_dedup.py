"""Exact deduplication of Parquet documents using stateful Structured Streaming.

State is keyed by text digest and stored in RocksDB with no expiry, so duplicates are detected no
matter how late they arrive. It holds no text, only the group size, the id of the retained row, and
locators (file path and row index). When a digest matches an earlier one, both texts are read back
by locator and compared in full, so groups are exact even with hash collisions.

Only digests and the texts of matching rows are shuffled. Duplicates are counted map-side and joined
to their group with a salted join, so a single text can make up any fraction of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapmart.llm.corpus import ascii_lower, doc_id_column, text_column
from snapmart.operators.skew import (
    broadcast_if_small,
    salted_join,
    collect_salts,
    add_salt,
)
from snapmart.sources.files import Files
from snapmart.sources.inbox import create_file_stream_reader
from snapmart.sources.scratch import ScratchWorkspace, new_scratch_path

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state partition preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_VERDICTS_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, digest binary"
)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class IncrementalDeduplicator:
    """Incrementally find duplicate documents in `source`, persisting state in `folder`.

    `source` is a Parquet file or an append-only directory. Texts are duplicates if they are
    identical after ASCII lowercasing; null is treated as empty. Each group keeps the row with the
    largest `doc_id`, with null ids ranked lowest. Identical rows are treated like any other
    duplicates: all are counted, and the last one in storage order is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = folder
        self._files = Files(spark, folder)
        self._digest = digest

    def catch_up(self, files_per_batch: int = 512) -> None:
        """Process files added since the last call, resuming that call if it was interrupted.

        One streaming query hashes the texts, and a second runs the stateful aggregation on the
        digests. Matches from all batches are then verified in one pass: their first occurrences are
        spread across the corpus, so verifying per batch would rescan it for every batch.
        """
        source_df = self._spark.read.parquet(self._source).select("doc_id", "text")
        is_file = Files(self._spark, self._source).is_file(self._source)
        texts = (
            create_file_stream_reader(self._spark, source_df.schema)
            .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
            .parquet(_to_exact_glob(self._source) if is_file else self._source)
        )
        digest = self._digest(ascii_lower(text_column(texts))).alias("digest")
        digests = texts.select(digest, doc_id_column(texts), _row_locator(texts))
        path = f"{self._folder}/digests"
        self._run(digests.writeStream.format("parquet").option("path", path), "digests")

        reader = create_file_stream_reader(self._spark, digests.schema)
        changes = _changes(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        )
        with _temporary_conf(self._spark, _ROCKSDB_STATE_CONF):
            self._run(
                changes.writeStream.outputMode("update").foreachBatch(self._record),
                "groups",
            )
        if unverified_batches := range(
            self._batches("checked"), self._batches("changes")
        ):
            self._check_hits(unverified_batches)

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each ingested row.

        Rows from an interrupted `catch_up` are included only after a later call completes.
        """
        verified_batches = range(self._batches("checked"))
        if not verified_batches:
            return self._spark.createDataFrame([], _VERDICTS_SCHEMA)
        input_rows, states = _split_arrivals_and_states(
            self._table("changes", verified_batches)
        )
        collisions = self._table("collisions", verified_batches)
        latest_states = states.groupBy("digest").agg(
            F.max("keeper").alias("keeper"),
            F.max("group_size").alias("group_size"),
            collect_salts(),
        )
        collision_free_groups = latest_states.join(collisions, "digest", "left_anti")
        grouped_rows = salted_join(input_rows, collision_free_groups, ["digest"])
        return grouped_rows.unionByName(
            _resolve_hash_collisions(input_rows, collisions)
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
        )

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", f"{self._folder}/progress/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def _batches(self, name: str) -> int:
        """Return the next batch id for the subdirectory `name`, or 0 if it has no batches."""
        batch_ids = self._files.partition_values(f"{self._folder}/{name}", "batch=")
        return max(map(int, batch_ids), default=-1) + 1

    def _table(self, name: str, batch_ids: range) -> DataFrame:
        df = self._spark.read.parquet(f"{self._folder}/{name}")
        return df.filter(F.col("batch").between(batch_ids[0], batch_ids[-1])).drop(
            "batch"
        )

    def _record(self, changes: DataFrame, batch: int) -> None:
        """Write a micro-batch idempotently: a replay overwrites the earlier attempt."""
        changes.write.mode("overwrite").parquet(f"{self._folder}/changes/batch={batch}")

    def _check_hits(self, batch_ids: range) -> None:
        """Write any hash collisions in `batch_ids`, and only then mark the batches as checked."""
        input_rows, states = _split_arrivals_and_states(
            self._table("changes", batch_ids)
        )
        groups = states.filter(F.col("group_size") > 1).groupBy("digest")
        originals = groups.agg(
            F.min("first").locator.alias("original"), collect_salts()
        )
        matches = (
            salted_join(input_rows, originals, ["digest"])
            .select("digest", "locator", "original")
            .filter(F.col("locator") != F.col("original"))
        )
        with ScratchWorkspace(self._spark, "hits") as work:
            writer = _differing(work.table(matches, "hits"), work).write.mode(
                "overwrite"
            )
            writer.parquet(f"{self._folder}/collisions/batch={batch_ids[0]}")
        self._files.write_json(f"{self._folder}/checked/batch={batch_ids[-1]}", {})


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `IncrementalDeduplicator.verdicts` for a DataFrame; empty input yields no rows."""
    spark = documents.sparkSession
    folder = new_scratch_path(spark, "duplicates")
    documents.select(doc_id_column(documents), text_column(documents)).write.parquet(
        f"{folder}/documents"
    )
    deduplicator = IncrementalDeduplicator(spark, f"{folder}/documents", folder)
    deduplicator.catch_up()
    return deduplicator.verdicts()


def _row_locator(rows: DataFrame) -> Column:
    meta = rows.metadataColumn("_metadata")
    return F.struct(meta.file_path.alias("file"), meta.row_index.alias("row")).alias(
        "locator"
    )


def _changes(input_rows: DataFrame) -> DataFrame:
    """Union each micro-batch's input rows with the updated state of their digests."""
    input_rows = add_salt(input_rows, "locator")
    timestamped_rows = input_rows.withColumn("seen_at", F.current_timestamp())
    states = timestamped_rows.groupBy("digest").agg(
        F.min(F.struct("seen_at", "locator")).alias("first"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("group_size"),
        collect_salts(),
    )
    return input_rows.unionByName(states, allowMissingColumns=True)


def _split_arrivals_and_states(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_state = F.col("group_size").isNotNull()
    return (
        changes.filter(~is_state).drop("first", "keeper", "group_size"),
        changes.filter(is_state).drop("doc_id", "locator"),
    )


def _differing(matches: DataFrame, work: ScratchWorkspace) -> DataFrame:
    """Return the matches whose text differs from their digest's first row, including that text."""
    locators = matches.select(
        F.explode(F.array("locator", "original")).alias("locator")
    )
    texts = work.table(_fetch(locators, work), "texts")
    matches = add_salt(matches, "locator")
    originals = matches.groupBy("original").agg(collect_salts())
    originals = originals.join(texts.toDF("original", "original_text"), "original")
    return (
        salted_join(matches.join(texts, "locator"), originals, ["original"])
        .filter(F.col("text") != F.col("original_text"))
        .select("digest", "locator", "text")
    )


def _fetch(locators: DataFrame, work: ScratchWorkspace) -> DataFrame:
    """Read the normalised `text` for each distinct `locator`, scanning only the referenced files.

    The requested rows are encoded as bitmaps, one bit per row, to keep them small for broadcasting.
    """
    files = [row.file for row in locators.select("locator.file").distinct().collect()]
    if not files:
        return locators.withColumn("text", F.lit(""))
    page = F.xxhash64("locator.file", F.shiftright("locator.row", 6))
    row_mask = F.expr("shiftleft(1L, int(locator.row % 64))")
    bitmaps = locators.groupBy(page.alias("page")).agg(F.bit_or(row_mask).alias("bits"))
    is_requested = (page == F.col("page")) & (row_mask.bitwiseAND(F.col("bits")) != 0)
    source_df = locators.sparkSession.read.parquet(
        *(_escape_glob(unquote(file)) for file in files)
    )
    return (
        source_df.select(_row_locator(source_df), text_column(source_df))
        .join(
            broadcast_if_small(work.table(bitmaps, "marks")), is_requested, "left_semi"
        )
        .withColumn("text", ascii_lower(F.col("text")))
    )


def _resolve_hash_collisions(input_rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by their full text."""
    rows = (
        input_rows.join(collisions, "digest", "left_semi")
        .join(collisions, ["digest", "locator"], "left")
        .withColumn("variant", F.struct("text"))
    )
    groups = rows.groupBy("digest", "variant").agg(
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("group_size"),
        collect_salts(),
    )
    return salted_join(rows, groups, ["digest", "variant"]).drop("text", "variant")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_exact_glob(path: str) -> str:
    """Return a glob matching only `path`. A file stream accepts a single file only as a glob."""
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}"


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
