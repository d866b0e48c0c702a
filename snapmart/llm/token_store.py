"""Store token ids as one zstandard frame per document, all sharing one trained dictionary.

Short documents compress poorly on their own, and block compression prevents random access. A
shared dictionary keeps each document small and readable with a single seek. Directory layout:

    dictionary.zstd   the dictionary, trained on serialised id arrays
    shards/*.bin      the dictionary's SHA-256, then frames in ascending order of `doc_id`
    index/            Parquet: each document's shard, file, byte offset, length and token count
    manifest.json     the dictionary's hash and the token id dtype; written last

Each task writes its shard directly, under a unique file name. Only files referenced by the
committed index belong to the store, so failed or retried tasks cannot corrupt it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.arrays import chunk_by_size, iter_text_slices
from snapmart.llm.corpus import (
    stratified_sample,
    doc_id_column,
    doc_key_column,
    text_column,
    use_small_batches,
)
from snapmart.llm.tokenization import IdEncoder
from snapmart.sources.files import Files

_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, length long, n_tokens long, before long"
_SLICE_BYTES = 2048
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sample_documents: int = 4000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    sample_bytes: int = 8 << 20,
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write a new store at `path`.

    The dictionary is trained on at most `sample_bytes` bytes of ids, in slices of up to 2,048 bytes
    sampled from anywhere in at most `sample_documents` texts; it affects only the store's size.
    A null text is treated as empty and stored as just `end_id`. Rows are not deduplicated; ties on
    `doc_id` are broken by text hash, and null ids sort last. Empty input produces an empty store.
    """
    if sample_bytes < _SLICE_BYTES:
        raise ValueError(f"sample_bytes must be at least {_SLICE_BYTES}")
    spark = documents.sparkSession
    fs_client = Files(spark, path)
    if fs_client.exists(path):
        raise FileExistsError(path)
    path = fs_client.qualified(path)
    use_small_batches(spark)
    encoder = IdEncoder(spark.sparkContext, tokenizer_path, end_id)
    samples = _sample_slices(documents, encoder, sample_documents, sample_bytes)
    dictionary = _train_dictionary(samples, dictionary_bytes)
    filesystem, store_dir = _resolve_filesystem(path)
    filesystem.create_dir(f"{store_dir}/shards")
    with filesystem.open_output_stream(
        f"{store_dir}/dictionary.zstd", compression=None
    ) as file:
        file.write(dictionary)
    # Salt with the input partition id, the only value that can spread duplicates across shards.
    (
        documents.select(doc_key_column(documents), text_column(documents))
        .select("key.*", F.spark_partition_id().alias("origin"), "text")
        .repartitionByRange(F.asc_nulls_last("doc_id"), "text_hash", "origin")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "text_hash")
        .mapInArrow(
            lambda batches: _write_shard(batches, path, encoder, dictionary, level),
            _INDEX_SCHEMA,
        )
        .write.parquet(f"{path}/index")
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = {
        "dictionary_sha256": digest,
        "id_type": encoder.id_type,
        "end_id": end_id,
    }
    fs_client.write_json(f"{path}/manifest.json", manifest)
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a committed store. Rejects a dictionary or shard with a mismatched hash."""

    def __init__(self, spark: SparkSession, path: str):
        fs_client = Files(spark, path)
        self._spark = spark
        self._path = fs_client.qualified(path)
        self.manifest = fs_client.read_json(f"{path}/manifest.json")
        if self.manifest is None:
            raise FileNotFoundError(f"there is no finished token store at {path}")
        filesystem, store_dir = _resolve_filesystem(self._path)
        with filesystem.open_input_file(f"{store_dir}/dictionary.zstd") as file:
            self._dictionary = file.read()
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary at {path} is not the one the store was written with"
            )

    def index(self) -> DataFrame:
        """Return each document's id, `start` (global token offset), `n_tokens` and location."""
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._path}/index")
        shard_offset = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        start = (F.col("earlier") + F.col("before")).alias("start")
        return entries.join(
            shard_totals.select("shard", shard_offset.alias("earlier")), "shard"
        ).select("doc_id", start, "n_tokens", "file", "offset", "length")

    def read(self, entries: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read `doc_id`, `start` and `ids` for all documents, or for the given rows of `index()`.

        `ids` is an array or, if `packed` is set, a binary of little-endian 32-bit integers.
        """
        path = self._path
        dictionary = self._dictionary
        id_type = self.manifest["id_type"]
        arrow_type = pa.binary() if packed else pa.list_(pa.int32())

        def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for span in chunk_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_BATCH):
                    chunk = batch[span]
                    frames = _decompress_frames(chunk, path, dictionary)
                    ids = [
                        np.frombuffer(frame, id_type).astype("<i4") for frame in frames
                    ]
                    ids = pa.array(
                        [row.tobytes() for row in ids] if packed else ids, arrow_type
                    )
                    yield chunk.select(["doc_id", "start"]).append_column("ids", ids)

        # Index rows expand to far more data, so partitions must not be coalesced by size.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return (
            (self.index() if entries is None else entries)
            .repartitionByRange(num_partitions, "start")
            .sortWithinPartitions("start")
            .mapInArrow(read_frames, schema)
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _sample_slices(
    documents: DataFrame, encoder: IdEncoder, texts: int, max_bytes: int
) -> list[bytes]:
    """Tokenize sampled texts in full and select id slices in hash order, up to `max_bytes`."""

    def encode_and_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for span in iter_text_slices(batch["text"]):
                slices = [
                    [
                        ids[start : start + _SLICE_BYTES]
                        for start in range(0, len(ids), _SLICE_BYTES)
                    ]
                    for ids in encoder.encode(batch["text"][span])
                ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][span], "slices": slices}
                )

    candidates = documents.select(
        doc_id_column(documents), text_column(documents), F.lit(0).alias("label")
    )
    hash_window = Window.orderBy(F.xxhash64("doc_id", "place", "ids"), "ids")
    cumulative_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sampled_slices = (
        stratified_sample(candidates, texts)
        .mapInArrow(encode_and_slice, "doc_id long, slices array<binary>")
        .select("doc_id", F.posexplode("slices").alias("place", "ids"))
        .select(
            "ids", F.sum(F.octet_length("ids")).over(cumulative_window).alias("spent")
        )
        .filter(F.col("spent") <= max_bytes)
    )
    return sampled_slices.toArrow().sort_by("spent")["ids"].to_pylist()


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there is too little training data."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:size]


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    path: str,
    encoder: IdEncoder,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted documents to a new shard file and yield their index entries."""
    chunks = (
        batch[span]
        for batch in filter(len, batches)
        for span in iter_text_slices(batch["text"])
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"{shard_id:06d}-{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    filesystem, store_dir = _resolve_filesystem(path)
    with filesystem.open_output_stream(
        f"{store_dir}/shards/{filename}", compression=None
    ) as file:
        file.write(hashlib.sha256(dictionary).digest())
        ids_written, bytes_per_id = 0, np.dtype(encoder.id_type).itemsize
        for chunk in chain([first_chunk], chunks):
            serialised = encoder.encode(chunk["text"])
            frames = [compressor.compress(ids) for ids in serialised]
            lengths = np.array([len(frame) for frame in frames])
            token_counts = np.array([len(ids) for ids in serialised]) // bytes_per_id
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard_id, np.int32),
                    "file": pa.repeat(filename, len(chunk)),
                    "offset": file.tell() + np.cumsum(lengths) - lengths,
                    "length": lengths,
                    "n_tokens": token_counts,
                    "before": ids_written + np.cumsum(token_counts) - token_counts,
                }
            )
            file.write(b"".join(frames))
            ids_written += token_counts.sum()


def _decompress_frames(
    entries: pa.RecordBatch, path: str, dictionary: bytes
) -> Iterator[bytes]:
    filesystem, store_dir = _resolve_filesystem(path)
    expected_digest = hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    locations = zip(
        *(entries[column].to_pylist() for column in ("file", "offset", "length"))
    )
    for filename, frames in groupby(locations, key=lambda location: location[0]):
        with filesystem.open_input_file(f"{store_dir}/shards/{filename}") as file:
            if file.read(len(expected_digest)) != expected_digest:
                raise ValueError(
                    f"shard {filename} was written with another dictionary"
                )
            for run in _group_contiguous_frames(frames):
                start = run[0][0]
                data = file.read_at(sum(length for _, length in run), start)
                for offset, length in run:
                    yield decompressor.decompress(
                        data[offset - start : offset - start + length]
                    )


def _group_contiguous_frames(
    frames: Iterable[tuple[str, int, int]],
) -> list[list[tuple[int, int]]]:
    """Group `(offset, length)` pairs into contiguous runs that can each be fetched in one read."""
    runs: list[list[tuple[int, int]]] = []
    for _, offset, length in frames:
        if not runs or sum(runs[-1][-1]) != offset:
            runs.append([])
        runs[-1].append((offset, length))
    return runs
