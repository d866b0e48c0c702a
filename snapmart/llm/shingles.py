"""Build sets of hashed word shingles and a global ordering that puts rare shingles first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from snapmart.llm.arrays import run_start_mask, split_words, iter_text_chunks

FREQUENT_GRADE = 255

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTER_SLICES = 64
_FREQUENT_EXCESS = 1024
_EXACT_GRADES = 128


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words produces one shingle, and a text with no words produces none.
    """
    for chunk in iter_text_chunks(texts):
        words = split_words(pc.ascii_lower(chunk))
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        for start, end in pairwise(words.bounds.tolist()):
            shingles = _hash_shingles(
                hashes[words.codes[start:end]], min(width, end - start)
            )
            shingles.sort()
            yield shingles[run_start_mask(shingles)]


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    shingles = words[: len(words) - width + 1].copy()
    for offset in range(1, width):
        shingles ^= shingles >> np.uint64(29)
        shingles *= _HASH_MULTIPLIER
        shingles += words[offset : offset + len(shingles)]
    return shingles


def compute_frequency_grades(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Return a one-byte grade (quantised document frequency) for each of `2 ** bits` hash buckets.

    Every shingle of every text is counted in a fixed-size counter array. Buckets far above the
    typical count get `FREQUENT_GRADE`, which bounds the document frequency of all other shingles.
    Grades affect only the performance of a join, never its result.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                counters[_bucket_indices(shingles, len(counters))] += 1
        for slice_id, counts in enumerate(np.split(counters, _COUNTER_SLICES)):
            if counts.any():
                yield _compress_counters(slice_id, counts)

    schema = "slice long, counters binary"
    partial_counts = texts.select("text").mapInArrow(count_shingles, schema)
    counts_by_slice = partial_counts.repartition("slice").sortWithinPartitions("slice")
    counters = np.zeros((_COUNTER_SLICES, (1 << bits) // _COUNTER_SLICES), np.uint32)
    for slice_id, packed in counts_by_slice.mapInArrow(
        _merge_counters, schema
    ).collect():
        counters[slice_id] = _decompress_counters(packed)
    return _quantize_counts(counters)


def sort_by_frequency(
    shingles: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, int]:
    """Stably reorder sorted `shingles` by grade and count those below `FREQUENT_GRADE`."""
    shingle_grades = grades[_bucket_indices(shingles, len(grades))]
    return shingles[shingle_grades.argsort(kind="stable")], np.count_nonzero(
        shingle_grades < FREQUENT_GRADE
    )


def _bucket_indices(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return shingles.view(np.int64) & (num_buckets - 1)


def _compress_counters(slice_id: int, counters: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": [slice_id], "counters": [zstandard.compress(counters, 1)]}
    )


def _decompress_counters(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint32)


def _merge_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["slice"].to_pylist(), batch["counters"])
    )
    for slice_id, group in groupby(rows, key=lambda row: row[0]):
        total = sum(
            _decompress_counters(packed.as_py()).astype(np.int64) for _, packed in group
        )
        yield _compress_counters(
            slice_id, total.clip(max=np.iinfo(np.uint32).max).astype(np.uint32)
        )


def _quantize_counts(counters: np.ndarray) -> np.ndarray:
    """Map counts to grades that are exact near the minimum count and coarser for higher counts."""
    min_count = int(counters.min())
    frequent_threshold = (
        np.quantile(counters, 0.9, method="lower") - min_count + _FREQUENT_EXCESS
    )
    breakpoints = [0, _EXACT_GRADES, frequent_threshold], [
        0,
        _EXACT_GRADES,
        FREQUENT_GRADE,
    ]
    return np.concatenate(
        [
            np.interp(counts - min_count, *breakpoints).astype(np.uint8)
            for counts in counters
        ]
    )
