"""Deduplicate passages across documents using pairwise line alignment.

Each document is reduced to an outline: a hash and a word count per line. A document is paired with
every earlier text that shares a rare line with it. Common lines can match by chance, so they only
produce a candidate pair as part of an exact copy or a long passage (which may start and end
mid-line), and only with the first document containing it. This keeps the pair count linear rather
than quadratic in the number of documents sharing a passage. Each pair of outlines is aligned with
patience diff, and matching blocks are removed from the later document regardless of length, except
for short fragments made up only of common lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.llm.corpus import (
    doc_key_column,
    text_column,
    use_small_batches,
    word_count,
)
from snapmart.llm.patience import find_common_blocks
from snapmart.operators.skew import salted_join, collect_salts, add_salt
from snapmart.sources.scratch import ScratchWorkspace, materialize

MIN_WORDS = 25
MAX_RARE_LINE_TEXTS = 5


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_rare_texts: int = MAX_RARE_LINE_TEXTS,
) -> DataFrame:
    """Remove the blocks found by `find_repeated_blocks` from each document.

    Returns one row per input row, including duplicates, with `doc_id`, the remaining `text`,
    `n_lines`, `n_lines_removed` and `copied_from` (the ids of the documents where the removed lines
    first appeared). Text is unchanged if no lines are removed and empty if all are; null stays
    null. Null and empty texts have zero lines.
    """
    removals = (
        find_repeated_blocks(documents, min_words, max_rare_texts)
        .withColumn("line", F.explode(F.sequence("first_line", "last_line")))
        .groupBy("key")
        .agg(
            F.collect_set("line").alias("removed"),
            F.sort_array(F.collect_set("earlier.doc_id")).alias("copied_from"),
        )
    )
    keyed_docs = documents.select(
        doc_key_column(documents), documents["text"].cast("string").alias("text")
    )
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    remaining_text = F.array_join(
        F.transform(remaining_indices, lambda line: F.get("lines", line)), "\n"
    )
    # Removals scale with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
    return (
        keyed_docs.join(removals.hint("shuffle_hash"), "key", "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "key.doc_id",
            F.when(F.col("removed").isNull(), F.col("text"))
            .otherwise(remaining_text)
            .alias("text"),
            F.when(F.col("text") != "", F.size("lines")).otherwise(0).alias("n_lines"),
            F.size(F.coalesce("removed", F.array())).alias("n_lines_removed"),
            F.coalesce("copied_from", F.array()).alias("copied_from"),
        )
    )


def find_repeated_blocks(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_rare_texts: int = MAX_RARE_LINE_TEXTS,
) -> DataFrame:
    """Find blocks of whole lines that are duplicated from an earlier document.

    A block of any length qualifies if it spans both texts entirely or contains a rare line: one
    found in at most `max_rare_texts` distinct texts. Any other block consists of common lines, such
    as a footer. It qualifies if it has at least `min_words` words, or if a window of that many
    words starting or ending with one of its lines is duplicated, even if the window covers other
    lines only partially. A block is omitted if even earlier documents cover all of its lines.

    Returns one row per block: the document's `key`, the `earlier` document's key, and zero-based
    `first_line` and `last_line`. Lines are trimmed and compared by 64-bit hash; blank lines do not
    split a block. Documents are ordered by `doc_id`, nulls last, with ties broken by text hash.
    Rows with the same id and text are treated as one document.
    """
    if min_words < 1 or max_rare_texts < 1:
        raise ValueError("min_words and rare_texts must be positive")
    use_small_batches(documents.sparkSession)
    outline = F.transform(F.split(text_column(documents), "\n"), _summarize_line).alias(
        "outline"
    )
    with ScratchWorkspace(documents.sparkSession, "alignment") as workspace:
        outlines = documents.select(doc_key_column(documents), outline).dropDuplicates(
            ["key"]
        )
        outlines = outlines.withColumn(
            "content", F.xxhash64(_non_blank_lines("outline").hash)
        )
        outlines = workspace.table(outlines, "outlines")
        shared_lines = workspace.table(_find_shared_lines(outlines), "lines")
        shared_runs = workspace.table(
            _find_shared_runs(shared_lines, min_words), "stretches"
        )
        window_hashes = F.inline(_make_window_hasher(min_words)(text_column(documents)))
        windows = workspace.table(
            documents.select(doc_key_column(documents), window_hashes), "windows"
        )
        line_candidates = _find_rare_line_candidates(
            shared_lines, max_rare_texts
        ).union(_find_window_candidates(windows))
        pairs = (
            _find_run_candidates(shared_runs)
            .union(_find_exact_copy_candidates(outlines))
            .unionByName(line_candidates, allowMissingColumns=True)
            .groupBy("key", "earlier")
            .agg(F.collect_set("place").alias("copied"))
        )
        pairs = workspace.table(add_salt(pairs, "key"), "pairs")
        source_outlines = outlines.select(
            F.col("key").alias("earlier"), F.col("outline").alias("theirs")
        )
        source_outlines = (
            pairs.groupBy("earlier")
            .agg(collect_salts())
            .join(source_outlines, "earlier")
        )
        source_hashes = _non_blank_lines("theirs").hash
        blocks = _make_aligner(min_words)(
            "outline.hash", "outline.words", source_hashes, "copied"
        )
        paired_outlines = salted_join(
            pairs.join(outlines, "key"), source_outlines, ["earlier"]
        )
        return materialize(
            _keep_earliest_source_blocks(
                paired_outlines.select("key", "earlier", F.inline(blocks))
            ),
            "blocks",
        )


def _summarize_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.struct(F.xxhash64(trimmed).alias("hash"), word_count(line).alias("words"))


def _non_blank_lines(outline_col: str) -> Column:
    return F.filter(outline_col, lambda line: line.words > 0)


def _find_shared_lines(outlines: DataFrame) -> DataFrame:
    """Return each occurrence of a repeated line with its `uses`, `texts` and earliest document."""
    exploded_lines = F.posexplode(_non_blank_lines("outline")).alias("place", "line")
    lines = outlines.select("key", "content", exploded_lines)
    lines = add_salt(lines.select("key", "content", "place", "line.*"), "key", "place")
    distinct_text_count = F.count_distinct("content").alias("texts")
    line_stats = (
        lines.groupBy("hash")
        .agg(
            F.count("*").alias("uses"),
            distinct_text_count,
            F.min("key").alias("earlier"),
            collect_salts(),
        )
        .filter(F.col("uses") > 1)
    )
    return salted_join(lines, line_stats, ["hash"])


def _find_shared_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Find the shortest shared-line runs reaching `min_words` that start or end at each line."""
    doc_window = Window.partitionBy("key").orderBy("place")
    run_window = Window.partitionBy("key", "run")
    forward_frame = run_window.orderBy(F.col("end") - F.col("words")).rangeBetween(
        0, min_words - 1
    )
    backward_frame = run_window.orderBy("end").rangeBetween(1 - min_words, 0)

    def summarize_run(frame: WindowSpec) -> Column:
        return F.struct(
            F.sum("words").over(frame).alias("words"),
            F.collect_list("hash").over(frame).alias("hashes"),
            F.min(F.struct("uses", "earlier")).over(frame).alias("rarest"),
        )

    return (
        lines.withColumn("run", F.col("place") - F.row_number().over(doc_window))
        .withColumn("end", F.sum("words").over(doc_window))
        .select(
            "key",
            F.array_distinct(
                F.array(summarize_run(forward_frame), summarize_run(backward_frame))
            ).alias("both"),
        )
        .select("key", F.inline("both"))
        .filter(F.col("words") >= min_words)
    )


def _find_rare_line_candidates(lines: DataFrame, max_rare_texts: int) -> DataFrame:
    """Pair each document's `key` with every `earlier` text sharing its rare line at `place`."""
    rare_lines = add_salt(
        lines.filter(F.col("texts").between(2, max_rare_texts)), "key"
    )
    docs_by_line = (
        rare_lines.groupBy("hash", "content")
        .agg(F.min("key").alias("first"), collect_salts())
        .groupBy("hash")
        .agg(F.collect_list("first").alias("holders"), collect_salts())
    )
    return (
        salted_join(rare_lines, docs_by_line, ["hash"])
        .select("key", F.explode("holders").alias("earlier"), "place")
        .filter(F.col("earlier") < F.col("key"))
    )


def _make_window_hasher(min_words: int):
    window_type = pa.struct([("place", pa.int32()), ("window", pa.int64())])

    @F.arrow_udf("array<struct<place: int, window: long>>")
    def hash_windows_udf(texts: pa.Array) -> pa.Array:
        window_hashes = [
            list(_hash_windows(text.as_py(), min_words))
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(window_hashes, pa.list_(window_type))

    return hash_windows_udf


def _hash_windows(text: bytes, min_words: int) -> Iterator[tuple[int, int]]:
    """Yield (position, hash) for each short line and the `min_words` windows it starts or ends."""
    words, end = text.split(), 0
    for position, line in enumerate(filter(None, map(bytes.strip, text.split(b"\n")))):
        start, end = end, end + len(line.split())
        if end - start >= min_words:
            continue
        for direction, window_start in enumerate((start, end - min_words)):
            if 0 <= window_start <= len(words) - min_words:
                window = b" ".join(
                    [line, *words[window_start : window_start + min_words]]
                )
                yield position, xxhash.xxh64_intdigest(window, direction) - (1 << 63)


def _find_window_candidates(windows: DataFrame) -> DataFrame:
    """Pair each `key` with the first `earlier` document sharing a window of the line at `place`."""
    windows = add_salt(windows, "key", "place")
    first_occurrences = (
        windows.groupBy("window")
        .agg(F.count("*").alias("uses"), F.min("key").alias("earlier"), collect_salts())
        .filter(F.col("uses") > 1)
    )
    return (
        salted_join(windows, first_occurrences, ["window"])
        .select("key", "earlier", "place")
        .filter(F.col("earlier") != F.col("key"))
    )


def _find_exact_copy_candidates(outlines: DataFrame) -> DataFrame:
    """Pair each duplicate's `key` with the first `earlier` document that has identical lines."""
    non_empty_docs = add_salt(
        outlines.filter(F.size(_non_blank_lines("outline")) > 0), "key"
    )
    first_occurrences = non_empty_docs.groupBy("content").agg(
        F.min("key").alias("earlier"), collect_salts()
    )
    return (
        salted_join(non_empty_docs, first_occurrences, ["content"])
        .select("key", "earlier")
        .filter(F.col("earlier") != F.col("key"))
    )


def _find_run_candidates(runs: DataFrame) -> DataFrame:
    """Pair each document's `key` with the `earlier` documents where its runs first appeared."""
    has_known_source = (F.col("rarest.uses") == 2) | (F.size("hashes") == 1)
    unresolved_runs = add_salt(runs.filter(~has_known_source), "key").withColumn(
        "hash", F.xxhash64("hashes")
    )
    first_occurrences = unresolved_runs.groupBy("hash").agg(
        F.min("key").alias("earlier"), collect_salts()
    )
    return (
        runs.filter(has_known_source)
        .select("key", "rarest.earlier")
        .union(
            salted_join(unresolved_runs, first_occurrences, ["hash"]).select(
                "key", "earlier"
            )
        )
        .filter(F.col("earlier") != F.col("key"))
    )


def _make_aligner(min_words: int):
    block_type = pa.struct([("first_line", pa.int32()), ("last_line", pa.int32())])

    @F.arrow_udf("array<struct<first_line: int, last_line: int>>")
    def find_copied_blocks_udf(
        hashes: pa.Array,
        word_counts: pa.Array,
        source_hashes: pa.Array,
        copied_positions: pa.Array,
    ) -> pa.Array:
        blocks = [
            list(
                _find_copied_blocks(
                    *(cell.values.to_numpy() for cell in row), min_words
                )
            )
            for row in zip(hashes, word_counts, source_hashes, copied_positions)
        ]
        return pa.array(blocks, pa.list_(block_type))

    return find_copied_blocks_udf


def _find_copied_blocks(
    hashes: np.ndarray,
    word_counts: np.ndarray,
    source_hashes: np.ndarray,
    copied_positions: np.ndarray,
    min_words: int,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line of each qualifying block shared with the source document.

    A block qualifies if it spans both texts, reaches `min_words` or contains one of
    `copied_positions`. A diff only matches blocks that are in the same order on both sides, so
    unmatched ranges are realigned to find passages that were moved or quoted twice.
    """
    line_numbers = np.flatnonzero(word_counts)
    lines = hashes[line_numbers].tolist()
    line_sizes = word_counts[line_numbers].tolist()
    source_lines = source_hashes.tolist()
    if lines == source_lines:
        yield int(line_numbers[0]), int(line_numbers[-1])
        return
    source_line_set = set(source_lines)
    shared_sizes = [
        size * (line in source_line_set) for line, size in zip(lines, line_sizes)
    ]
    shared_positions = {
        position for position in copied_positions.tolist() if shared_sizes[position]
    }
    unmatched_ranges = [(0, len(lines))]
    while unmatched_ranges:
        offset, end = unmatched_ranges.pop()
        if (
            shared_positions.isdisjoint(range(offset, end))
            and sum(shared_sizes[offset:end]) < min_words
        ):
            continue
        cursor = offset
        for start, _, length in find_common_blocks(lines[offset:end], source_lines):
            unmatched_ranges.append((cursor, offset + start))
            cursor = offset + start + length
            meets_min_words = sum(line_sizes[offset + start : cursor]) >= min_words
            if meets_min_words or not shared_positions.isdisjoint(
                range(offset + start, cursor)
            ):
                yield int(line_numbers[offset + start]), int(line_numbers[cursor - 1])
        unmatched_ranges.append((cursor, end))


def _keep_earliest_source_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the blocks that reference the earliest source of at least one of their lines."""
    return (
        blocks.withColumn("line", F.explode(F.sequence("first_line", "last_line")))
        .groupBy("key", "line")
        .agg(F.min(F.struct("earlier", "first_line", "last_line")).alias("block"))
        .select("key", "block.*")
        .distinct()
    )
