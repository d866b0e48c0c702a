"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: sort each set with rare shingles first and index only a prefix, since the
   prefixes of similar sets must overlap. Identical sets are deduplicated.
2. Prune the posting lists block by block, using size and position filters. Sets with too few
   remaining entries cannot have a match, which eliminates most of the corpus.
3. Compare the sets that still share a posting list in full, computing each set's overlaps
   incrementally from those of the preceding similar set.
4. Merge the resulting edges into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import iter_text_slices, rebatch_by_group
from snapmart.llm.corpus import (
    KEY_TYPE,
    doc_key_column,
    text_column,
    use_small_batches,
    semi_join_keys,
    anti_join_keys,
)
from snapmart.llm.jaccard_cells import (
    TileComparator,
    connecting_links,
    counted_links,
    build_cell_members,
)
from snapmart.llm.set_relations import JaccardThreshold, find_candidate_entries
from snapmart.llm.shingles import (
    compute_frequency_grades,
    sort_by_frequency,
    shingle_sets,
)
from snapmart.operators.components import find_component_roots
from snapmart.operators.skew import salted_join, collect_salts, add_salt
from snapmart.sources.scratch import ScratchWorkspace, materialize

_PREFIXES_SCHEMA = (
    f"key {KEY_TYPE}, set_id binary, size long, rare array<long>, frequent array<long>"
)
_ENTRIES_SCHEMA = "shingle long, size long, position int, set_id binary"


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    tile_side: int = 512,
    frequency_bits: int = 23,
) -> DataFrame:
    """Link rows whose `width`-word shingle sets have a Jaccard similarity of at least `similarity`.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component, including its own), `key` and the key of its component's `first` row. `count_links`
    adds `n_links`, the number of other rows it is linked to, at the cost of comparing all
    near-duplicate pairs.

    A text with fewer than `width` words is a single shingle. A null text, or one without words, has
    no shingles and matches nothing. Identical rows are linked like any other duplicates. Null ids
    sort last. Shingles are compared by 64-bit hash. Empty input yields no rows.

    The remaining parameters only affect performance. A task compares about `tile_side` by
    `tile_side` sets at a time. Shingle frequencies are counted in `2 ** frequency_bits` buckets; a
    larger corpus needs more buckets to identify its rare shingles.
    """
    if width < 1:
        raise ValueError("width must be positive")
    spark = documents.sparkSession
    threshold = JaccardThreshold.of(similarity)
    use_small_batches(spark)
    texts = documents.select(doc_key_column(documents), text_column(documents))
    grades = spark.sparkContext.broadcast(
        compute_frequency_grades(texts, width, frequency_bits)
    )
    steps = _IndexSteps(width, threshold, grades)
    comparator = TileComparator(width, threshold, grades)
    with ScratchWorkspace(spark, "jaccard") as work:
        prefixes = work.table(
            texts.mapInArrow(steps.prefixes, _PREFIXES_SCHEMA), "prefixes"
        )
        doc_sets = add_salt(prefixes.select("key", "set_id", "size"), "key")
        sets = doc_sets.groupBy("set_id").agg(
            F.min("key").alias("key"), F.count("*").alias("copies"), collect_salts()
        )
        sets = work.table(sets, "sets")
        members = build_cell_members(
            work.table(_select_candidate_entries(prefixes, steps), "entries")
        )
        members = members.join(sets.select("set_id", "key", "copies"), "set_id").drop(
            "set_id"
        )
        members = work.table(members, "seats")
        candidates = semi_join_keys(documents, members)
        candidates = candidates.select(
            doc_key_column(candidates), text_column(candidates)
        ).dropDuplicates(["key"])
        find_edges = counted_links if count_links else connecting_links
        edges = find_edges(
            members, work.table(candidates, "texts"), comparator, tile_side, work
        )
        groups = _assign_groups(doc_sets, sets, edges)
        return materialize(
            groups if count_links else groups.drop("n_links"), "near-duplicates"
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each group found by `find_near_duplicate_groups`.

    All columns are preserved. Rows without words belong to no group and are always kept.
    """
    duplicate_keys = (
        find_near_duplicate_groups(documents, width, similarity)
        .filter(F.col("n_shingles") > 0)
        .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    duplicate_keys = materialize(duplicate_keys, "surplus")
    unique_rows = anti_join_keys(documents, duplicate_keys)
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_rows
    rows = semi_join_keys(documents, repeated_keys)
    deduped_rows = rows.groupBy(doc_key_column(rows)).agg(
        F.first(F.struct(rows["*"])).alias("row")
    )
    return unique_rows.union(deduped_rows.select("row.*"))


def _select_candidate_entries(prefixes: DataFrame, steps: _IndexSteps) -> DataFrame:
    """Return the index entries that could be the first common shingle of a similar pair.

    Posting lists of frequent shingles may be too large for one task, so they bypass block pruning.
    """

    def explode_entries(column: str, offset: Column) -> DataFrame:
        return prefixes.select(
            "*", F.posexplode(column).alias("place", "shingle")
        ).select(
            "shingle", "size", (offset + F.col("place")).alias("position"), "set_id"
        )

    rare_candidates = (
        explode_entries("rare", F.lit(0))
        .repartition("shingle")
        .sortWithinPartitions("shingle")
        .mapInArrow(steps.skip_blocks, _ENTRIES_SCHEMA)
    )
    return (
        rare_candidates.unionByName(explode_entries("frequent", F.size("rare")))
        .groupBy("set_id", "size")
        .agg(F.collect_set(F.struct("position", "shingle")).alias("entries"))
        .mapInArrow(steps.supported, _ENTRIES_SCHEMA)
    )


def _assign_groups(doc_sets: DataFrame, sets: DataFrame, edges: DataFrame) -> DataFrame:
    roots = find_component_roots(edges.select("key", "parent")).withColumnRenamed(
        "node", "key"
    )
    sets = (
        sets.join(roots, "key", "left")
        .join(edges.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
        .drop("key")
    )
    has_words = F.col("size") > 0
    root_key = F.when(has_words, F.col("root")).otherwise(F.col("key"))
    n_links = F.when(
        has_words, F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    ).otherwise(0)
    return salted_join(doc_sets, sets, ["set_id"]).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        root_key.doc_id.alias("component_id"),
        n_links.alias("n_links"),
        "key",
        root_key.alias("first"),
    )


@dataclass(frozen=True)
class _IndexSteps:
    """Arrow batch transforms that build and prune the inverted index."""

    width: int
    threshold: JaccardThreshold
    grades: Broadcast

    def prefixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each row's set fingerprint and size, emitting a set's prefix only once per task."""
        seen = set()
        for chunk in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            set_ids, sizes, rare, frequent = [], [], [], []
            for shingles in shingle_sets(chunk["text"], self.width):
                set_id = xxhash.xxh3_128_digest(shingles)
                size = len(shingles)
                sorted_shingles, rare_count = sort_by_frequency(
                    shingles, self.grades.value
                )
                prefix_length = self.threshold.prefix(size) + self.threshold.extension(
                    size
                )
                prefix = sorted_shingles[: 0 if set_id in seen else prefix_length].view(
                    np.int64
                )
                seen.add(set_id)
                set_ids.append(set_id)
                sizes.append(size)
                rare.append(prefix[:rare_count])
                frequent.append(prefix[rare_count:])
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "set_id": pa.array(set_ids, pa.binary()),
                    "size": pa.array(sizes, pa.int64()),
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "frequent": pa.array(frequent, pa.list_(pa.int64())),
                }
            )

    def skip_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for postings in rebatch_by_group(batches, "shingle"):
            columns = (
                postings[name].to_numpy() for name in ("shingle", "size", "position")
            )
            yield postings.take(find_candidate_entries(*columns, self.threshold))

    def supported(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the entries in the unextended prefix of each set with enough candidate entries."""
        for sets in batches:
            min_entries = self.threshold.least_entries(sets["size"].to_numpy())
            sets = sets.filter(
                sets["entries"].value_lengths().to_numpy() >= min_entries
            )
            positions, shingles = sets["entries"].flatten().flatten()
            set_indices = sets["entries"].value_parent_indices()
            sizes = sets["size"].take(set_indices)
            set_ids = sets["set_id"].take(set_indices)
            entries = pa.record_batch(
                {
                    "shingle": shingles,
                    "size": sizes,
                    "position": positions,
                    "set_id": set_ids,
                }
            )
            yield entries.filter(
                positions.to_numpy() < self.threshold.prefix(sizes.to_numpy())
            )
