"""Compare sets that share a posting list without loading the whole list into one task.

Posting lists with the same first set are merged into a cell, so each set is shuffled once per cell
rather than once per shingle. `seats` holds the cell members, one row per set and cell. Tasks
compare members within tiles of bounded size and emit a spanning forest instead of all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import run_start_mask, rebatch_by_group
from snapmart.llm.corpus import KEY_TYPE
from snapmart.llm.set_relations import SetIndex, JaccardThreshold, find_similar_pairs
from snapmart.llm.shingles import sort_by_frequency, shingle_sets
from snapmart.operators.skew import salted_join, collect_salts, add_salt
from snapmart.sources.scratch import ScratchWorkspace

_COMPARISON_SCHEMA = (
    f"cell long, strips long, key {KEY_TYPE}, size long, parent {KEY_TYPE}, links long,"
    " settled boolean"
)
_SHINGLES_PER_SLOT = 2048
_STRIPS_PER_TILE_SIDE = 8
_MEMBERS_PER_BRIDGE = 4


def build_cell_members(entries: DataFrame) -> DataFrame:
    """Return one row per set and `cell`, with the `positions` of its shingles in that cell."""
    entries = add_salt(entries, "set_id")
    posting_lists = entries.groupBy("shingle").agg(
        F.min(F.xxhash64("set_id")).alias("cell"),
        F.count("*").alias("sets"),
        collect_salts(),
    )
    return (
        salted_join(entries, posting_lists.filter(F.col("sets") > 1), ["shingle"])
        .groupBy("cell", "set_id", "size")
        .agg(F.collect_list("position").alias("positions"))
    )


def connecting_links(
    seats: DataFrame,
    texts: DataFrame,
    comparison: TileComparator,
    tile_side: int,
    work: ScratchWorkspace,
) -> DataFrame:
    """Return edges from `key` to `parent` that preserve the similarity graph's components.

    A large cell is first split into narrow strips. A few members, the bridges, are replicated to
    every strip, and members connected to the highest-degree bridge are marked `settled`. Two
    settled members need no comparison, so the cost of a near-duplicate group is linear in its
    size. Only the remaining members are then compared with all others.
    """
    strips = _build_bridged_tiles(
        seats.select("cell", "key", "size"), tile_side / _STRIPS_PER_TILE_SIDE
    )
    edges = _compared(strips, texts, comparison, work)
    split_cells = edges.filter(F.col("strips") > 1)
    if split_cells.filter(~F.col("settled")).isEmpty():
        return edges
    split_cells = split_cells.groupBy("cell", "key", "size").agg(
        F.bool_or("settled").alias("settled")
    )
    return edges.union(
        _compared(
            _build_pairwise_tiles(split_cells, tile_side), texts, comparison, work
        )
    )


def counted_links(
    seats: DataFrame,
    texts: DataFrame,
    comparison: TileComparator,
    tile_side: int,
    work: ScratchWorkspace,
) -> DataFrame:
    """Return edges like `connecting_links`, with `links` summing to each key's similar-row count.

    This compares every pair in a cell, so its cost is quadratic in the near-duplicate group size.
    """
    tiles = _build_pairwise_tiles(seats.withColumn("settled", F.lit(False)), tile_side)
    return _compared(tiles, texts, comparison, work)


def _count_strips(condition: Column, width: float) -> Column:
    """Aggregate the strip count for members matching `condition`. Long texts use several slots."""
    slots = F.sum(
        condition.cast("int") * F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(1))
    )
    return F.least(F.ceil(slots / width), F.count_if(condition))


def _build_bridged_tiles(seats: DataFrame, width: float) -> DataFrame:
    """Build one tile per strip of a cell, replicating the cell's bridges to each tile."""
    seats = add_salt(seats, "key")
    num_strips = F.col("strips")
    row_hash = F.xxhash64("cell", "key")
    cells = seats.groupBy("cell").agg(
        _count_strips(F.lit(True), width).alias("strips"), collect_salts()
    )
    own_tile = F.array(F.pmod(row_hash, num_strips))
    tile_ids = F.when(F.col("bridge"), F.sequence(F.lit(0), num_strips - 1)).otherwise(
        own_tile
    )
    return (
        salted_join(seats, cells, ["cell"])
        .withColumn("bridge", F.pmod(row_hash, _MEMBERS_PER_BRIDGE * num_strips) == 0)
        .withColumn("tile", F.explode(tile_ids))
        .withColumn("side", F.lit(0))
    )


def _build_pairwise_tiles(seats: DataFrame, width: int) -> DataFrame:
    """Build one tile per pair of strips in a cell, skipping pairs where both are `settled`."""
    seats = add_salt(seats, "key")
    settled = F.col("settled")
    row_hash = F.xxhash64("cell", "key")
    cells = seats.groupBy("cell").agg(
        _count_strips(~settled, width).alias("open"),
        (_count_strips(~settled, width) + _count_strips(settled, width)).alias(
            "strips"
        ),
        collect_salts(),
    )
    num_unsettled = F.col("open")
    num_strips = F.col("strips")
    settled_strip = F.when(
        settled, num_unsettled + F.pmod(row_hash, num_strips - num_unsettled)
    )
    paired_strips = F.sequence(
        F.lit(0), F.when(settled, num_unsettled).otherwise(num_strips) - 1
    )
    return (
        salted_join(seats, cells.filter(num_unsettled > 0), ["cell"])
        .withColumn("strip", settled_strip.otherwise(F.pmod(row_hash, num_unsettled)))
        .withColumn("other", F.explode(paired_strips))
        .withColumn(
            "tile",
            F.least("strip", "other") * num_strips + F.greatest("strip", "other"),
        )
        .withColumns({"side": F.col("strip") - F.col("other"), "bridge": F.lit(False)})
        .drop("settled", "open", "strip", "other")
    )


def _compared(
    tiles: DataFrame,
    texts: DataFrame,
    comparison: TileComparator,
    work: ScratchWorkspace,
) -> DataFrame:
    """Join texts, partition each cell's tiles round-robin, and store the comparison results."""
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (
        tiles.join(texts, "key")
        .repartitionById(
            num_partitions,
            F.pmod(F.hash("cell") + F.col("tile"), num_partitions).cast("int"),
        )
        .sortWithinPartitions("cell", "tile", "side", "size", "key")
    )
    return work.table(
        members.mapInArrow(comparison.findings, _COMPARISON_SCHEMA), "links"
    )


@dataclass(frozen=True)
class TileComparator:
    """Compare the members of each tile within a Spark task."""

    width: int
    threshold: JaccardThreshold
    grades: Broadcast

    def findings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each member's `parent` and `settled` flag; count `links` if given `positions`."""
        for members in rebatch_by_group(batches, "cell", "tile"):
            cells, tiles, sides, is_bridge = (
                members[name].to_numpy(zero_copy_only=False)
                for name in ("cell", "tile", "side", "bridge")
            )
            all_sets = shingle_sets(members["text"], self.width)
            parents, link_counts = np.zeros((2, len(members)), np.int64)
            settled = np.zeros(len(members), bool)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(cells, tiles)), len(members)]
            ):
                tile = slice(start, end)
                sets = list(islice(all_sets, end - start))
                adjacency = self._similarities(sets, sides[tile])
                labels = _label_components(adjacency)
                parents[tile] = start + labels
                if len(bridges := np.flatnonzero(is_bridge[tile])):
                    top_bridge = bridges[
                        adjacency[np.ix_(bridges, bridges)].sum(axis=1).argmax()
                    ]
                    settled[tile] = labels == labels[top_bridge]
                if "positions" in members.schema.names:
                    link_counts[tile] = self._links_of_cell(
                        sets, adjacency, members[tile]
                    )
            yield (
                members.select(["cell", "strips", "key", "size"])
                .append_column("parent", members["key"].take(parents))
                .append_column("links", pa.array(link_counts))
                .append_column("settled", pa.array(settled))
            )

    def _similarities(self, sets: list[np.ndarray], sides: np.ndarray) -> np.ndarray:
        """Build the adjacency matrix across a tile's two sides, or within a one-sided tile."""
        adjacency = np.zeros((len(sets), len(sets)), bool)
        probe_rows = np.flatnonzero(sides[:-1] <= 0)
        build_rows = np.flatnonzero(sides[1:] >= 0) + 1
        if len(probe_rows) and len(build_rows):
            index = SetIndex([sets[i] for i in build_rows])
            matches = find_similar_pairs(
                [sets[i] for i in probe_rows], index, self.threshold
            )
            adjacency[np.ix_(probe_rows, build_rows)] = list(matches)
        return adjacency | adjacency.T | np.eye(len(sets), dtype=bool)

    def _links_of_cell(
        self, sets: list[np.ndarray], adjacency: np.ndarray, seats: pa.RecordBatch
    ) -> np.ndarray:
        """Count the rows linked to each member.

        A pair can occur in several cells, so it is counted only in the cell of its first common
        shingle.
        """
        index = SetIndex(sets)
        pair_mask = np.triu(adjacency, 1)
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            positions = seats["positions"][i].values.to_numpy()
            sorted_shingles, _ = sort_by_frequency(sets[i], self.grades.value)
            pair_mask[i] &= np.isin(
                index.first_held(sorted_shingles[: positions.max() + 1]), positions
            )
        return (pair_mask | pair_mask.T) @ seats["copies"].to_numpy()


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels
