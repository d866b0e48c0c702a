"""Compute the connected components of a graph stored as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of
iterations scales with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.skew import salted_join, collect_salts, add_salt
from snapmart.sources.scratch import ScratchWorkspace, materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its connected component.

    `edges` has two id columns and is treated as undirected. Roots have no output row of their own.
    """
    src, dst = map(F.col, edges.columns)
    edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    with ScratchWorkspace(edges.sparkSession, "components") as workspace:
        edges = workspace.table(edges.distinct(), "links")
        while not _is_star_forest(edges):
            edges = workspace.table(_small_star(_large_star(edges)), "links")
        return materialize(edges.withColumnRenamed("parent", "root"), "roots")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "node")
    )
    star_count = F.count_if(F.col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("node")
        .agg(star_count.alias("demands"))
        .filter("demands > 1")
        .isEmpty()
    )


def _link(node: Column | str, parent: Column | str) -> Column:
    return F.named_struct(F.lit("node"), node, F.lit("parent"), parent)


def _with_smallest_parent(edges: DataFrame) -> DataFrame:
    """Add each node's `smallest` parent to its edges, salting the join for high-degree nodes."""
    edges = add_salt(edges, "parent")
    min_parents = edges.groupBy("node").agg(
        F.min("parent").alias("smallest"), collect_salts()
    )
    return salted_join(edges, min_parents, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.select(
        F.inline(F.array(_link("node", "parent"), _link("parent", "node")))
    )
    return (
        _with_smallest_parent(symmetric_edges)
        .filter(F.col("parent") > F.col("node"))
        .select(
            F.col("parent").alias("node"), F.least("node", "smallest").alias("parent")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    has_smaller_parent = F.col("parent") != F.col("smallest")
    return (
        _with_smallest_parent(edges)
        .select(
            F.when(has_smaller_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("smallest").alias("parent"),
        )
        .distinct()
    )
