"""Cluster loans by repayment pattern using k-means.

Loans with the same pattern are aggregated into one weighted point, and each iteration of Lloyd's
algorithm is a single aggregation over those points. Spark ML's KMeans is not used because it does
not accept initial centroids. Initializing from delinquency at the label month makes the result
deterministic, and never worse than grouping by that month alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.columns import array_sum, clip, array_literal
from snapmart.parameters import FINAL_INSTALLMENT, STANDARD_LABEL
from snapmart.sources.scratch import materialize

_MAX_MISSED_INSTALLMENTS = 6


class ClusteringResult(NamedTuple):
    """Cluster assignments and summaries.

    `loans` holds each loan's cluster and squared distance to the centroid. `groups` holds each
    cluster's centroid and size.
    """

    loans: DataFrame
    groups: DataFrame


class _ClusterSummary(NamedTuple):
    size: int
    mean: list[float]
    first_pattern: str
    last_pattern: str


def build_repayment_patterns(
    silver: DataFrame, months: int = FINAL_INSTALLMENT
) -> DataFrame:
    """Build a `pattern` for each loan observed at every month on book from 1 to `months`.

    The pattern has one digit per month: the number of missed installments, capped at six.
    """
    missed = clip(F.col("installments_missed"), 0, _MAX_MISSED_INSTALLMENTS)
    digits = [
        F.max(F.when(F.col("mob") == mob, missed)) for mob in range(1, months + 1)
    ]
    return (
        silver.filter(F.col("loan_id").isNotNull() & F.col("mob").between(1, months))
        .groupBy("loan_id")
        .agg(F.concat(*[digit.cast("string") for digit in digits]).alias("pattern"))
        .filter(F.col("pattern").isNotNull())
    )


def _values() -> Column:
    return F.split("pattern", "").cast("array<int>")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("values", centroid, lambda x, y: (x - y) * (x - y))
    return array_sum(squared_diffs)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.transform(
        array_literal(centroids, "array<array<double>>"),
        lambda centroid, index: F.struct(
            _squared_distance(centroid), index.alias("index")
        ),
    )
    return F.array_min(distances)["index"]


def _summarize_clusters(
    points: DataFrame, assignment: Column, months: int
) -> dict[int, _ClusterSummary]:
    totals_sql = ", ".join(f"sum(values[{month}] * loans)" for month in range(months))
    rows = (
        points.groupBy(assignment)
        .agg(
            F.sum("loans"),
            F.expr(f"array({totals_sql})"),
            F.min("pattern"),
            F.max("pattern"),
        )
        .collect()
    )
    return {
        index: _ClusterSummary(
            size, [total / size for total in totals], min_pattern, max_pattern
        )
        for index, size, totals, min_pattern, max_pattern in sorted(rows)
    }


def _update_centroids(
    clusters: dict[int, _ClusterSummary], num_clusters: int
) -> list[list[float]]:
    """Return the cluster means as the new centroids.

    If there are fewer than `num_clusters`, seed one more from the largest cluster that contains
    multiple distinct patterns, if any.
    """
    centroids = [c.mean for c in clusters.values()]
    splittable = [c for c in clusters.values() if c.first_pattern != c.last_pattern]
    if len(centroids) < num_clusters and splittable:
        centroids.append([float(digit) for digit in max(splittable).last_pattern])
    return centroids


def cluster_patterns(
    patterns: DataFrame,
    num_clusters: int = 4,
    months: int = FINAL_INSTALLMENT,
    label_mob: int = STANDARD_LABEL.mob,
) -> ClusteringResult:
    """Assign the loans from `build_repayment_patterns` to `num_clusters` clusters.

    With fewer distinct patterns than clusters, each pattern gets its own cluster. Iteration stops
    when the centroids repeat, at which point every loan is assigned to its nearest centroid.
    Termination is guaranteed because the number of possible assignments is finite.
    """
    loans = materialize(patterns, "patterns")
    points = materialize(
        loans.groupBy("pattern").agg(
            F.count("*").alias("loans"), _values().alias("values")
        ),
        "distinct-patterns",
    )
    assignment = F.least(F.element_at("values", label_mob), F.lit(num_clusters - 1))
    clusters, centroid_history = _summarize_clusters(points, assignment, months), []
    while (
        centroids := _update_centroids(clusters, num_clusters)
    ) not in centroid_history:
        centroid_history.append(centroids)
        assignment = _nearest_centroid(centroids)
        clusters = _summarize_clusters(points, assignment, months)

    summary = array_literal(
        [
            {"cluster_id": index, "size": c.size, "mean": c.mean}
            for index, c in clusters.items()
        ],
        "array<struct<cluster_id: int, size: long, mean: array<double>>>",
    )
    centroid_by_id = F.map_from_arrays(summary["cluster_id"], summary["mean"])
    return ClusteringResult(
        loans=loans.withColumn("values", _values())
        .withColumn("cluster_id", assignment)
        .withColumn("distance", _squared_distance(centroid_by_id[F.col("cluster_id")]))
        .drop("values"),
        groups=loans.sparkSession.range(0, 1, 1, 1).select(F.inline(summary)),
    )
