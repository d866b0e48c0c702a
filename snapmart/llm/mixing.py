"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated at most `max_epochs` times.
A document's virtual finish time is its source's cumulative word count divided by the source's
target. The queues are merged by finish time and truncated at the word budget, so every prefix of
the mix, not just the whole, has the requested source proportions.

Both running totals are computed within range buckets of the sort key and then offset by the totals
of the preceding buckets. No task ever holds a whole source; only the targets are computed in a
single partition, from one row per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.corpus import doc_id_column, text_column, word_count
from snapmart.operators.skew import broadcast_if_small
from snapmart.sources.scratch import ScratchWorkspace, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_KEY_RANGE_BITS = 12
_TIME_RANGES = 1 << 14


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `schedule` lists the selected documents: `doc_id`, `source`, `epoch`, `copies`, `words`, the
    virtual `finish` time and `start`, the document's word offset in the mix.
    """

    schedule: DataFrame
    _documents: DataFrame
    _sizes: DataFrame
    _sources: DataFrame
    _seed: int

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `repeats` per row."""
        repeats = _repeat_count(F.col("ticket"), F.col("last"))
        return self._sizes.join(self._sources, "lane").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (repeats * F.col("size")).alias("taken"),
            "lane.source",
            repeats.alias("repeats"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated as often as it was selected."""
        documents = self._documents
        sources = self._sources
        repeats = _repeat_count(_shuffle_key(documents, self._seed), sources["last"])
        joined = documents.join(sources, _source_join_key(documents) == sources["lane"])
        return joined.select(
            F.inline(F.array_repeat(F.struct(documents["*"]), repeats))
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents by `source` weight, up to `share` of the total word count.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence
    assigned cyclically to the sources in code point order. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed to the others by weight. A source may
    miss its target by about one document. The mix is deterministic for the same rows and `seed`,
    regardless of partitioning.

    Null is treated as a separate source and sorts last. Null text has zero words; documents without
    words use no budget and are selected in queue order, unless their source's target is 0. Null ids
    are allowed. Rows with the same id, text and source are queued and selected together. Ties in
    finish time are broken by source order. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "weights and share must not be negative, and max_epochs at least 1"
        )
    size = word_count(text_column(documents)).cast("long").alias("size")
    sizes = documents.select(
        doc_id_column(documents),
        _source_join_key(documents),
        _shuffle_key(documents, seed),
        size,
    )
    sizes = materialize(sizes, "sizes")
    with ScratchWorkspace(documents.sparkSession, "mixing") as workspace:
        targets = workspace.table(
            _compute_source_targets(sizes, weights, share, max_epochs), "targets"
        )
        queue = workspace.table(
            _compute_finish_times(sizes, targets, max_epochs), "queue"
        )
        selected = materialize(_limit_to_budget(queue), "schedule")
        last_selected = selected.groupBy("lane").agg(
            F.max(F.struct("epoch", "ticket")).alias("last")
        )
        sources = materialize(targets.join(last_selected, "lane", "left"), "sources")
    schedule = selected.select(
        "doc_id", "lane.source", "epoch", "copies", "words", "finish", "start"
    )
    return MixResult(schedule, documents, sizes, broadcast_if_small(sources), seed)


def _source_join_key(documents: DataFrame) -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    source = documents["source"].cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "lane"
    )


def _shuffle_key(documents: DataFrame, seed: int) -> Column:
    """Return a seeded hash that defines the shuffled order of documents within a source."""
    return F.xxhash64(
        F.lit(seed), doc_id_column(documents), text_column(documents)
    ).alias("ticket")


def _repeat_count(shuffle_key: Column, last_selected: Column) -> Column:
    """Return how many times a document is selected, given its source's `last_selected` entry."""
    return F.coalesce(
        last_selected.epoch + (shuffle_key <= last_selected.ticket).cast("int"),
        F.lit(0),
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        source_names = F.lit(list(weights_by_name)).cast("array<string>")
        mapped_weight = F.map_from_arrays(
            source_names, F.lit(list(weights_by_name.values()))
        )[F.col("lane.source")]
        return F.coalesce(
            F.when(F.col("lane.unnamed"), weights.get(None)), mapped_weight, F.lit(0.0)
        )
    weight_index = (F.row_number().over(Window.orderBy("lane")) - 1) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_index]


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its `target` word count and the overall `budget`.

    Sources are exhausted in order of capacity divided by weight. For each source, assuming that all
    preceding ones are exhausted gives a candidate number of words per unit of weight; the largest
    candidate is the correct one.
    """
    capacity = max_epochs * F.col("source_size")
    usable_capacity = F.when(F.col("weight") > 0, capacity).otherwise(0)
    global_window = Window.partitionBy()
    running_window = Window.orderBy(F.try_divide(capacity, "weight"), "lane")
    remaining_words = F.col("budget") - (
        F.sum(usable_capacity).over(running_window) - usable_capacity
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    fair_share = F.coalesce(F.max("level").over(global_window), F.lit(0.0)) * F.col(
        "weight"
    )
    return (
        sizes.groupBy("lane")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(weights))
        .withColumn("budget", F.sum("source_size").over(global_window) * float(share))
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .select(
            "lane",
            "source_size",
            "budget",
            F.least(fair_share, capacity).alias("target"),
        )
    )


def _compute_finish_times(
    sizes: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    queue_entries = sizes.groupBy("lane", "ticket").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.sum("size").alias("words"),
    )
    shuffle_key_bucket = F.shiftright("ticket", 64 - _SHUFFLE_KEY_RANGE_BITS)
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("total")
    return (
        _with_running_total(queue_entries, ["lane"], shuffle_key_bucket, ["ticket"])
        .join(broadcast_if_small(targets.filter(F.col("target") > 0)), "lane")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish", cumulative_words / F.col("target"))
        .drop("total", "source_size", "target")
    )


def _limit_to_budget(queue: DataFrame) -> DataFrame:
    """Merge the source queues by finish time and truncate at the word budget.

    Words are evenly distributed over virtual time, and the budget is reached near time 1. Range
    boundaries therefore need no sampling: buckets are narrow up to that point and widen after it.
    """
    time_bucket = F.floor(_TIME_RANGES * (1 - 1 / (1 + F.col("finish"))))
    return (
        _with_running_total(
            queue, [], time_bucket, ["finish", "lane", "epoch", "ticket"]
        )
        .filter(F.col("total") <= F.col("budget"))
        .withColumn("start", F.col("total") - F.col("words"))
        .drop("total", "budget")
    )


def _with_running_total(
    df: DataFrame, group_cols: list[str], range_bucket: Column, order_cols: list[str]
) -> DataFrame:
    """Add a running `total` of `words` per group. `range_bucket` must ascend with `order_cols`."""
    df = df.withColumn("range", range_bucket)
    bucket_keys = [*group_cols, "range"]
    bucket_offset = F.sum("words").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - F.col("words")
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum("words").alias("words"))
    bucket_running_total = F.sum("words").over(
        Window.partitionBy(*bucket_keys).orderBy(*order_cols)
    )
    return (
        df.join(
            bucket_totals.select(*bucket_keys, bucket_offset.alias("before")),
            bucket_keys,
        )
        .withColumn("total", F.col("before") + bucket_running_total)
        .drop("range", "before")
    )
