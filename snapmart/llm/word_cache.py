"""Cache per-word results across tasks that run in the same Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext

_MAX_CACHED_WORD_LENGTH = 32


class WordCache:
    """Worker-local cache of up to `capacity` words. It affects performance only, never results."""

    def __init__(self, sc: SparkContext, capacity: int = 1_500_000):
        # A worker keeps its own copy of a broadcast value for as long as its tasks use it.
        self._memory = sc.broadcast({})
        self._capacity = capacity

    def values(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return a value for each of the distinct `words`, calling `compute` on cache misses."""
        cache = self._memory.value
        if not cache:
            cache["known"] = pa.record_batch(
                {"word": words[:0], "value": compute(words[:0])}
            )
        cached = cache["known"]
        positions = pc.index_in(cached["word"], value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached = words.take(miss_indices)
        computed = pa.record_batch({"word": uncached, "value": compute(uncached)})

        # Frequent words tend to appear early, so eviction would barely improve the hit rate.
        cacheable = computed.filter(
            pc.binary_length(uncached).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(new_entries := cacheable[: self._capacity - len(cached)]):
            cache["known"] = pa.concat_batches([cached, new_entries])

        order = np.empty(len(words), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        values = [cached["value"].filter(positions.is_valid()), computed["value"]]
        return pa.concat_arrays(values).take(order)
