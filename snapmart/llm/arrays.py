"""Arrow and NumPy helpers for processing record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 6 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct word, over the words of each text."""
        return self.reduce(np.add, values, 0)

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, fill_value: float
    ) -> np.ndarray:
        result = np.full(len(self.bounds) - 1, fill_value, values.dtype)
        has_words = np.diff(self.bounds) > 0
        result[has_words] = ufunc.reduceat(
            values[self.codes], self.bounds[:-1][has_words]
        )
        return result


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    words = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling about `target_size` each, or one empty slice if no items."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering a few megabytes of whole texts each, to bound memory usage."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts of each slice from `iter_text_slices`, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (texts[text_slice] for text_slice in iter_text_slices(texts))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its offsets.

    Value `i` spans `offsets[i]:offsets[i + 1]`.
    """
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so no group spans two batches. Group size must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            run_start_mask(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
