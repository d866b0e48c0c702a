"""The string subsequence kernel of Lodhi et al. (2002) on words, with a Nyström approximation.

Two words are similar if they share character subsequences. A subsequence need not be contiguous,
but its weight decays with each skipped character, which makes the kernel robust to inserted,
repeated or deleted characters. Feature hashing lets any weighted sum of kernels be collapsed into
one lookup table, so the cost of scoring a word is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapmart.llm.arrays import (
    get_bytes_and_offsets,
    concat_ranges,
    run_start_mask,
    chunk_by_size,
)

ORDERS = (3, 4)
MAX_SKIPS = 2
DECAY = 0.5

_HASH_BITS = 22
NUM_SUBSEQUENCE_BUCKETS = 1 << _HASH_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_PER_BATCH = 1 << 15
_WORDS_PER_BATCH = 500

# Each pattern lists the offsets of a subsequence's remaining characters relative to its first.
_OFFSET_PATTERNS = sorted(
    offsets
    for order in ORDERS
    for offsets in combinations(range(1, order + MAX_SKIPS), order - 1)
)


def feature_maps(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse unit feature vectors as `(span, rows, subsequences, values)`.

    Boundary markers are added to both ends of each word, so a leading stem is also a feature.
    """
    marked_words = pc.binary_join_element_wise("^", words.cast(pa.string()), "$", "")
    lengths = pc.utf8_length(marked_words).to_numpy()
    for span in chunk_by_size(lengths, _LETTERS_PER_BATCH):
        text = get_bytes_and_offsets(marked_words[span])[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        yield span, *_unit_vectors(code_points, lengths[span])


def _unit_vectors(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
    remaining_chars = np.cumsum(lengths)[rows] - np.arange(len(code_points))
    padded = np.pad(code_points, (0, max(ORDERS) + MAX_SKIPS))
    # Pack each occurrence into one integer: word index, subsequence hash and a 2-bit skip count.
    row_bits = rows << (_HASH_BITS + 2)
    hashes = {(): code_points * _HASH_MULTIPLIER}
    occurrences = []
    for offsets in _OFFSET_PATTERNS:
        for depth, offset in enumerate(offsets):
            if offsets[: depth + 1] not in hashes:
                prefix_hash = hashes[offsets[:depth]]
                next_char = padded[offset : offset + len(code_points)]
                hashes[offsets[: depth + 1]] = (
                    (prefix_hash ^ prefix_hash >> 15) + next_char
                ) * _HASH_MULTIPLIER
        num_skips = offsets[-1] - len(offsets)
        packed = row_bits | ((hashes[offsets] >> (32 - _HASH_BITS)) << 2 | num_skips)
        occurrences.append(packed[remaining_chars > offsets[-1]])
    occurrences = np.sort(np.concatenate(occurrences))
    is_first = run_start_mask(occurrences >> 2)
    values = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(4))[occurrences & 3]
    )
    flat_indices = occurrences[is_first] >> 2
    rows = flat_indices >> _HASH_BITS
    subsequences = flat_indices & (NUM_SUBSEQUENCE_BUCKETS - 1)
    return rows, subsequences, values / np.sqrt(np.bincount(rows, values**2))[rows]


def kernel_sums(
    words: pa.Array, subsequences: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each word's weighted kernel sum from the output of `Landmarks.fold`."""
    weight_table = np.zeros(NUM_SUBSEQUENCE_BUCKETS, np.float32)
    weight_table[subsequences] = weights
    sums = np.zeros(len(words))
    for span, rows, columns, values in feature_maps(words):
        sums[span] = np.bincount(
            rows, values * weight_table[columns], span.stop - span.start
        )
    return sums


class Landmarks:
    """Landmark words whose linear span approximates the kernel's full feature space."""

    def __init__(self, words: pa.Array):
        batches = [
            (rows + span.start, *rest) for span, rows, *rest in feature_maps(words)
        ]
        rows, columns, values = map(np.concatenate, zip(*batches))
        order = columns.argsort(kind="stable")
        self._count = len(words)
        self._rows = rows[order]
        self._columns = columns[order]
        self._values = values[order]
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        above_tolerance = eigenvalues > 1e-6
        self._whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks, with values in [0, 1]."""
        kernel = np.zeros((len(words), self._count))
        for span, rows, columns, values in feature_maps(words):
            starts = self._columns.searchsorted(columns)
            counts = self._columns.searchsorted(columns, "right") - starts
            landmark_entries = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(rows * self._count, counts) + self._rows[landmark_entries]
            )
            products = np.repeat(values, counts) * self._values[landmark_entries]
            kernel[span].flat = np.bincount(flat_indices, products, kernel[span].size)
        return kernel

    def embed(self, words: pa.Array) -> np.ndarray:
        """Return embeddings whose dot products approximate the kernel (exact for landmarks)."""
        batches = (
            self.kernel(words[span])
            for span in chunk_by_size(np.ones(len(words)), _WORDS_PER_BATCH)
        )
        return np.concatenate(
            [(batch @ self._whitening).astype(np.float32) for batch in batches]
        )

    def fold(self, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return subsequences and weights so `kernel_sums` equals `embed(words) @ direction`."""
        subsequences, inverse = np.unique(self._columns, return_inverse=True)
        coefficients = self._whitening @ direction
        return subsequences, np.bincount(
            inverse, self._values * coefficients[self._rows]
        )
