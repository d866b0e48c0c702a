"""Two optimisations for an exact set similarity join, applied to the rows within one task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017). `find_candidate_entries` prunes the posting lists of the inverted index.
`find_similar_pairs` computes a set's overlaps incrementally from those of a highly similar set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from snapmart.llm.arrays import concat_ranges, run_start_mask


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold of `part / whole` and its filter bounds, in exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def is_met(self, overlap, size, other_size):
        return self.whole * overlap >= self.part * (size + other_size - overlap)

    def least_overlap(self, size):
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-self.part * size // self.whole)

    def prefix(self, size):
        """Return the length of the prefix that must share an element with any matching set."""
        return size - self.least_overlap(size) + 1

    def extension(self, size):
        """Return the prefix extension length. Each extra element adds 1 to the required overlap."""
        return 2 + size // 50

    def least_entries(self, size):
        """Return the minimum overlap between the indexed prefixes of a set and any match."""
        overlap = self.least_overlap(size)
        return np.minimum(self.extension(overlap) + 1, overlap)

    def largest_partner(self, size, position):
        """Return the maximum size of a set that can be matched via the element at `position`."""
        remaining = size - np.maximum(position - self.extension(size), 0)
        return (self.part + self.whole) * remaining // self.part - size

    def last_position(self, size, other_size):
        """Return the inverse of `largest_partner`, or -1 where the sizes differ too much."""
        min_overlap = -(-self.part * (size + other_size) // (self.part + self.whole))
        return np.where(
            min_overlap <= size, size - min_overlap + self.extension(size), -1
        )


def find_candidate_entries(
    elements: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    threshold: JaccardThreshold,
) -> np.ndarray:
    """Return the indices of entries that may match another entry in the same posting list.

    The input must contain complete posting lists, grouped by element. Each list is split into
    blocks by set size and sorted by the element's position in the set, so the overlap bound never
    increases within a block. Each block is truncated after the last position that is valid for its
    smallest possible match.
    """
    is_list_start = run_start_mask(elements)
    shared_indices = np.flatnonzero(
        ~(is_list_start & np.append(is_list_start[1:], True))
    )
    if not len(shared_indices):
        return shared_indices
    list_ids = np.cumsum(is_list_start[shared_indices])
    shared_indices = shared_indices[
        np.lexsort((positions[shared_indices], sizes[shared_indices], list_ids))
    ]
    sizes = sizes[shared_indices]
    positions = positions[shared_indices]
    is_block_start = run_start_mask(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)

    # Offset each list into its own value range so that one binary search covers all lists.
    size_bounds = threshold.largest_partner(sizes, positions).clip(min=0)
    stride = int(max(size_bounds.max(), 2 * sizes.max())) + 3
    size_bounds += list_ids * stride
    running_max = np.maximum.accumulate(size_bounds)
    running_second_max = np.maximum.accumulate(
        np.minimum(size_bounds, np.append(0, running_max[:-1]))
    )
    search_keys = list_ids[block_starts] * stride + sizes[block_starts]
    candidates = np.searchsorted(running_max, search_keys)
    candidates = np.where(
        candidates == block_starts,
        np.searchsorted(running_second_max, search_keys),
        candidates,
    )
    in_same_list = np.append(list_ids, 0)[candidates] == list_ids[block_starts]

    max_positions = threshold.last_position(
        sizes[block_starts], np.append(sizes, 0)[candidates]
    )
    offsets = np.cumsum(is_block_start) * stride
    cutoffs = np.searchsorted(
        offsets + positions,
        offsets[block_starts] + np.where(in_same_list, max_positions, -1),
        "right",
    )
    return shared_indices[concat_ranges(block_starts, cutoffs - block_starts)]


class SetIndex:
    """An inverted index from each element to the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = elements.argsort()
        self._elements = elements[order]
        self._holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[
            order
        ]

    def holders(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists of `elements` and the length of each list."""
        starts = self._elements.searchsorted(elements)
        lengths = self._elements.searchsorted(elements, "right") - starts
        return self._holders[concat_ranges(starts, lengths)], lengths

    def overlaps(self, elements: np.ndarray) -> np.ndarray:
        """Count how many of `elements` each set contains."""
        return np.bincount(self.holders(elements)[0], minlength=len(self.sizes))

    def first_held(self, elements: np.ndarray) -> np.ndarray:
        """For each set, return the position of the first of `elements` that it contains."""
        set_ids, lengths = self.holders(elements)
        first_positions = np.full(len(self.sizes), len(elements))
        np.minimum.at(
            first_positions, set_ids, np.repeat(np.arange(len(elements)), lengths)
        )
        return first_positions


def find_similar_pairs(
    probes: Sequence[np.ndarray], index: SetIndex, threshold: JaccardThreshold
) -> Iterator[np.ndarray]:
    """For each sorted set in `probes`, yield a boolean mask of the similar sets in `index`.

    The previous probe's overlaps are cached. If the symmetric difference with the next probe is
    smaller than that probe, the overlaps are updated from only the differing elements' postings.
    """
    previous, overlaps = np.empty(0, np.uint64), 0
    for probe in probes:
        added = _find_missing_elements(previous, probe)
        removed = _find_missing_elements(probe, previous)
        if len(added) + len(removed) < len(probe):
            overlaps = overlaps + index.overlaps(added) - index.overlaps(removed)
        else:
            overlaps = index.overlaps(probe)
        previous = probe
        yield threshold.is_met(overlaps, len(probe), index.sizes)


def _find_missing_elements(elements: np.ndarray, targets: np.ndarray) -> np.ndarray:
    if not len(elements):
        return targets
    return targets[
        elements.take(elements.searchsorted(targets), mode="clip") != targets
    ]
