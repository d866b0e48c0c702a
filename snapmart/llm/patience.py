"""Patience diff of two sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def find_common_blocks(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return the aligned runs of matching lines, in order, as (left start, right start, length).

    The common prefix and suffix are matched first. Between them, lines that occur exactly once on
    each side are candidate anchors. The longest subsequence of anchors in the same order on both
    sides is kept, and the ranges between those anchors are aligned in the same way.
    """
    pairs: list[Pair] = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        left_start, left_end, right_start, right_end = pending_ranges.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            pairs.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            pairs.append((left_end, right_end))
        anchors = _find_anchors(
            _index_line_positions(left, left_start, left_end),
            _index_line_positions(right, right_start, right_end),
        )
        if anchors:
            pairs += anchors
            for left_pos, right_pos in [*anchors, (left_end, right_end)]:
                pending_ranges.append((left_start, left_pos, right_start, right_pos))
                left_start = left_pos + 1
                right_start = right_pos + 1
    return _merge_into_runs(sorted(pairs))


def _index_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, list[int]]:
    positions: dict[int, list[int]] = {}
    for position in range(start, end):
        positions.setdefault(lines[position], []).append(position)
    return positions


def _find_anchors(
    left_index: dict[int, list[int]], right_index: dict[int, list[int]]
) -> list[Pair]:
    """Anchor on in-order unique common lines, falling back to the least frequent common line."""
    common = [
        (left, right_index[line])
        for line, left in left_index.items()
        if line in right_index
    ]
    unique = [
        (left[0], right[0]) for left, right in common if len(left) == len(right) == 1
    ]
    if unique or not common:
        return _longest_increasing_subsequence(unique)
    left, right = min(
        common, key=lambda positions: len(positions[0]) + len(positions[1])
    )
    return [(left[0], right[0])]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        node = (pair, top_nodes[pile - 1] if pile else None)
        pile_tops[pile : pile + 1], top_nodes[pile : pile + 1] = [pair[1]], [node]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _merge_into_runs(pairs: list[Pair]) -> list[tuple[int, int, int]]:
    runs: list[tuple[int, int, int]] = []
    for left_pos, right_pos in pairs:
        if (
            runs
            and (left_pos - runs[-1][0]) == (right_pos - runs[-1][1]) == runs[-1][2]
        ):
            runs[-1] = (*runs[-1][:2], runs[-1][2] + 1)
        else:
            runs.append((left_pos, right_pos, 1))
    return runs
