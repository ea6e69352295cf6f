"""Patience diff: align two sequences by the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A run of `length` equal items at `start` in one sequence and `other_start` in the other."""

    start: int
    other_start: int
    length: int


def find_matching_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[MatchingBlock]:
    """Return the maximal runs of aligned items, in the order they appear in both sequences."""
    matches = enumerate(sorted(_align(left, right)))
    runs = groupby(matches, key=lambda match: tuple(pos - match[0] for pos in match[1]))
    return [MatchingBlock(*next(run)[1], 1 + sum(1 for _ in run)) for _, run in runs]


def _align(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Match the common prefix and suffix, anchor on unique items, then repeat between anchors."""
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if not left_range or not right_range:
            continue
        right_unique = _unique_item_positions(right, right_range)
        left_unique = _unique_item_positions(left, left_range).items()
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique
                if item in right_unique
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in zip(boundaries, boundaries[1:])
            ]
    return matches


def _unique_item_positions(
    items: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(items[pos] for pos in positions)
    return {items[pos]: pos for pos in positions if counts[items[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest subsequence of `pairs` with increasing second elements by patience sorting."""
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
