"""Patience diff: find the blocks of lines that two documents have in common."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from functools import cache
from itertools import pairwise

Lines = Sequence[Hashable]


def align(later: Lines, earlier: Lines) -> dict[int, int]:
    """Map line indices in ``later`` to indices of equal lines in ``earlier``, preserving order.

    The common prefix and suffix are matched first. The longest common subsequence of lines that
    occur once on each side then provides anchors, and the gaps between them are aligned the same way.
    """
    matches = {}
    pending = [(0, len(later), 0, len(earlier))]
    while pending:
        start, end, other_start, other_end = pending.pop()
        while (
            start < end
            and other_start < other_end
            and later[start] == earlier[other_start]
        ):
            matches[start] = other_start
            start, other_start = start + 1, other_start + 1
        while (
            start < end
            and other_start < other_end
            and later[end - 1] == earlier[other_end - 1]
        ):
            end, other_end = end - 1, other_end - 1
            matches[end] = other_end
        unique, other_unique = _index_unique_lines(
            later, start, end
        ), _index_unique_lines(earlier, other_start, other_end)
        shared = [
            (idx, other_unique[line])
            for line, idx in unique.items()
            if line in other_unique
        ]
        if anchors := _longest_increasing_subsequence(shared):
            matches.update(anchors)
            boundaries = [(start - 1, other_start - 1), *anchors, (end, other_end)]
            pending += [
                (a[0] + 1, b[0], a[1] + 1, b[1]) for a, b in pairwise(boundaries)
            ]
    return matches


def find_common_blocks(
    later: Lines, earlier: Lines, candidate_spans: Iterable[range] = ()
) -> list[range]:
    """Return maximal ranges of lines in ``later`` that also appear contiguously in ``earlier``.

    Blocks are extended from aligned lines. An alignment preserves order and uses each line once, so
    it misses moved or repeated blocks. Each of the ``candidate_spans`` (by default, each line) that
    no block covers is therefore looked up whole and extended from its first occurrence.
    """

    def extend_match(start: int, offset: int) -> range:
        end = start
        while (
            min(start, start + offset) > 0
            and later[start - 1] == earlier[start - 1 + offset]
        ):
            start -= 1
        while (
            end < min(len(later), len(earlier) - offset)
            and later[end] == earlier[end + offset]
        ):
            end += 1
        covered_until[start:end] = (
            max(end, previous_end) for previous_end in covered_until[start:end]
        )
        return range(start, end)

    @cache
    def index_first_occurrences(length: int) -> dict[tuple, int]:
        starts = reversed(range(len(earlier) - length + 1))
        return {tuple(earlier[start : start + length]): start for start in starts}

    # For each line, track the largest end index of any block that covers it.
    blocks, covered_until = [], [0] * len(later)
    for idx, other_idx in sorted(align(later, earlier).items()):
        if not covered_until[idx]:
            blocks.append(extend_match(idx, other_idx - idx))
    for span in candidate_spans or (range(idx, idx + 1) for idx in range(len(later))):
        if covered_until[span.start] < span.stop:
            other_idx = index_first_occurrences(len(span)).get(
                tuple(later[span.start : span.stop])
            )
            if other_idx is not None:
                blocks.append(extend_match(span.start, other_idx - span.start))
    return blocks


def _index_unique_lines(lines: Lines, start: int, end: int) -> dict[Hashable, int]:
    counts = Counter(lines[start:end])
    return {lines[idx]: idx for idx in range(start, end) if counts[lines[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second values, using patience sorting."""
    pile_tops, predecessors = [], []
    for idx, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [idx]
    subsequence = []
    idx = pile_tops[-1] if pile_tops else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]
