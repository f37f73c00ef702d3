"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _CandidateSegment(NamedTuple):
    """A segment with the cumulative scores before and after it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before``, or -1 if there is none.
    """

    start: int
    end: int
    before: int
    after: int
    lower: int


def find_maximal_segments(scores: Iterable[int]) -> list[tuple[int, int, int]]:
    """Return the start, end (exclusive) and score of each maximal-scoring segment.

    A segment is maximal if it outscores all its proper subsegments and is not contained in another such segment.
    """
    candidates: list[_CandidateSegment] = []
    total = 0
    for position, score in enumerate(scores):
        start, total_before = position, total
        total += score
        if score <= 0:
            continue
        lower_index = len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].before >= total_before:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= total:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            start = to_merge.start
            total_before = to_merge.before
            lower_index = to_merge.lower
        candidates.append(
            _CandidateSegment(start, position + 1, total_before, total, lower_index)
        )
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in candidates
    ]
