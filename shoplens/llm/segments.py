"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from typing import NamedTuple

import numpy as np


class _CandidateSegment(NamedTuple):
    """A segment that may still be merged, with the cumulative scores before and after it."""

    start: int
    end: int
    before: float
    after: float
    previous_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of each maximal scoring segment.

    These are the highest-scoring segment and, recursively, those to its left and right, as long as sums are positive.

    The loop visits only positive scores; prefix sums account for the gaps between them. Each candidate links to the
    nearest earlier one with a lower starting prefix sum, so no search scans the same segment twice.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    indices = np.flatnonzero(scores > 0)
    stack: list[_CandidateSegment] = []
    for index, before, after in zip(
        indices.tolist(),
        prefix_sums[indices].tolist(),
        prefix_sums[indices + 1].tolist(),
        strict=True,
    ):
        start, lower_idx = index, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= before:
                lower_idx = stack[lower_idx].previous_lower
            if lower_idx < 0 or stack[lower_idx].after >= after:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            start = merged.start
            before = merged.before
            lower_idx = merged.previous_lower
        stack.append(_CandidateSegment(start, index + 1, before, after, lower_idx))
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in stack
    ]
