"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """Positions ``first`` to ``last`` inclusive, with the running total before and after them."""

    first: int
    last: int
    before: float
    after: float


def maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, in position order.

    ``positive_scores`` has (position, total before, total after) for each positive score. Negative
    scores matter only through the running totals, so long runs of them add no work here.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower total, or -1.
    prev_lower: list[int] = []
    for position, total_before, total_after in positive_scores:
        segment = Segment(position, position, total_before, total_after)
        left = len(segments) - 1
        while True:
            while left >= 0 and segments[left].before >= segment.before:
                left = prev_lower[left]
            if left < 0 or segments[left].after >= total_after:
                break
            segment = Segment(
                segments[left].first, position, segments[left].before, total_after
            )
            merge_start, left = left, prev_lower[left]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(segment)
        prev_lower.append(left)
    return segments
