"""Minimum bin slack packing (Gupta and Ho, 1999) on a histogram of piece lengths.

Each window takes the longest remaining piece, and subset-sum picks the multiset of other lengths
that fills it closest to capacity. That pattern is repeated while enough pieces remain, so the
size of a plan depends on the capacity and only logarithmically on the number of pieces.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Window assignment for a run of pieces. The pieces of each length are indexed from 0.

    For ``i < n_pieces``, piece ``first_piece + i`` of ``piece_length`` contributes ``n_tokens``
    tokens, starting at token index ``skipped``, to window ``first_window + i`` at ``offset``.
    """

    piece_length: int
    first_piece: int
    n_pieces: int
    skipped: int
    n_tokens: int
    first_window: int
    offset: int


class _Run(NamedTuple):
    piece_length: int
    first_piece: int
    n_pieces: int
    skipped: int


class _PendingPieces:
    """Queues of unplaced pieces, indexed by remaining token count."""

    def __init__(self, capacity: int):
        self.counts = [0] * (capacity + 1)
        self._runs = [deque() for _ in self.counts]

    def add(self, run: _Run) -> None:
        length = run.piece_length - run.skipped
        self.counts[length] += run.n_pieces
        self._runs[length].append(run)

    def take(self, length: int, n_pieces: int) -> Iterator[_Run]:
        self.counts[length] -= n_pieces
        while n_pieces:
            run = self._runs[length].popleft()
            if run.n_pieces > n_pieces:
                first = run.first_piece + n_pieces
                n_left = run.n_pieces - n_pieces
                self._runs[length].appendleft(
                    run._replace(first_piece=first, n_pieces=n_left)
                )
                run = run._replace(n_pieces=n_pieces)
            n_pieces -= run.n_pieces
            yield run

    def longest(self, reserved: Counter, max_len: int) -> int:
        """Return the greatest length up to ``max_len`` with an unreserved piece, or 0 if none."""
        return next(
            (n for n in range(max_len, 0, -1) if self.counts[n] > reserved.get(n, 0)), 0
        )


def solve_subset_sum(counts: list[int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed ``max_sum``.

    Length ``n`` is used at most ``counts[n]`` times. Reachable sums are tracked in a bitset. Long
    pieces are tried first and the search stops at an exact fit, which saves the short ones for
    later windows.
    """
    sums, mask, steps = 1, (2 << max_sum) - 1, []
    for length in range(max_sum, 0, -1):
        n_left = min(counts[length], max_sum // length)
        group_size = 1
        while n_left:
            group_size = min(group_size, n_left)
            steps.append((length, group_size, sums))
            sums |= (sums << length * group_size) & mask
            n_left = n_left - group_size
            group_size = 2 * group_size
        if sums >> max_sum:
            break
    selected = Counter()
    target = sums.bit_length() - 1
    for length, group_size, prev_sums in reversed(steps):
        if not prev_sums >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Assign ``histogram[n]`` pieces of each length ``n`` to windows indexed from 0.

    If the best multiset leaves more than ``max_slack`` tokens free, the longest unreserved piece
    is split to fill the window and its remainder is requeued.
    """
    pending = _PendingPieces(capacity)
    placements = []
    n_windows = 0
    longest = capacity
    for length, n_pieces in sorted(histogram.items()):
        pending.add(_Run(length, 0, n_pieces, 0))
    while longest := pending.longest(Counter(), longest):
        available = pending.counts.copy()
        available[longest] -= 1
        pattern = solve_subset_sum(available, capacity - longest) + Counter([longest])
        slots = [
            (length, length) for length in sorted(pattern.elements(), reverse=True)
        ]
        slack = capacity - sum(pattern.elements())
        if slack > max_slack and (filler_length := pending.longest(pattern, longest)):
            slots.append((filler_length, slack))
            pattern[filler_length] += 1
        n_repeats = min(pending.counts[length] // n for length, n in pattern.items())
        offset = 0
        for length, n_tokens in slots:
            window = n_windows
            for run in pending.take(length, n_repeats):
                placements.append(Placement(*run, n_tokens, window, offset))
                window += run.n_pieces
                if n_tokens < length:
                    pending.add(run._replace(skipped=run.skipped + n_tokens))
            offset += n_tokens
        n_windows += n_repeats
    return placements
