"""Planning how pieces of given lengths fill bins of one capacity, from their counts alone.

The configuration linear program asks for the fewest bins, each filled by one of all
possible sets of lengths, that hold every piece. Multiplicative weights solve it: lengths
that are still short of places weigh more, a knapsack by dynamic programming finds the
sets of greatest weight, and those get some more bins. Whole copies of the sets are kept,
and best fit, longest first, places what rounding down leaves over.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Rounds of re-weighting, the share of a length's pieces that one round may place, and how
# close to the best value a set must come to be used.
ROUNDS = 120
STEP = 0.1
NEAR_BEST = 0.97


class Bins:
    """``count`` bins that each hold the same pieces: ``contents`` has (length, number)."""

    def __init__(self, count: int, contents: list[tuple[int, int]]):
        self.count, self.contents = count, contents


def _knapsack(value: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest value of each capacity, any number of each length, and the length chosen
    last there (0: none fits)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fits[room]
        total = value[:n] + best[room - lengths[:n]]
        i = total.argmax()
        best[room], last[room] = total[i], lengths[i]
    return best, last


def _solve(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Bins by set of lengths (longest first) that together hold all pieces."""
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(float)
    at = np.zeros(capacity + 1, np.int64)
    at[lengths] = np.arange(len(lengths))
    placed, bins = np.zeros(len(lengths)), Counter()
    for _ in range(ROUNDS):
        share = placed / need
        value = np.exp(share.min() - share) / need
        best, last = _knapsack(value, lengths, capacity)
        with_each = value + best[capacity - lengths]
        given = np.zeros(len(lengths))
        for i in np.argsort(-with_each):
            if with_each[i] < NEAR_BEST * best[capacity]:
                break
            items, room = [int(lengths[i])], capacity - int(lengths[i])
            while last[room]:
                items.append(int(last[room]))
                room -= items[-1]
            own = Counter(items)
            where = at[list(own)]
            if (given[where] >= STEP).any():
                continue
            number = np.array(list(own.values()))
            more = STEP * (need[where] / number).min()
            bins[tuple(sorted(items, reverse=True))] += more
            placed[where] += more * number
            given[where] += more * number / need[where]
    scale = 1 / (placed / need).min() if (placed > 0).all() else 1 / max((placed / need).max(), 1)
    return {items: n * scale for items, n in bins.items()}


def _best_fit(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Longest pieces first, each to the fullest bin with room; equal bins move together."""
    room: dict[int, list[Bins]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = min((r for r in room if r >= length), default=capacity)
            each = min(at // length, left)
            used, contents = left // each, []
            if at in room:
                bins = room[at].pop()
                used, contents = min(used, bins.count), bins.contents
                if used < bins.count:
                    room[at].append(Bins(bins.count - used, contents))
                elif not room[at]:
                    del room[at]
            room.setdefault(at - each * length, []).append(Bins(used, [*contents, (length, each)]))
            left -= used * each
    return [b for group in room.values() for b in group]


def plan_bins(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Bins that hold exactly ``counts[l]`` pieces of each length l from 1 to ``capacity``.

    Work and result depend on the number of different lengths, not of pieces.
    """
    left = np.array(counts, np.int64)
    plan = []
    if left.any():
        for items, n in sorted(_solve(left, capacity).items(), key=lambda x: -x[1]):
            own = sorted(Counter(items).items(), reverse=True)
            whole = min(int(n), *(int(left[length]) // k for length, k in own))
            if whole:
                plan.append(Bins(whole, own))
                for length, k in own:
                    left[length] -= whole * k
    return plan + _best_fit(left, capacity)
