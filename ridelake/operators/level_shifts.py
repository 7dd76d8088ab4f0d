"""Cuts a series of values into periods with one usual value each."""

from __future__ import annotations

import math
from heapq import heappush, heappushpop
from statistics import median


def spread_around_median(values: list[float]):
    """Yields, after each value, the sum of distances of all values so far from their median."""
    low, high, low_sum, high_sum = [], [], 0.0, 0.0  # The lower half, negated, holds the odd one.
    for value in values:
        if len(low) == len(high):
            moved = heappushpop(high, value)
            heappush(low, -moved)
            high_sum += value - moved
            low_sum += moved
            yield high_sum - low_sum - low[0]
        else:
            moved = -heappushpop(low, -value)
            heappush(high, moved)
            low_sum += value - moved
            high_sum += moved
            yield high_sum - low_sum


def periods(values: list[float], min_length: int, strictness: float) -> list[tuple[int, int]]:
    """Start and end of the periods of at least ``min_length`` values that fit ``values`` best.

    A period costs the distances of its values from their median, and a fixed
    sum that grows with the usual step between neighbours, so noise alone
    doesn't pay for a cut. Of equal totals the fewest periods win, then the
    earliest last cut, then the earliest one before it. Series too short for a
    cut are one period.
    """
    n = len(values)
    if n < 2 * min_length:
        return [(0, n)] if n else []
    step = max(1.0, median(abs(b - a) for a, b in zip(values, values[1:])))
    price = strictness * step * math.log(n)
    # Up to each end: total cost, number of periods, start of the last one, distances alone.
    best = [(math.inf, 0, 0, 0.0)] * (n + 1)
    best[0] = (0.0, 0, 0, 0.0)
    for start in range(n - min_length + 1):
        total, count, _, before = best[start]
        if total == math.inf:
            continue
        for end, distances in enumerate(spread_around_median(values[start:]), start + 1):
            if end - start >= min_length:
                # Distances are multiples of a half, so equal choices have equal totals.
                found = (before + distances + (count + 1) * price, count + 1, start, before + distances)
                best[end] = min(best[end], found)
    cuts, end = [], n
    while end:
        cuts.append((best[end][2], end))
        end = best[end][2]
    return cuts[::-1]
