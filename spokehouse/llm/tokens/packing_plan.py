"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

Each sequence starts with the longest remaining piece. A subset-sum index checks whether up to three available pieces
fill the remaining gap exactly. If not, the longest piece that fits is added and the lookup is repeated. An exact-fit
pattern is reused until its pieces run out. Pieces from all other patterns fall back to best-fit decreasing. Runtime
depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENTS = 3


class PackingPattern(NamedTuple):
    """A sequence layout: ``pieces`` counted by length, the unused ``gap`` and the number of ``sequences`` using it."""

    pieces: Counter[int]
    gap: int
    sequences: int


class SumIndex:
    """A subset-sum index that tracks available pieces by length and the number of length combinations for each sum.

    Sums are small integers, so they index the tables directly. A length is included while at least one such piece
    remains, so an indexed sum may require more pieces of some length than are available.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        # _ways[n, s] is the number of multisets of n lengths that sum to s.
        self._ways = np.zeros((MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in length_counts.items():
            self.available[length] = count
            for size in range(1, MAX_COMPLEMENTS + 1):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def take(self, length: int, count: int) -> None:
        self.available[length] -= count
        if count and not self.available[length]:
            for size in range(MAX_COMPLEMENTS, 0, -1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def longest(self, gap: int) -> list[int]:
        """Return a list containing the longest available length that fits ``gap``, or an empty list."""
        return np.flatnonzero(self.available[: gap + 1])[-1:].tolist()

    def complement(self, gap: int) -> list[int]:
        """Return the lengths of the fewest available pieces (at most three) that fill ``gap`` exactly, if any."""
        return next(
            filter(
                None,
                (
                    self._combination(gap, size)
                    for size in range(1, MAX_COMPLEMENTS + 1)
                ),
            ),
            [],
        )

    def _combination(self, target_sum: int, size: int) -> list[int]:
        """Find the lengths of ``size`` available pieces that add up to ``target_sum``.

        Balanced splits are tried first, which saves short pieces for the gaps that only they can fill.
        """
        if not self._ways[size, target_sum]:
            return []
        if size == 1:
            return [target_sum] if self.available[target_sum] else []
        candidates = np.flatnonzero(
            (self.available[: target_sum + 1] > 0)
            & (self._ways[size - 1, target_sum::-1] > 0)
        )
        for length in candidates[candidates * size >= target_sum].tolist():
            self.available[length] -= 1
            rest = self._combination(target_sum - length, size - 1)
            self.available[length] += 1
            if rest:
                return [length, *rest]
        return []


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in ``length_counts`` exactly once."""
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    index = SumIndex(length_counts, capacity)
    exact_patterns = []
    residual_counts = Counter()
    while lengths := index.longest(capacity):
        pieces, gap = Counter(), capacity
        while lengths:
            for length in lengths:
                index.take(length, 1)
            pieces.update(lengths)
            gap -= sum(lengths)
            lengths = index.complement(gap) or index.longest(gap)
        repeats = min(
            int(index.available[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            index.take(length, count * repeats)
        if gap:
            residual_counts.update(
                {length: count * (1 + repeats) for length, count in pieces.items()}
            )
        else:
            exact_patterns.append(PackingPattern(pieces, 0, 1 + repeats))
    return exact_patterns + best_fit_decreasing(residual_counts, capacity)


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the smallest gap that fits it. Identical sequences are filled as a batch."""
    patterns: list[PackingPattern] = []
    by_gap = attrgetter("gap")
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(patterns, length, key=by_gap)
            pieces, gap, num_sequences = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else (Counter(), capacity, remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    pieces + Counter({length: per_sequence}),
                    gap - per_sequence * length,
                    num_filled,
                ),
                key=by_gap,
            )
            if pieces and num_filled < num_sequences:
                insort(
                    patterns,
                    PackingPattern(pieces, gap, num_sequences - num_filled),
                    key=by_gap,
                )
            remaining -= num_filled * per_sequence
    return patterns
