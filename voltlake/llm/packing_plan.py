"""Compute a sequence packing plan from a histogram of piece lengths.

Running time and plan size scale with the sequence capacity, not with the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A combination of ``pieces`` (counts by length) and the number of ``sequences`` using it."""

    gap: int
    pieces: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together hold exactly ``counts[length]`` pieces of each length.

    Lengths are processed in descending order. The remaining capacity is looked up among the sums
    of one, two and three available lengths, and an exact complement is reused until one of its
    lengths runs out. Pieces with no available complement fall back to best-fit packing. Their
    sequences stay open, and shorter pieces go into the best-fitting open sequence before a new one
    is started.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns: list[PackingPattern] = []
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            best_fit_index = bisect_left(patterns, length, key=_remaining_capacity)
            is_new = best_fit_index == len(patterns)
            empty = PackingPattern(capacity, Counter(), inventory.counts[length])
            target = empty if is_new else patterns.pop(best_fit_index)
            max_copies = min(target.gap // length, inventory.counts[length])
            added = inventory.exact_fill(target.gap, length, max_copies) or Counter(
                {length: max_copies}
            )
            num_sequences = min(target.sequences, inventory.times_available(added))
            inventory.consume(added, num_sequences)
            updated = PackingPattern(
                target.gap - sum(added.elements()), target.pieces + added, num_sequences
            )
            insort(patterns, updated, key=_remaining_capacity)
            if num_sequences < target.sequences and not is_new:
                insort(
                    patterns,
                    target._replace(sequences=target.sequences - num_sequences),
                    key=_remaining_capacity,
                )
    return patterns


def _remaining_capacity(pattern: PackingPattern) -> int:
    return pattern.gap


class _PieceInventory:
    """Unassigned pieces, indexed by the achievable sums of their lengths.

    ``singles``, ``pairs`` and ``triples`` are lookup tables indexed by sum. They count the ordered
    ways to form each sum from the available lengths, and are updated as lengths are exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = Counter(counts)
        self.singles = np.zeros(capacity + 1, np.int64)
        self.singles[list(+self.counts)] = 1
        self.pairs = np.convolve(self.singles, self.singles)[: capacity + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: capacity + 1]

    def exact_fill(self, gap: int, length: int, max_copies: int) -> Counter | None:
        """Find 1 to ``max_copies`` pieces of ``length`` plus a complement to fill ``gap`` exactly."""
        for copies in range(max(1, max_copies - MAX_COMPLEMENT_PIECES), max_copies + 1):
            for complement in self._complements(gap - copies * length):
                pieces = Counter(complement) + Counter({length: copies})
                if self.times_available(pieces):
                    return pieces
        return None

    def times_available(self, pieces: Counter) -> int:
        """Return how many sequences the inventory can supply with this combination of pieces."""
        return min(self.counts[length] // copies for length, copies in pieces.items())

    def consume(self, pieces: Counter, num_sequences: int) -> None:
        """Remove ``num_sequences`` copies of ``pieces`` from the inventory."""
        for length, copies in pieces.items():
            self.counts[length] -= copies * num_sequences
            if not self.counts[length]:
                self._forget(length)

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of available lengths that sum to ``gap``.

        Combinations of fewer, more evenly sized pieces come first, to save short pieces for the
        final gaps.
        """
        if gap == 0:
            yield ()
        if self.singles[gap]:
            yield (gap,)
        yield from self._pairs(gap, 1)
        if self.triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            for first in shortest[
                self.singles[shortest] * self.pairs[gap - shortest] > 0
            ].tolist():
                yield from ((first, *pair) for pair in self._pairs(gap - first, first))

    def _pairs(self, gap: int, min_length: int) -> Iterator[tuple[int, int]]:
        if self.pairs[gap]:
            shorter = np.arange(gap // 2, min_length - 1, -1)
            for first in shorter[
                self.singles[shorter] * self.singles[gap - shorter] > 0
            ].tolist():
                yield first, gap - first

    def _forget(self, length: int) -> None:
        """Remove combinations that use ``length`` one, two or three times from the lookup tables."""

        def shift(table: np.ndarray, copies: int) -> np.ndarray:
            return np.concatenate([np.zeros(copies * length, np.int64), table])[
                : len(self.singles)
            ]

        empty_sum = (np.arange(len(self.singles)) == 0).astype(np.int64)
        self.singles[length] = 0
        self.pairs -= 2 * shift(self.singles, 1) + shift(empty_sum, 2)
        self.triples -= 3 * shift(self.pairs, 1) + 3 * shift(self.singles, 2)
        self.triples -= shift(empty_sum, 3)
