"""Plan sequence packing from a histogram of chunk lengths.

Each sequence starts with the longest available length, and its remaining capacity (the gap) is
looked up among the sums of one, two or three available lengths. An exact match is repeated as often
as the counts allow. Lengths with no exact complement are packed last, using best-fit decreasing.
Runtime depends only on the sequence capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# One candidate plan is built per divisor, looking up only gaps of at most capacity // divisor.
GAP_DIVISORS = (1, 2, 3, 4, 8, 32)


class PackingPattern(NamedTuple):
    """The ordered chunk lengths in a sequence and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


class SumIndex:
    """Index of the available lengths and the number of pairs and triples that sum to each gap.

    The tables are indexed by sum, so a single lookup rules out a gap that cannot be filled.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles = np.sign(self.counts)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def complement(self, placed: tuple[int, ...]) -> tuple[int, ...] | None:
        """Return the fewest lengths (up to three) that exactly fill the remaining gap, or None."""
        available, gap = self._spare(placed)
        if gap == 0:
            return ()
        if available[gap]:
            return (gap,)
        if self._pairs[gap] and (pair := _most_frequent_pair(available, gap)):
            return pair
        if self._triples[gap]:
            candidates = np.flatnonzero(
                available[: gap + 1] * np.sign(self._pairs[gap::-1])
            )
            for length in candidates[
                np.argsort(-available[candidates], kind="stable")
            ].tolist():
                available[length] -= 1
                if pair := _most_frequent_pair(available, gap - length):
                    return length, *pair
                available[length] += 1
        return None

    def longest_fit(self, placed: tuple[int, ...]) -> int:
        """Return the longest available length that fits in the remaining gap, or 0."""
        available, gap = self._spare(placed)
        return int(np.flatnonzero(available[: gap + 1]).max(initial=0))

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove a combination from the index as many times as possible and return its pattern."""
        required = Counter(lengths)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self._retire(length)
        return PackingPattern(lengths, repeats)

    def _spare(self, placed: tuple[int, ...]) -> tuple[np.ndarray, int]:
        available = self.counts - np.bincount(placed, minlength=len(self.counts))
        return available, len(available) - 1 - sum(placed)

    def _retire(self, length: int) -> None:
        """Subtract the ordered pairs and triples that contain this length one or more times."""
        one_hot = np.zeros_like(self._singles)
        one_hot[length] = 1
        self._singles -= one_hot
        self._pairs -= _shift_right(2 * self._singles + one_hot, length)
        self._triples -= _shift_right(3 * self._pairs, length)
        self._triples -= _shift_right(3 * self._singles + one_hot, 2 * length)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly the given chunk counts for lengths 1 to ``capacity``.

    When short chunks are scarce, using several on one large gap leaves none to pair with long
    chunks. Plans that first reduce large gaps are therefore also tried, and the plan with the
    fewest sequences is returned.
    """
    plans = [_plan(counts, capacity, capacity // divisor) for divisor in GAP_DIVISORS]
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _plan(
    counts: Mapping[int, int], capacity: int, max_gap: int
) -> list[PackingPattern]:
    index = SumIndex(counts, capacity)
    exact_patterns = []
    residual_counts = Counter()
    for length in sorted(counts, reverse=True):
        while index.counts[length]:
            placed = (length,)
            while capacity - sum(placed) > max_gap and (
                longest := index.longest_fit(placed)
            ):
                placed += (longest,)
            if (complement := index.complement(placed)) is not None:
                exact_patterns.append(index.consume(placed + complement))
            else:
                repeats = index.consume(placed).repeats
                for residual_length in placed:
                    residual_counts[residual_length] += repeats
    return [*exact_patterns, *best_fit(residual_counts, capacity)]


def best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Pack chunks using best-fit decreasing, processing identical sequences as a group."""
    by_gap: list[tuple[int, PackingPattern]] = []
    for length, pending in sorted(counts.items(), reverse=True):
        while pending:
            best_idx = bisect_left(by_gap, (length,))
            reused = best_idx < len(by_gap)
            gap, pattern = (
                by_gap.pop(best_idx)
                if reused
                else (capacity, PackingPattern((), pending))
            )
            copies = min(gap // length, pending)
            repeats = min(pattern.repeats, pending // copies)
            lengths = pattern.lengths + (length,) * copies
            insort(by_gap, (gap - copies * length, PackingPattern(lengths, repeats)))
            if reused and repeats < pattern.repeats:
                insort(
                    by_gap,
                    (gap, PackingPattern(pattern.lengths, pattern.repeats - repeats)),
                )
            pending -= repeats * copies
    return (pattern for _, pattern in by_gap)


def _most_frequent_pair(available: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Return the most frequent pair that sums to ``gap``, saving rare lengths for other gaps."""
    pair_counts = np.minimum(available[: gap + 1], available[gap::-1])
    if gap % 2 == 0:
        pair_counts[gap // 2] //= 2
    shorter = gap // 2 - int(pair_counts[gap // 2 :: -1].argmax())
    return (gap - shorter, shorter) if pair_counts[shorter] else None


def _shift_right(table: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset, table.dtype), table])[: len(table)]
