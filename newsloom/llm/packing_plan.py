"""Plan the bin packing of pieces into sequences, using only the histogram of piece lengths.

Each step applies one pattern to as many sequences as the counts allow. Running time and plan size therefore depend
only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import starmap
from operator import attrgetter, mul
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """``n_sequences`` sequences, each with ``lengths[length]`` pieces of each length and ``room`` tokens of free space."""

    lengths: Counter
    n_sequences: int
    room: int


class SumIndex:
    """Available piece counts by length (``stock``) and subset-sum tables for one, two and three pieces (``ways``).

    Each table entry counts the available combinations with that sum, so a single lookup tells whether a gap can be
    filled exactly. The tables only need updating when the last few pieces of a length are added or removed.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.stock = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, n_pieces in histogram.items():
            self.add(length, n_pieces)

    def add(self, length: int, n_pieces: int) -> None:
        """Add pieces of the given length, or remove them if ``n_pieces`` is negative."""
        old_count = min(self.stock[length], _MAX_COMBINATION_SIZE)
        self.stock[length] += n_pieces
        new_count = min(self.stock[length], _MAX_COMBINATION_SIZE)
        if old_count != new_count:
            self._count(
                length, old_count, range(1, _MAX_COMBINATION_SIZE + 1), np.subtract
            )
            self._count(length, new_count, range(_MAX_COMBINATION_SIZE, 0, -1), np.add)

    def _count(self, length: int, n_pieces: int, sizes: range, op: np.ufunc) -> None:
        """Add or subtract the combinations containing ``length``. Tables for smaller sizes must exclude it when read."""
        for size in sizes:
            for copies in range(1, min(n_pieces, size) + 1):
                counts = self.ways[size, copies * length :]
                op(counts, self.ways[size - copies, : -copies * length], out=counts)

    def greatest_sum(self, gap: int, size: int) -> int:
        """Return the largest total length of ``size`` pieces that fits in ``gap``, or 0 if none fit."""
        return (
            gap
            if self.ways[size, gap]
            else int(np.flatnonzero(self.ways[size, :gap] > 0).max(initial=0))
        )

    def complement(self, gap: int, size: int) -> list[int] | None:
        """Find ``size`` available lengths that sum to ``gap``, preferring similar lengths to conserve short pieces."""
        if not self.ways[size, gap]:
            return None
        if size < 2:
            return [gap] * size
        candidates = np.arange(gap // size, 0, -1)
        for length in candidates[
            (self.stock[candidates] > 0) & (self.ways[size - 1, gap - candidates] > 0)
        ].tolist():
            self.add(length, -1)
            rest = self.complement(gap - length, size - 1)
            self.add(length, 1)
            if rest is not None:
                return [length, *rest]
        return None

    def consume(self, lengths: Counter) -> PackingPattern:
        """Remove a combination from the index as many times as it is available and return the resulting pattern."""
        n_sequences = min(
            int(self.stock[length]) // copies for length, copies in lengths.items()
        )
        for length, copies in lengths.items():
            self.add(length, -copies * n_sequences)
        return PackingPattern(
            lengths, n_sequences, self.capacity - sum(starmap(mul, lengths.items()))
        )


def _find_best_combination(index: SumIndex, first_length: int) -> Counter:
    """Combine ``first_length`` with the fewest pieces that fill the remaining gap exactly, or else with the closest fit.

    A short first piece leaves a gap too large for three pieces. In that case its length is repeated, followed by the
    next longest pieces if it runs out, until the gap is small enough.
    """
    selected, gap, length = Counter(), index.capacity, first_length
    while length and (
        not selected
        or gap > _MAX_COMBINATION_SIZE * length
        or not index.ways[:, gap:].any()
    ):
        copies = min(
            max(gap // length - (_MAX_COMBINATION_SIZE - 1), 1),
            int(index.stock[length]),
        )
        index.add(length, -copies)
        selected[length] += copies
        gap -= copies * length
        length = index.greatest_sum(gap, 1)
    size = max(
        range(_MAX_COMBINATION_SIZE + 1), key=lambda size: index.greatest_sum(gap, size)
    )
    complement = index.complement(index.greatest_sum(gap, size), size)
    for length, copies in selected.items():
        index.add(length, copies)
    return selected + Counter(complement)


def _generate_patterns(index: SumIndex) -> Iterator[PackingPattern]:
    """Yield patterns until the index is empty, longest pieces first. Exact pairs are matched before other combinations."""
    for first_length in range(index.capacity, (index.capacity - 1) // 2, -1):
        lengths = Counter(filter(None, [first_length, index.capacity - first_length]))
        if all(index.stock[length] >= copies for length, copies in lengths.items()):
            yield index.consume(lengths)
    while first_length := index.greatest_sum(index.capacity, 1):
        yield index.consume(_find_best_combination(index, first_length))


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first, placing each in the fullest sequence it fits in, or in a new sequence if there is none."""
    patterns: list[PackingPattern] = []
    get_free_space = attrgetter("room")
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            position = bisect_left(patterns, length, key=get_free_space)
            best_fit = (
                patterns.pop(position)
                if position < len(patterns)
                else PackingPattern(Counter(), n_pieces, capacity)
            )
            # After receiving a piece, a sequence remains the best fit until no more pieces of this length fit.
            copies = min(best_fit.room // length, n_pieces)
            n_filled = min(best_fit.n_sequences, n_pieces // copies)
            n_pieces -= copies * n_filled
            filled = PackingPattern(
                best_fit.lengths + Counter({length: copies}),
                n_filled,
                best_fit.room - copies * length,
            )
            insort(patterns, filled, key=get_free_space)
            if best_fit.lengths and n_filled < best_fit.n_sequences:
                insort(
                    patterns,
                    best_fit._replace(n_sequences=best_fit.n_sequences - n_filled),
                    key=get_free_space,
                )
    return patterns


def _count_pieces(patterns: Iterable[PackingPattern]) -> Counter:
    histogram = Counter()
    for lengths, n_sequences, _ in patterns:
        histogram.update(
            {length: copies * n_sequences for length, copies in lengths.items()}
        )
    return histogram


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``histogram[length]`` pieces of each length: exact fits first, then best-fit decreasing.

    A piece without an exact complement is deferred to the best-fit pass along with its closest match, so that patterns
    starting with shorter pieces cannot consume everything that could fill its gap. The last exact fits are also
    repacked if that reduces the number of sequences.
    """
    patterns = list(_generate_patterns(SumIndex(histogram, capacity)))
    exact = [pattern for pattern in patterns if not pattern.room]
    inexact = [pattern for pattern in patterns if pattern.room]
    cutoffs = dict.fromkeys(len(exact) * eighths // 8 for eighths in range(8, 0, -1))
    plans = (
        exact[:cutoff]
        + best_fit_decreasing(_count_pieces(exact[cutoff:] + inexact), capacity)
        for cutoff in cutoffs
    )
    return min(plans, key=lambda plan: sum(pattern.n_sequences for pattern in plan))
