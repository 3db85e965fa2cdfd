"""Sparse gradient histograms: merging, subtraction and best-split search.

A gradient and its hessian are stored as the real and imaginary parts of one complex number. Both are quantized to a
fixed binary grid, so their sums are exact and the trees do not depend on how rows are partitioned or
in which order tasks finish.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from newsloom.models.boosting.settings import BIN_BITS, BoostingSettings
from newsloom.models.forest import concat_ranges

# Key layout, from high to low bits: the node's slot within its level, the term id, and the bin.
SLOT_SHIFT = 48
_ENTRIES_PER_MERGE = 4_000_000
# Search grid for the largest swing that is safe to prune, as fractions of a swing guaranteed to match the best split.
_SWING_FRACTIONS = np.geomspace(1e-3, 1, 64)


class Histogram(NamedTuple):
    """Gradient and hessian sums for each of the sorted ``keys``."""

    keys: np.ndarray
    sums: np.ndarray

    def take(self, indices: np.ndarray) -> "Histogram":
        """Return the entries at the given indices."""
        return Histogram(self.keys.take(indices), self.sums.take(indices))

    def collapsed(self) -> "Histogram":
        """Return the histogram with adjacent entries of the same key summed."""
        starts = find_run_starts(self.keys)
        return Histogram(self.keys.take(starts), np.add.reduceat(self.sums, starts))


EMPTY_HISTOGRAM = Histogram(np.empty(0, np.int64), np.empty(0, complex))


class Split(NamedTuple):
    """A candidate split of the node in ``slot`` at a bin's lower edge, with the derivative sums of the rows above."""

    slot: int
    gain: float
    term: int
    threshold: int
    missing_goes_above: bool
    above_sums: complex


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts``. The last run stops at ``end`` (exclusive)."""
    return np.concatenate((starts[1:], [end])) - starts


def concat_histograms(histograms: Iterable[Histogram]) -> Histogram:
    """Concatenate histograms without sorting or merging their keys."""
    return Histogram(*map(np.concatenate, zip(EMPTY_HISTOGRAM, *histograms)))


def _merge_histograms(histograms: list[Histogram]) -> Histogram:
    if len(histograms) == 1:
        return histograms[0]
    combined = concat_histograms(histograms)
    return combined.take(np.argsort(combined.keys, kind="stable")).collapsed()


def merge_in_batches(
    histograms: Iterable[Histogram], max_entries: float = math.inf
) -> Iterator[Histogram]:
    """Merge a stream of histograms, flushing the result whenever it exceeds ``max_entries`` and at the end."""
    buffer, n_pending = [], 0
    for histogram in histograms:
        buffer.append(histogram)
        n_pending += len(histogram.keys)
        if n_pending > max(len(buffer[0].keys), _ENTRIES_PER_MERGE):
            buffer, n_pending = [_merge_histograms(buffer)], 0
            if len(buffer[0].keys) > max_entries:
                yield buffer.pop()
    if buffer:
        yield _merge_histograms(buffer)


def subtract_child_histograms(
    children: Histogram, previous_level: Histogram, parents: np.ndarray
) -> Histogram:
    """Compute sibling histograms by subtracting each child from its parent.

    Slot ``len(parents) + i`` of the result is slot ``parents[i]`` of ``previous_level`` minus child ``i``.
    """
    starts, ends = (
        np.searchsorted(previous_level.keys, parents + offset << SLOT_SHIFT)
        for offset in (0, 1)
    )
    keys, sums = previous_level.take(concat_ranges(starts, ends - starts))
    if not len(keys):
        return EMPTY_HISTOGRAM
    keys += np.repeat(np.arange(len(parents)) - parents << SLOT_SHIFT, ends - starts)
    positions = np.minimum(np.searchsorted(keys, children.keys), len(keys) - 1)
    # Terms below min_child_weight were pruned from the parent, and they cannot split a child either.
    matched = np.flatnonzero(keys.take(positions) == children.keys)
    sums[positions.take(matched)] -= children.sums.take(matched)
    return Histogram(keys + (len(parents) << SLOT_SHIFT), sums).take(
        np.flatnonzero(sums.imag > 0)
    )


def prune_unsplittable_terms(
    histogram: Histogram, settings: BoostingSettings
) -> Histogram:
    """Drop the terms whose hessian sum within a node is below ``min_child_weight``."""
    starts = find_run_starts(histogram.keys >> BIN_BITS)
    is_viable = (
        np.add.reduceat(histogram.sums.imag, starts) >= settings.min_child_weight
    )
    return histogram.take(
        concat_ranges(
            starts[is_viable], np.diff(starts, append=len(histogram.keys))[is_viable]
        )
    )


def _segmented_exclusive_cumsum(
    sums: np.ndarray, starts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the exclusive prefix sum within each run. Subtracting each run's total at its end keeps the sums exact."""
    increments = np.concatenate(([0], sums[:-1]))
    increments[starts[1:]] -= totals[:-1]
    return np.cumsum(increments, out=increments)


class _Thresholds(NamedTuple):
    """Candidate thresholds: distinct ``keys``, grouped into one run per slot and term.

    ``present`` is each run's derivative sum, and ``below`` is each key's sum over the lower bins of its run.
    """

    keys: np.ndarray
    below: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, histogram: Histogram) -> "_Thresholds":
        key_offsets = find_run_starts(histogram.keys)
        keys = histogram.keys.take(key_offsets)
        starts = find_run_starts(keys >> BIN_BITS)
        term_offsets = key_offsets.take(starts)
        present = np.add.reduceat(histogram.sums, term_offsets)
        below = _segmented_exclusive_cumsum(histogram.sums, term_offsets, present).take(
            key_offsets
        )
        return cls(keys, below, starts, run_lengths(starts, len(keys)), present)

    def swings(self, ratios: np.ndarray) -> np.ndarray:
        """Return each run's maximum absolute residual sum on either side of any of its thresholds."""
        below = self.below.real - ratios.repeat(self.sizes) * self.below.imag
        midpoint = (self.present.real - ratios * self.present.imag) / 2
        return np.maximum.reduceat(
            np.abs(below - midpoint.repeat(self.sizes)), self.starts
        ) + np.abs(midpoint)


class SplitCollector:
    """Collects candidate splits, including each slot's highest-gain ones. ``totals`` are the derivative sums per slot.

    A key may repeat within a histogram, but all entries for a given slot and term must be in the same histogram.

    A *residual* is a gradient minus its hessian times the node's gradient-to-hessian ratio. A split's gain comes only
    from the residuals it separates, so a term is evaluated only if its *swing* (the maximum absolute residual sum on
    either side of a threshold) is large enough.
    """

    def __init__(self, totals: np.ndarray, settings: BoostingSettings):
        self._totals, self._settings = totals, settings
        self._worth = np.array(
            [settings.leaf_worth(total.real, total.imag) for total in totals]
        )
        self._ratios = np.divide(
            totals.real, totals.imag, out=np.zeros(len(totals)), where=totals.imag > 0
        )
        self._highest = np.zeros(len(totals))
        self._harmless: np.ndarray | None = None
        self.found: list[Split] = []

    def search(self, histogram: Histogram) -> None:
        """Evaluate every bin of every slot."""
        if len(histogram.keys):
            keys, below, _, sizes, present = _Thresholds.of(histogram)
            self._try(keys, below, present.repeat(sizes) - below)

    def search_within_bounds(self, histogram: Histogram) -> None:
        """Find the same best splits as :meth:`search`, pruning terms and bins with upper bounds on the gain."""
        if not len(histogram.keys):
            return
        keys, below, starts, sizes, present = thresholds = _Thresholds.of(histogram)
        slots = keys.take(starts) >> SLOT_SHIFT
        is_viable = self.fills_a_child(present.imag)
        # Pruning needs a baseline gain, and splitting on term presence is usually close to the best.
        if len(
            seed_runs := np.flatnonzero(is_viable & (self._highest.take(slots) == 0))
        ):
            self._try(
                keys.take(starts.take(seed_runs)),
                np.zeros(len(seed_runs), complex),
                present.take(seed_runs),
            )
        swings = thresholds.swings(self._ratios.take(slots))
        if len(
            runs := np.flatnonzero(is_viable & self._may_swing_enough(slots, swings))
        ):
            idx = concat_ranges(starts.take(runs), sizes := sizes.take(runs))
            self._try_promising(
                keys.take(idx),
                below := below.take(idx),
                present.take(runs).repeat(sizes) - below,
            )

    def fills_a_child(self, hessians: np.ndarray) -> np.ndarray:
        """Return whether each hessian sum meets ``min_child_weight``."""
        return hessians >= self._settings.min_child_weight

    def is_within_reach(self, slot: int, bounds: np.ndarray) -> np.ndarray:
        """Return whether rows within these absolute gradient and hessian bounds could match the slot's best gain."""
        return self._may_swing_enough(
            slot, bounds.real + abs(self._ratios[slot]) * bounds.imag
        )

    def _may_swing_enough(
        self, slots: np.ndarray | int, swings: np.ndarray
    ) -> np.ndarray:
        if self._harmless is None:
            self._harmless = self._harmless_swings()
        return swings > self._harmless.take(slots)

    def _harmless_swings(self) -> np.ndarray:
        """Return each slot's pruning cutoff: a swing at or below which no split can match the best gain.

        The children's score is convex in either child's residual sum and hessian, so it peaks at a corner of the
        feasible region, where one child has the minimum weight and the full swing, with either sign.
        """
        settings = self._settings
        min_hess = self._settings.min_child_weight
        totals = self._totals[:, None]
        target = self._worth_to_match()[:, None]
        base = self._ratios[:, None] * min_hess
        candidates = (
            np.sqrt(target * (min_hess + settings.l2)) + settings.l1 + np.abs(base)
        ) * _SWING_FRACTIONS
        grads = base + [candidates, -candidates]
        scores = settings.leaf_worth(grads, min_hess) + settings.leaf_worth(
            totals.real - grads, totals.imag - min_hess
        )
        cutoffs = np.where(scores.max(axis=0) < target, candidates, -np.inf).max(axis=1)
        return np.where(self._totals.imag < 2 * min_hess, np.inf, cutoffs)

    def _worth_to_match(self) -> np.ndarray:
        """Return the children's score of each slot's best split so far, minus a tolerance for rounding in bounds."""
        return self._highest * (1 - 1e-4) + self._worth * (1 - 1e-9)

    def _try_promising(
        self, keys: np.ndarray, below: np.ndarray, above: np.ndarray
    ) -> None:
        """Evaluate only the bins that pass a cheaper upper-bound check.

        The bound applies the node's L1 penalty to one child only, which reduces it to a constant and a single square.
        """
        l1 = self._settings.l1
        l2 = self._settings.l2
        totals = self._totals
        slot_starts = find_run_starts(keys >> SLOT_SHIFT)
        slots = keys.take(slot_starts) >> SLOT_SHIFT
        slot_sizes = run_lengths(slot_starts, len(keys))
        gradient, curvature = (totals.real - totals.real.clip(-l1, l1))[
            slots
        ], totals.imag[slots] + 2 * l2
        target = (self._worth_to_match()[slots] - gradient**2 / curvature) / curvature
        ratio, curvature, target = (
            values.repeat(slot_sizes)
            for values in (gradient / curvature, curvature, target)
        )

        def passes_bound(child_sums: np.ndarray) -> np.ndarray:
            child_curv = child_sums.imag + l2
            return (
                child_curv * ratio - child_sums.real
            ) ** 2 >= target * child_curv * (curvature - child_curv)

        candidates = np.flatnonzero(passes_bound(below) | passes_bound(above))
        if len(candidates):
            self._try(
                keys.take(candidates), below.take(candidates), above.take(candidates)
            )

    def _try(self, keys: np.ndarray, below: np.ndarray, above: np.ndarray) -> None:
        settings = self._settings
        totals = self._totals
        best_gains = self._highest
        slot_starts = find_run_starts(keys >> SLOT_SHIFT)
        slots = keys.take(slot_starts) >> SLOT_SHIFT
        slot_sizes = run_lengths(slot_starts, len(keys))
        gradient, hessian, score = (
            arr[slots].repeat(slot_sizes)
            for arr in (totals.real, totals.imag, self._worth)
        )
        # Evaluate each bin edge as a threshold, with both default directions for documents that lack the term.
        for missing_goes_above, child_sums in ((False, above), (True, below)):
            gradients = child_sums.real.copy()
            hessians = child_sums.imag.copy()
            sibling_hess = hessian - hessians
            gains = settings.leaf_worth(gradients, hessians) + settings.leaf_worth(
                gradient - gradients, sibling_hess
            )
            gains -= score
            gains *= np.minimum(hessians, sibling_hess) >= settings.min_child_weight
            max_gains = np.maximum.reduceat(gains, slot_starts)
            for run in np.flatnonzero(
                (max_gains > 0) & (max_gains >= best_gains.take(slots))
            ).tolist():
                slot, start = int(slots[run]), slot_starts[run]
                entry, best_gains[slot] = (
                    start + gains[start : start + slot_sizes[run]].argmax(),
                    max_gains[run],
                )
                term, bin_id = divmod(
                    int(keys[entry]) % (1 << SLOT_SHIFT), 1 << BIN_BITS
                )
                above_sums = complex(
                    totals[slot] - below[entry] if missing_goes_above else above[entry]
                )
                threshold = bin_id if below[entry].imag else 0
                self.found.append(
                    Split(
                        slot,
                        float(max_gains[run]),
                        term,
                        threshold,
                        missing_goes_above,
                        above_sums,
                    )
                )
                self._harmless = None


def best_split_per_slot(splits: Iterable[Split]) -> list[Split]:
    """Return the highest-gain split of each slot, sorted by slot. Ties are broken by the lowest term, then bin."""
    ranked = sorted(
        splits,
        key=lambda split: (
            split.gain,
            -split.term,
            -split.threshold,
            -split.missing_goes_above,
        ),
    )
    return sorted({split.slot: split for split in ranked}.values())
