"""Split search within a shard that avoids scanning all of its postings for every node.

Features are sparse, so at each level of a tree most rows fall into a single node, called the *trunk*. Frequent terms
are stored row-major. Below the root, only rows outside the trunk are read, and the trunk's histogram is computed by
subtracting theirs from the root's. Rare terms are stored term-major. The root's rows give an upper bound on each
term's gain, and a term's postings are only scanned for the trunk if the term could yield its best split.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from newsloom.models.boosting.examples import Postings
from newsloom.models.boosting.histograms import (
    SLOT_SHIFT,
    SplitCollector,
    Histogram,
    concat_histograms,
)
from newsloom.models.boosting.settings import BIN_BITS
from newsloom.models.forest import concat_ranges

# With at least this many weights, a term's histogram is several times smaller than its postings.
_FREQUENT_TERM_MIN_WEIGHTS = 1024
# Weights are summed in batches small enough for the working arrays to fit in the CPU cache.
_WEIGHTS_PER_SUM_BATCH = 1 << 14


def is_frequent(n_weights: np.ndarray) -> np.ndarray:
    """Return a mask of the terms with enough weights to justify caching a histogram."""
    return n_weights >= _FREQUENT_TERM_MIN_WEIGHTS


class FrequentTerms(NamedTuple):
    """Row-major postings. Row ``i`` has ``sizes[i]`` ``cells``, each packing an index into ``terms`` and a bin."""

    terms: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray

    @classmethod
    def pack(
        cls, terms: np.ndarray, parts: Sequence[Postings], row_counts: Sequence[int]
    ) -> "FrequentTerms":
        """Pack the postings of the sorted ``terms`` from ``parts``, given the row count of each part."""
        sizes, cells = [], []
        for part, n_rows in zip(parts, row_counts):
            postings = part.of_terms(np.flatnonzero(np.isin(part.terms, terms)))
            keys = postings._replace(
                terms=np.searchsorted(terms, postings.terms)
            ).as_keys()
            cells.append(
                keys[np.argsort(postings.rows, kind="stable")].astype(
                    np.min_scalar_type(len(terms) << BIN_BITS)
                )
            )
            sizes.append(
                np.bincount(postings.rows, minlength=n_rows).astype(
                    np.min_scalar_type(len(terms))
                )
            )
        return cls(terms, np.concatenate(sizes), np.concatenate(cells))

    def sums(
        self, row_ends: np.ndarray, rows: np.ndarray, derivatives: np.ndarray
    ) -> np.ndarray:
        """Sum the derivatives of the ascending ``rows`` per cell. ``row_ends`` is the cumulative sum of ``sizes``."""
        sums = np.zeros(len(self.terms) << BIN_BITS, complex)
        batch_size = max(_WEIGHTS_PER_SUM_BATCH * len(self.sizes) // len(self.cells), 1)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            sizes = self.sizes.take(batch).astype(np.intp)
            if batch[-1] - batch[0] < len(batch):
                cells = self.cells[row_ends[batch[0]] - sizes[0] : row_ends[batch[-1]]]
            else:
                cells = self.cells.take(
                    concat_ranges(row_ends.take(batch) - sizes, sizes)
                )
            np.add.at(
                sums, cells.astype(np.intp), derivatives.take(batch).repeat(sizes)
            )
        return sums


class LevelRows:
    """A shard's rows at one tree level. ``slots`` and ``derivatives`` have shape (classes, rows).

    ``sample_terms(class_code, terms)`` returns a mask of the terms a tree may split on. Splits go to ``collector``.
    """

    def __init__(
        self,
        slots: np.ndarray,
        no_slot: np.unsignedinteger,
        derivatives: np.ndarray,
        sample_terms: Callable[[int, np.ndarray], np.ndarray],
        collector: SplitCollector,
    ):
        self._slots = slots
        self._no_slot = no_slot
        self._derivatives = derivatives
        self._draws_terms = sample_terms
        self._best = collector
        row_counts = np.array(
            [
                np.bincount(class_slots, minlength=no_slot)[:no_slot]
                for class_slots in slots
            ]
        )
        is_growing = row_counts.any(axis=1)
        trunks = row_counts.argmax(axis=1).astype(slots.dtype)
        self._trunks = {
            code: int(trunks[code]) for code in np.flatnonzero(is_growing).tolist()
        }
        self._branches = {
            code: np.flatnonzero(row_counts[code]).tolist() for code in self._trunks
        }
        self._is_aside = (slots != trunks[:, None]) & (derivatives.imag > 0)
        # Use shape (rows, classes) so that one memory access covers a row in all trees.
        self._is_branched = np.stack(self._is_aside & (slots != no_slot), axis=1)

    def search(
        self, postings: FrequentTerms | Postings, root_stats: np.ndarray | None
    ) -> np.ndarray:
        """Search all nodes for splits on these terms. Return their root statistics for reuse at deeper levels."""
        is_sampled = np.array(
            [
                self._draws_terms(code, postings.terms)
                for code in range(len(self._slots))
            ]
        )
        if isinstance(postings, FrequentTerms):
            return self._search_frequent(
                postings, is_sampled.repeat(1 << BIN_BITS, axis=1), root_stats
            )
        keys = postings.as_keys()
        rows = postings.rows.astype(np.intp)
        bounds = (
            self._reaches(rows, postings.sizes) if root_stats is None else root_stats
        )
        is_candidate = is_sampled & self._best.fills_a_child(bounds.imag)
        self._search_aside(keys, rows, is_candidate.T.repeat(postings.sizes, axis=0))
        self._search_together(
            self._rare_histograms(keys, rows, postings.sizes, is_candidate, bounds)
        )
        return bounds

    def _search_together(self, histograms: Iterator[Histogram]) -> None:
        """Search node histograms in batches, since most are too small to justify a separate search."""
        batch, n_entries = [], 0
        for histogram in histograms:
            batch.append(histogram)
            n_entries += len(histogram.keys)
            if n_entries >= _WEIGHTS_PER_SUM_BATCH:
                self._best.search_within_bounds(concat_histograms(batch))
                batch, n_entries = [], 0
        self._best.search_within_bounds(concat_histograms(batch))

    def _search_frequent(
        self,
        postings: FrequentTerms,
        is_sampled: np.ndarray,
        root_sums: np.ndarray | None,
    ) -> np.ndarray:
        """Search frequent terms for splits. ``is_sampled`` and ``root_sums`` have shape (classes, cells)."""
        row_ends = np.cumsum(postings.sizes, dtype=np.intp)
        if root_sums is None:
            root_sums = np.array(
                [
                    postings.sums(row_ends, np.flatnonzero(derivs.imag > 0), derivs)
                    for derivs in self._derivatives
                ]
            )
        self._search_together(
            self._frequent_histograms(postings, row_ends, is_sampled, root_sums)
        )
        return root_sums

    def _frequent_histograms(
        self,
        postings: FrequentTerms,
        row_ends: np.ndarray,
        is_sampled: np.ndarray,
        root_sums: np.ndarray,
    ) -> Iterator[Histogram]:
        keys = np.add.outer(
            postings.terms << BIN_BITS, np.arange(1 << BIN_BITS)
        ).ravel()
        for code, trunk in self._trunks.items():
            non_trunk_rows = np.flatnonzero(self._is_aside[code])
            remaining_sums = root_sums[code].copy()
            slots = self._slots[code].take(non_trunk_rows)
            for slot in [
                *(slot for slot in self._branches[code] if slot != trunk),
                self._no_slot,
                trunk,
            ]:
                sums = remaining_sums
                if slot != trunk:
                    sums = postings.sums(
                        row_ends,
                        non_trunk_rows.take(np.flatnonzero(slots == slot)),
                        self._derivatives[code],
                    )
                    remaining_sums -= sums
                if slot != self._no_slot:
                    nonempty_cells = np.flatnonzero((sums.imag > 0) & is_sampled[code])
                    yield Histogram(
                        keys.take(nonempty_cells) | slot << SLOT_SHIFT,
                        sums.take(nonempty_cells),
                    )

    def _reaches(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return upper bounds on |gradient sum| and hessian sum over any subset of rows, with shape (classes, terms)."""
        starts = np.cumsum(sizes) - sizes
        bounds = np.empty((len(self._slots), len(sizes)), complex)
        for class_bounds, class_derivatives in zip(bounds, self._derivatives):
            derivatives = class_derivatives.take(rows)
            class_bounds[:] = np.add.reduceat(derivatives, starts)
            class_bounds.real = (
                np.add.reduceat(np.abs(derivatives.real), starts)
                + np.abs(class_bounds.real)
            ) / 2
        return bounds

    def _search_aside(
        self, keys: np.ndarray, rows: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        """Search non-trunk nodes for splits on rare terms. ``is_candidate`` has shape (postings, classes)."""
        n_classes, n_rows = self._slots.shape
        matches = np.flatnonzero(self._is_branched.take(rows, axis=0) & is_candidate)
        posting_indices = matches // n_classes
        codes = matches - posting_indices * n_classes
        flat_indices = codes * n_rows + rows.take(posting_indices)
        slots = self._slots.take(flat_indices)
        order = np.argsort(slots, kind="stable")
        histogram_keys = slots.take(order).astype(np.int64) << SLOT_SHIFT | keys.take(
            posting_indices.take(order)
        )
        self._best.search_within_bounds(
            Histogram(histogram_keys, self._derivatives.take(flat_indices.take(order)))
        )

    def _rare_histograms(
        self,
        keys: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        is_candidate: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[Histogram]:
        """Yield each trunk's histogram, restricted to the terms that could give its best split."""
        starts = np.cumsum(sizes) - sizes
        for code, trunk in self._trunks.items():
            terms = np.flatnonzero(
                is_candidate[code] & self._best.is_within_reach(trunk, bounds[code])
            )
            if len(terms):
                indices = concat_ranges(starts.take(terms), sizes.take(terms))
                indices = indices.take(
                    np.flatnonzero(self._slots[code].take(rows.take(indices)) == trunk)
                )
                yield Histogram(
                    keys.take(indices) | trunk << SLOT_SHIFT,
                    self._derivatives[code].take(rows.take(indices)),
                )
