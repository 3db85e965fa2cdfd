"""A BM25 inverted index that retrieves every entry above a threshold by block-max WAND.

The algorithm is that of Ding and Suel (2011), with blocks aligned on entry IDs as in Dimopoulos, Nepomnyachiy
and Suel (2013). Summed block maxima prune most ranges of entries without reading a posting; in the remaining ranges,
WAND pivoting skips the entries that cannot reach the threshold. An entry's most common terms, which together contribute
at most two thirds of its threshold, are non-essential: the pruning step assumes they match, so their long posting lists
are never scanned. The cost of that step is proportional to the list lengths of the query's essential terms, regardless
of the number of ranges. Each step is vectorized over a batch of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from newsloom.llm.arrays import (
    find_sorted,
    sizes_to_offsets,
    segment_ids,
    chunk_ranges,
    ranges,
    find_runs,
)

K1 = 1.2
B = 0.75
# Worst-case index size in bytes per term, per posting (with its own block and essential range), and per entry.
TERM_BYTES = 16
POSTING_BYTES = 30
ENTRY_BYTES = 10

_BLOCK_ENTRIES = 4
_NON_ESSENTIAL_RATIO = 2 / 3
_BLOCKS_PER_BATCH = 1 << 17
# Up to this many cells per essential range, summing into a dense array is faster than sorting the touched cells.
_CELLS_PER_ESSENTIAL_RANGE = 12
# An essential range's maximum is a fixed-point number of this many bits, rounded up; the highest bit represents 1.
_BOUND_BITS = 16
_FULL_BOUND = 1 << _BOUND_BITS - 1
# Bound checks are relaxed by this much, so that rounding never prunes an entry that is exactly at the threshold.
_SCORE_TOLERANCE = 1e-6


class Hits(NamedTuple):
    """Search results: query ``queries[i]`` matches entry ``entries[i]`` with score ``scores[i]``."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """Collection statistics for BM25: entry count, word count, and the document frequency of each of the ``terms``.

    The terms are hashes in ascending order; ``n_holders`` stores their document frequencies.
    """

    n_entries: int
    n_words: int
    terms: np.ndarray
    n_holders: np.ndarray


def count_postings(
    words: np.ndarray, lengths: np.ndarray
) -> tuple[CollectionStats, np.ndarray, np.ndarray, np.ndarray]:
    """Return the collection statistics and each posting's term ID, entry and term frequency, sorted by (term, entry)."""
    terms, word_term_ids = np.unique(words, return_inverse=True)
    postings, counts = np.unique(
        word_term_ids * len(lengths) + segment_ids(lengths), return_counts=True
    )
    term_ids, entries = np.divmod(postings, len(lengths))
    return (
        CollectionStats(len(lengths), len(words), terms, np.bincount(term_ids)),
        term_ids,
        entries,
        counts,
    )


class _EssentialRanges(NamedTuple):
    """The ranges in which each term is essential, with its maximum impact in each. Term ``t`` starts at ``offsets[t]``.

    The maxima are fractions of the threshold that remains after subtracting an entry's non-essential impacts.
    """

    offsets: np.ndarray
    ranges: np.ndarray
    maxima: np.ndarray


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index with one block of postings per term and range of entries.

    An impact is a term's BM25 weight in an entry, divided by the entry's score for its own text. A score is thus
    between 0 and 1 regardless of entry length. Each entry has its own threshold, and block maxima are fractions of
    it. Term ``t`` has the hash ``terms[t]``; the blocks of range ``r`` start at ``range_offsets[r]``, and the postings
    of block ``b`` start at ``block_offsets[b]``. ``leads`` stores each term's essential ranges.
    """

    terms: np.ndarray
    leads: _EssentialRanges
    range_offsets: np.ndarray
    block_terms: np.ndarray
    block_maxima: np.ndarray
    block_offsets: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def build(
        cls,
        words: np.ndarray,
        lengths: np.ndarray,
        thresholds: np.ndarray | float,
        global_stats: CollectionStats | None = None,
    ) -> "Bm25Index":
        """Index one or more entries, given their concatenated word hashes and their word counts.

        When indexing a shard of a larger collection, pass ``global_stats`` to get the same scores as a full index.
        """
        n_entries = len(lengths)
        thresholds = np.full(n_entries, thresholds, float)
        if not ((thresholds > 0) & (thresholds <= 1)).all():
            raise ValueError("A threshold must be above 0 and at most 1.")
        local_stats, term_ids, entries, counts = count_postings(words, lengths)
        terms = local_stats.terms
        global_stats = global_stats or local_stats
        doc_freqs = global_stats.n_holders[np.searchsorted(global_stats.terms, terms)]
        mean_length = global_stats.n_words / global_stats.n_entries
        idf = np.log1p((global_stats.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = (
            idf[term_ids]
            * counts
            * (K1 + 1)
            / (counts + K1 * (1 - B + B * lengths[entries] / mean_length))
        )
        impacts = weights / np.bincount(entries, weights)[entries]
        range_ids = entries // _BLOCK_ENTRIES

        # Each entry's impacts sum to 1, so the cumulative sum equals the entry ID at the start of each entry.
        idf_order = np.lexsort((idf[term_ids], entries))
        cumulative_impacts = np.cumsum(impacts[idf_order]) - entries[idf_order]
        is_non_essential = (
            cumulative_impacts <= _NON_ESSENTIAL_RATIO * thresholds[entries[idf_order]]
        )
        non_essential = idf_order[is_non_essential]
        essential = np.sort(idf_order[~is_non_essential])
        residual_thresholds = thresholds - np.bincount(
            entries[non_essential], impacts[non_essential], n_entries
        )
        starts, _ = find_runs(term_ids[essential], range_ids[essential])
        essential_offsets = sizes_to_offsets(
            np.bincount(term_ids[essential[starts]], minlength=len(terms))
        )
        essential_maxima = np.maximum.reduceat(
            impacts[essential] / residual_thresholds[entries[essential]], starts
        )
        essential_maxima = np.ceil(
            np.minimum(essential_maxima + _SCORE_TOLERANCE, 1) * _FULL_BOUND
        ).astype(np.uint16)
        essential_ranges = _EssentialRanges(
            essential_offsets,
            range_ids[essential[starts]].astype(np.int32),
            essential_maxima,
        )

        order = np.argsort(range_ids, kind="stable")
        term_ids = term_ids[order]
        entries = entries[order]
        impacts = impacts[order]
        range_ids = range_ids[order]
        starts, sizes = find_runs(range_ids, term_ids)
        maxima = np.maximum.reduceat(impacts / thresholds[entries], starts).astype(
            np.float32
        )
        blocks = (
            term_ids[starts].astype(np.int32),
            np.nextafter(maxima, np.inf),
            sizes_to_offsets(sizes).astype(np.int32),
        )
        range_offsets = sizes_to_offsets(np.bincount(range_ids[starts]))
        return cls(
            terms,
            essential_ranges,
            range_offsets,
            *blocks,
            entries.astype(np.int32),
            impacts,
            thresholds
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> Iterator[Hits]:
        """Yield all hits at or above the threshold. Query ``queries[i]`` contains ``terms[i]``; duplicates count once."""
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[find_runs(pairs)[0]]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        starts, n_terms = find_runs(queries)
        essential_starts = self.leads.offsets[terms]
        n_essential = self.leads.offsets[terms + 1] - essential_starts
        for start, end in chunk_ranges(
            np.add.reduceat(n_essential + 1, starts), _BLOCKS_PER_BATCH
        ):
            batch = slice(starts[start], starts[end - 1] + n_terms[end - 1])
            query_indices, range_ids = self._live_cells(
                segment_ids(n_terms[start:end]),
                essential_starts[batch],
                n_essential[batch],
            )
            yield from self._search_cells(
                pairs[batch], queries[starts[start + query_indices]], range_ids
            )

    def _live_cells(
        self, queries: np.ndarray, essential_starts: np.ndarray, n_essential: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate cells: the (query, range) pairs whose essential maxima sum to at least 1."""
        essential = ranges(essential_starts, n_essential)
        n_ranges = len(self.range_offsets) - 1
        cells = (
            np.repeat(queries * n_ranges, n_essential) + self.leads.ranges[essential]
        )
        if (queries[-1] + 1) * n_ranges <= _CELLS_PER_ESSENTIAL_RANGE * len(essential):
            return np.divmod(
                np.flatnonzero(
                    np.bincount(cells, self.leads.maxima[essential]) >= _FULL_BOUND
                ),
                n_ranges,
            )
        packed = np.sort(cells << _BOUND_BITS | self.leads.maxima[essential])
        cells = packed >> _BOUND_BITS
        starts, _ = find_runs(cells)
        bounds = np.add.reduceat(packed & (1 << _BOUND_BITS) - 1, starts)
        return np.divmod(cells[starts[bounds >= _FULL_BOUND]], n_ranges)

    def _search_cells(
        self, pairs: np.ndarray, queries: np.ndarray, range_ids: np.ndarray
    ) -> Iterator[Hits]:
        """Yield the hits of query ``queries[i]`` in range ``range_ids[i]``, given the sorted (query, term) ``pairs``."""
        block_starts = self.range_offsets[range_ids]
        n_blocks = self.range_offsets[range_ids + 1] - block_starts
        for start, end in chunk_ranges(n_blocks, _BLOCKS_PER_BATCH):
            cells = start + segment_ids(n_blocks[start:end])
            blocks = ranges(block_starts[start:end], n_blocks[start:end])
            matched, _ = find_sorted(
                pairs, queries[cells] << 32 | self.block_terms[blocks]
            )
            for hit_cells, entries, scores in self._wand(
                cells[matched], blocks[matched]
            ):
                yield Hits(queries[hit_cells], entries, scores)

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND in every cell, with one cursor for each of the given blocks."""
        cursors = self.block_offsets[blocks]
        n_entries = len(self.thresholds)
        while len(cursors):
            order = np.argsort(cells * n_entries + self.entries[cursors], kind="stable")
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            current_entries = self.entries[cursors]
            maxima = self.block_maxima[blocks]
            starts, sizes = find_runs(cells)
            bounds = np.cumsum(maxima, dtype=float)
            bounds -= np.repeat(bounds[starts] - maxima[starts], sizes)
            pivots = np.minimum.reduceat(
                np.where(bounds >= 1 - _SCORE_TOLERANCE, current_entries, n_entries),
                starts,
            )

            # Score a pivot only once no cursor is behind it; until then, advance the lagging cursors to it.
            is_scored = current_entries[starts] == pivots
            targets = np.repeat(pivots + is_scored, sizes)
            to_score = np.flatnonzero(
                np.repeat(is_scored, sizes) & (current_entries < targets)
            )
            scores = np.bincount(
                segment_ids(sizes)[to_score],
                self.impacts[cursors[to_score]],
                len(starts),
            ).round(9)
            is_hit = is_scored & (scores >= self.thresholds[current_entries[starts]])
            if is_hit.any():
                yield cells[starts[is_hit]], pivots[is_hit], scores[is_hit]

            ends = self.block_offsets[blocks + 1]
            has_pivot = targets < n_entries
            to_advance = np.flatnonzero(has_pivot & (current_entries < targets))
            while len(to_advance):
                cursors[to_advance] += 1
                to_advance = to_advance[cursors[to_advance] < ends[to_advance]]
                to_advance = to_advance[
                    self.entries[cursors[to_advance]] < targets[to_advance]
                ]
            is_active = has_pivot & (cursors < ends)
            cells = cells[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
