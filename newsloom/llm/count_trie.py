"""Find words at edit distance 1 using a trie keyed on their letter counts per letter group.

An edit decrements at most one group's count and increments at most one other. A trie search therefore follows the query
word's counts, with a budget of one *surplus*, where the query has one letter too many, and one *deficit*, where it has
one too few. A word's *vector* is its length followed by its counts, packed into one integer that sorts in trie order.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    sizes_to_offsets,
    segment_ids,
    ranges,
    raw_bytes,
    find_runs,
    mix64,
)

# A letter's group is its code point modulo this number, which distributes the letters of any script across groups.
N_GROUPS = 8

_COUNT_BITS = 4
# Counts saturate at this value. Saturation can only reduce the number of counts that an edit changes.
_MAX_COUNT = (1 << _COUNT_BITS) - 1
_SHIFTS = _COUNT_BITS * np.arange(N_GROUPS)[::-1, None]
_LENGTH_SHIFT = _COUNT_BITS * N_GROUPS
# A node has one child slot per count, plus an empty padding slot for out-of-range steps in either direction.
_SLOTS = _MAX_COUNT + 2
_END_SENTINEL = 0x110000
_SMALL_BUCKET_SIZE = 3


def _unpack_counts(vectors: np.ndarray) -> np.ndarray:
    return vectors >> _SHIFTS & _MAX_COUNT


class EncodedWords:
    """Words stored as one flat array of code points, each terminated by a sentinel outside the Unicode range."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._bare = np.frombuffer(
            raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.letters = np.insert(self._bare, np.cumsum(self.lengths), _END_SENTINEL)
        self.offsets = sizes_to_offsets(self.lengths + 1)

    def vectors(self) -> np.ndarray:
        """Return each word's length and letter-group counts, packed into one integer."""
        bins = segment_ids(self.lengths) * N_GROUPS + self._bare % N_GROUPS
        counts = (
            np.bincount(bins, minlength=len(self.lengths) * N_GROUPS)
            .reshape(-1, N_GROUPS)
            .T
        )
        return self.lengths << _LENGTH_SHIFT | (
            np.minimum(counts, _MAX_COUNT) << _SHIFTS
        ).sum(axis=0)

    @cached_property
    def _running_hashes(self) -> list[np.ndarray]:
        """Cumulative sums of (letter, position) hashes, with positions relative to the word's start and to its end."""
        position_arrays = [
            ranges(start, self.lengths + 1)
            for start in (np.zeros_like(self.lengths), -self.lengths - 1)
        ]
        return [
            np.insert(
                np.cumsum(
                    mix64(self.letters + positions.view(np.uint64) * GOLDEN_GAMMA)
                ),
                0,
                0,
            )
            for positions in position_arrays
        ]

    def hash_ends(
        self,
        word_ids: np.ndarray,
        prefix_lengths: np.ndarray,
        suffix_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return a combined hash of each word's prefix and suffix."""
        (from_start, from_end), starts, ends = (
            self._running_hashes,
            self.offsets[word_ids],
            self.offsets[word_ids + 1],
        )
        return (
            from_start[starts + prefix_lengths]
            - from_start[starts]
            + from_end[ends]
            - from_end[ends - suffix_lengths]
        )


def find_edit_positions(
    longer: EncodedWords,
    longer_ids: np.ndarray,
    shorter: EncodedWords,
    shorter_ids: np.ndarray,
) -> np.ndarray:
    """Return each pair's first mismatch position, or -1 unless the pair differs by exactly one substitution or deletion.

    Each word from ``longer`` must be the same length as its counterpart in ``shorter``, or one letter longer.
    """
    sizes = shorter.lengths[shorter_ids] + 1
    n_extra = longer.lengths[longer_ids] - shorter.lengths[shorter_ids]
    positions = ranges(np.zeros_like(sizes), sizes)
    starts = sizes_to_offsets(sizes)[:-1]
    expected = shorter.letters[
        np.repeat(shorter.offsets[shorter_ids], sizes) + positions
    ]
    indices = np.repeat(longer.offsets[longer_ids], sizes) + positions
    first_diff = np.minimum.reduceat(
        np.where(longer.letters[indices] != expected, positions, len(positions)), starts
    )
    last_diff = np.maximum.reduceat(
        np.where(
            longer.letters[indices + np.repeat(n_extra, sizes)] != expected,
            positions,
            -1,
        ),
        starts,
    )
    return np.where(
        np.where(n_extra, last_diff < first_diff, last_diff == first_diff),
        first_diff,
        -1,
    )


def reachable_vectors(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices into ``vectors``, leaf vectors) for the leaves a search could reach, if the trie contains them."""
    counts = _unpack_counts(vectors)
    count_units = 1 << _SHIFTS.ravel()
    length_unit = 1 << _LENGTH_SHIFT
    is_saturated = (counts == _MAX_COUNT).any(axis=0)
    edits = [(np.ones(len(vectors), bool), 0), (is_saturated, -length_unit)]
    for surplus, is_nonzero in enumerate(counts > 0):
        edits += [
            (is_nonzero, -count_units[surplus] - length_unit),
            (is_nonzero & is_saturated, -count_units[surplus]),
        ]
        for deficit in range(surplus + 1, N_GROUPS):
            edits.append(
                (
                    is_nonzero & (counts[deficit] < _MAX_COUNT),
                    count_units[deficit] - count_units[surplus],
                )
            )
    return (
        (np.flatnonzero(is_possible), vectors[is_possible] + delta)
        for is_possible, delta in edits
    )


class _Window(NamedTuple):
    """Segment number ``part`` of a word, including its end sentinel, split into ``2 ** level`` equal segments."""

    level: int
    part: int

    def bounds(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (lengths + 1) * self.part >> self.level, (lengths + 1) * (
            self.part + 1
        ) >> self.level

    def halves(self) -> list["_Window"]:
        return [_Window(self.level + 1, 2 * self.part + side) for side in (0, 1)]


class _HashBuckets(NamedTuple):
    """``words`` bucketed by a hash of their leaf and all letters outside one window. ``hashes`` is sorted."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    is_crowded: np.ndarray
    words: np.ndarray


class CountTrie:
    """A trie that indexes words by length and then by their count in each successive letter group."""

    def __init__(self, words: EncodedWords):
        self._words = words
        self._root_lengths, nodes = np.unique(words.lengths, return_inverse=True)
        self._children = []
        for counts in _unpack_counts(words.vectors()):
            children = np.full((nodes.max() + 1) * _SLOTS, -1)
            slots, nodes = np.unique(nodes * _SLOTS + counts, return_inverse=True)
            children[slots] = np.arange(len(slots))
            self._children.append(children)
        self._leaves = nodes
        self._leaf_lengths = np.empty(nodes.max() + 1, np.int64)
        self._leaf_lengths[nodes] = words.lengths
        self._shelves: dict[_Window, _HashBuckets] = {}
        self._shelve(_Window(0, 0), np.arange(len(nodes)))

    def _hash_outside(
        self,
        window: _Window,
        words: EncodedWords,
        word_ids: np.ndarray,
        leaves: np.ndarray,
    ) -> np.ndarray:
        lengths = self._leaf_lengths[leaves]
        start, end = window.bounds(lengths)
        return words.hash_ends(word_ids, start, lengths + 1 - end) + leaves.astype(
            np.uint64
        )

    def _shelve(self, window: _Window, word_ids: np.ndarray) -> None:
        """Bucket words by their leaf and the letters outside ``window``, recursively splitting oversized buckets.

        An edit falls in one half of a window, so a large bucket of anagrams can be partitioned by the other half.
        """
        hashes = self._hash_outside(
            window, self._words, word_ids, self._leaves[word_ids]
        )
        order = np.argsort(hashes)
        word_ids, hashes = word_ids[order], hashes[order]
        starts, sizes = find_runs(hashes)
        start, end = window.bounds(self._words.lengths[word_ids[starts]])
        is_oversized = (sizes > _SMALL_BUCKET_SIZE) & (end - start > 1)
        self._shelves[window] = _HashBuckets(
            hashes[starts], starts, sizes, is_oversized, word_ids
        )
        if is_oversized.any():
            for half in window.halves():
                self._shelve(half, word_ids[np.repeat(is_oversized, sizes)])

    def visits(self, queries: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a depth-first search for all queries at once, yielding query IDs and the leaves they reach.

        A deficit is only allowed after the surplus, so a search never reaches a vector greater than the query's.
        """
        counts = _unpack_counts(queries.vectors())
        stack = [
            (
                0,
                *find_sorted(self._root_lengths, queries.lengths - n_deleted),
                True,
                not n_deleted,
            )
            for n_deleted in (0, 1)
        ]
        while stack:
            group, query_ids, nodes, allow_surplus, allow_deficit = stack.pop()
            if group == N_GROUPS:
                yield query_ids, nodes
                continue
            steps = [(0, allow_surplus, allow_deficit)]
            if allow_surplus:
                steps.append((-1, False, allow_deficit))
            elif allow_deficit:
                steps.append((1, False, False))
            slots = nodes * _SLOTS + counts[group][query_ids]
            for step, *budget in steps:
                children = self._children[group][slots + step]
                if len(matched := np.flatnonzero(children >= 0)):
                    stack.append(
                        (group + 1, query_ids[matched], children[matched], *budget)
                    )

    def near_words(
        self, queries: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query IDs, word IDs) for indexed words at edit distance 1 whose vector is at most the query's."""
        for candidates in self.visits(queries):
            yield from self._verify(_Window(0, 0), queries, *candidates)

    def _verify(
        self,
        window: _Window,
        queries: EncodedWords,
        query_ids: np.ndarray,
        leaves: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query IDs, word IDs) for words in ``leaves`` at edit distance 1 that first differ within ``window``."""
        buckets = self._shelves[window]
        matched, bucket_ids = find_sorted(
            buckets.hashes, self._hash_outside(window, queries, query_ids, leaves)
        )
        is_oversized = buckets.is_crowded[bucket_ids]
        if is_oversized.any():
            for half in window.halves():
                yield from self._verify(
                    half,
                    queries,
                    query_ids[matched[is_oversized]],
                    leaves[matched[is_oversized]],
                )
        matched = matched[~is_oversized]
        bucket_ids = bucket_ids[~is_oversized]
        word_ids = buckets.words[
            ranges(buckets.starts[bucket_ids], buckets.sizes[bucket_ids])
        ]
        matched = np.repeat(matched, buckets.sizes[bucket_ids])
        in_leaf = self._leaves[word_ids] == leaves[matched]
        if in_leaf.any():
            query_ids = query_ids[matched[in_leaf]]
            word_ids = word_ids[in_leaf]
            edit_positions = find_edit_positions(
                queries, query_ids, self._words, word_ids
            )
            start, end = window.bounds(self._words.lengths[word_ids])
            is_match = (start <= edit_positions) & (edit_positions < end)
            yield query_ids[is_match], word_ids[is_match]
