"""A run-length compressed Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The layout is the r-index of Gagie, Navarro and Prezza (2020): the BWT is run-length encoded, and the suffix
array is sampled only at run boundaries. Queries follow Boucher et al. (2021): a pattern is scanned backwards, and
on a mismatch the samples of the two nearest runs determine which row gives the longest match to resume from.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsloom.llm.arrays import FlatTexts, find_runs

_END_OF_COLLECTION, _END_OF_PASSAGE, _END_OF_PATTERN, _FIRST_BYTE = range(4)
_SYMBOL_BITS = 9
_ROW_BITS = 32


def _encode_symbols(texts: FlatTexts, sentinel: int, padding: int) -> np.ndarray:
    symbols = np.full(len(texts.data) + padding, sentinel, np.uint16)
    symbols[: len(texts.data)] = texts.data + np.uint16(_FIRST_BYTE)
    symbols[texts.offsets[1:] - 1] = sentinel
    return symbols


def _build_suffix_array(
    symbols: np.ndarray, collection_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, grouped by collection, and its inverse. Prefix doubling re-sorts only tied suffixes."""
    n = len(collection_ids)
    prefix_length = (63 - int(collection_ids[-1]).bit_length()) // _SYMBOL_BITS
    keys = collection_ids.astype(np.int64)
    for offset in range(prefix_length):
        keys = keys << _SYMBOL_BITS | symbols[offset : offset + n]
    suffixes = np.arange(n)
    ranks = np.empty(n, np.int64)
    tied_rows = np.arange(n)
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = sorted_suffixes = suffixes[tied_rows][order]
        starts, sizes = find_runs(keys[order])
        ranks[sorted_suffixes] = np.repeat(tied_rows[starts], sizes)
        tied_rows = tied_rows[np.repeat(sizes > 1, sizes)]
        keys = (
            ranks[suffixes[tied_rows]] * n + ranks[suffixes[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffixes, ranks


@dataclass(frozen=True)
class RunIndex:
    """An r-index over several collections of passages. Each pattern is matched only within its specified collection.

    Runs are sorted by ``keys``: collection, symbol, first row. ``targets`` holds the LF mapping of each run's
    first row, and the samples are the text positions of each run's first and last symbol.
    """

    keys: np.ndarray
    sizes: np.ndarray
    targets: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    text: np.ndarray
    horizon: int

    @classmethod
    def build(
        cls, passages: FlatTexts, collection_ids: np.ndarray, horizon: int
    ) -> "RunIndex":
        """Index passages, which must be sorted by collection id. Match lengths are capped at ``horizon`` bytes."""
        text = _encode_symbols(passages, _END_OF_PASSAGE, horizon + 8)
        first_passages, passage_counts = find_runs(collection_ids)
        begins = passages.offsets[first_passages]
        ends = passages.offsets[first_passages + passage_counts] - 1
        text[ends] = _END_OF_COLLECTION
        collection_by_position = np.repeat(collection_ids, passages.sizes + 1)
        suffixes, ranks = _build_suffix_array(text, collection_by_position)

        prev_positions = suffixes - 1
        prev_positions[ranks[begins]] = ends
        bwt = collection_by_position << _SYMBOL_BITS | text[prev_positions]
        starts, sizes = find_runs(bwt)
        # The LF mapping sorts by symbol and then by row, so it orders the runs without another sort.
        run_by_target = np.full(len(ranks), -1)
        run_by_target[ranks[prev_positions[starts]]] = np.arange(len(starts))
        targets = np.flatnonzero(run_by_target >= 0)
        starts = starts[run_by_target[targets]]
        sizes = sizes[run_by_target[targets]]
        run_arrays = (
            sizes,
            targets,
            prev_positions[starts],
            prev_positions[starts + sizes - 1],
        )
        keys = bwt[starts] << _ROW_BITS | starts
        return cls(
            keys, *(values.astype(np.int32) for values in run_arrays), text, horizon
        )

    def matching_statistics(
        self, patterns: FlatTexts, collection_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest passage match starting at each pattern byte, capped at ``horizon``.

        The search is vectorized across patterns, advancing one byte per step.
        """
        symbols = _encode_symbols(patterns, _END_OF_PATTERN, self.horizon + 1)
        pattern_windows, text_windows = (
            sliding_window_view(text, self.horizon + 1) for text in (symbols, self.text)
        )
        statistics = np.zeros(len(patterns.data), np.int32)
        order = np.argsort(-patterns.sizes, kind="stable")
        positions = patterns.offsets[1:][order] - 1
        collection_bits = collection_ids[order] << _SYMBOL_BITS
        rows = np.zeros(len(order), np.int64)
        lengths = np.zeros(len(order), np.int32)
        for n_active in len(order) - np.cumsum(np.bincount(patterns.sizes))[:-1]:
            positions = positions[:n_active] - 1
            lengths = lengths[:n_active] + 1
            query_symbols = collection_bits[:n_active] | symbols[positions]
            search_keys = query_symbols << _ROW_BITS | rows[:n_active]
            run = np.searchsorted(self.keys, search_keys, "right") - 1
            offset_in_run = search_keys - self.keys[run]
            rows = self.targets[run] + offset_in_run
            misses = np.flatnonzero(offset_in_run >= self.sizes[run])
            if len(misses):
                rows[misses], lengths[misses] = self._resume(
                    run[misses],
                    query_symbols[misses],
                    pattern_windows[positions[misses]],
                    text_windows,
                )
            statistics[positions] = lengths
        return np.minimum(statistics, self.horizon)

    def _resume(
        self,
        prev_run: np.ndarray,
        query_symbols: np.ndarray,
        pattern_windows: np.ndarray,
        text_windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and match length after jumping to the better of the previous run's end and the next run's start."""

        def compute_match_length(run: np.ndarray, samples: np.ndarray) -> np.ndarray:
            is_mismatch = text_windows[samples[run]] != pattern_windows
            is_mismatch[:, -1] = True
            return np.where(
                self.keys[run] >> _ROW_BITS == query_symbols,
                is_mismatch.argmax(axis=1),
                0,
            )

        next_run = np.minimum(prev_run + 1, len(self.keys) - 1)
        prev_length = compute_match_length(prev_run, self.last_samples)
        next_length = compute_match_length(next_run, self.first_samples)
        rows = np.where(
            prev_length >= next_length,
            self.targets[prev_run] + self.sizes[prev_run] - 1,
            self.targets[next_run],
        )
        return rows, np.maximum(prev_length, next_length)
