"""Vectorized NumPy helpers for processing batches of texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LINE_FEED = 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, for contiguous segments with the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_sorted(
    sorted_keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_keys`` and return the indices of the matches in ``targets`` and in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_keys, targets), len(sorted_keys) - 1)
    match_indices = np.flatnonzero(sorted_keys[positions] == targets)
    return match_indices, positions[match_indices]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``n`` consecutive word hashes."""
    n_windows = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_windows]
    for shift in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[shift : shift + n_windows]
    return hashes


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding ``target_size`` by less than its last item's size."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``n_bytes`` of ``column`` each, to bound working memory. Rows are never split."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy() + 1, n_bytes
        ):
            yield batch.slice(start, end - start)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and each text's offset into them."""
    texts = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class FlatTexts:
    """Texts concatenated into one byte array, ``data``. Text ``i`` starts at ``offsets[i]``; a line feed follows each.

    ``eights[p]`` is the little-endian uint64 starting at byte offset ``p``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, self.offsets = raw_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self.data = padded[: len(data)]
        self.eights = np.ndarray(len(data), "<u8", padded, strides=(1,))
        self.sizes = np.diff(self.offsets) - 1

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return np.logical_or.reduce([self.data == code for code in characters.encode()])

    def in_words(self) -> np.ndarray:
        """Return a mask of word bytes, i.e. everything except ASCII whitespace."""
        return ~(self.among(" ") | self.between("\t", "\r"))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def count_at(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall within each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the bytes of each span."""
        return binary_array(
            self.data[ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
        sizes = ends - starts
        n_lanes = (sizes + 7) >> 3
        lanes = ranges(np.zeros_like(starts), n_lanes)
        lane_offsets = sizes_to_offsets(n_lanes)
        values = self.eights[np.repeat(starts, n_lanes) + 8 * lanes]
        values[lane_offsets[1:] - 1] <<= (8 * (-sizes & 7)).astype(np.uint64)
        sums = np.add.reduceat(
            mix64(values + lanes.astype(np.uint64) * GOLDEN_GAMMA), lane_offsets[:-1]
        )
        return mix64(sums + sizes.astype(np.uint64))
