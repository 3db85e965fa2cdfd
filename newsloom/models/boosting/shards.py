"""Per-shard state: the postings received from blocks for the shard's terms, and a replica of their rows' margins.

A shard indexes its rows block by block, with blocks ordered by their first shuffle key. Later messages about those
rows use the same order, so they do not need to include row IDs.
"""

import math
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from newsloom.models.boosting.examples import ExampleBlock, Postings, RowState
from newsloom.models.boosting.histograms import (
    Histogram,
    find_run_starts,
    merge_in_batches,
)
from newsloom.models.boosting.settings import BIN_BITS
from newsloom.models.boosting.trunks import FrequentTerms, is_frequent
from newsloom.models.forest import Forest

# Postings and rows are stored in chunks small enough for the working arrays to fit in the CPU cache.
_WEIGHTS_PER_STEP = 1 << 15
_ROWS_PER_STEP = 1 << 12


class BlockMessage(NamedTuple):
    """A message from a block to a shard. ``sender`` is the shuffle key of the block's first row."""

    sender: int
    content: Any


class Compressed(NamedTuple):
    """A compressed array sent to a shard. Most rows reach the same leaf, a skew that only entropy coding exploits."""

    content: bytes
    shape: tuple[int, ...]
    dtype: str

    @classmethod
    def of(cls, array: np.ndarray) -> "Compressed":
        """Compress an array losslessly with zstd."""
        return cls(
            pa.compress(array.tobytes(), "zstd", asbytes=True),
            array.shape,
            array.dtype.str,
        )

    def unpacked(self) -> np.ndarray:
        """Return the decompressed array."""
        n_bytes = math.prod(self.shape) * np.dtype(self.dtype).itemsize
        return np.frombuffer(
            pa.decompress(self.content, n_bytes, "zstd", asbytes=True), self.dtype
        ).reshape(self.shape)


class ReplicatedRows(NamedTuple):
    """The row data needed to compute gradients and hessians. ``margins`` has shape (classes, rows)."""

    places: np.ndarray
    labels: np.ndarray
    margins: np.ndarray


def ordered_payloads(messages: Iterable[BlockMessage]) -> list:
    """Return the message payloads sorted by sender, which matches the shard's row order."""
    return [
        message.content
        for message in sorted(messages, key=lambda message: message.sender)
    ]


def lend_postings(
    n_shards: int, block: ExampleBlock
) -> Iterator[tuple[int, BlockMessage]]:
    """Partition a block's postings by shard, yielding each shard's row count and postings."""
    for shard, row_indices, postings in block.postings.dealt(
        block.common.terms, n_shards
    ):
        yield shard, BlockMessage(int(block.places[0]), (len(row_indices), postings))


def merge_postings(
    messages: Iterator[BlockMessage],
) -> Iterator[FrequentTerms | Postings]:
    """Merge a shard's postings, yielding frequent terms first and then rare terms in chunks of whole terms."""
    row_counts, parts = zip(*ordered_payloads(messages))
    terms, sizes = next(
        merge_in_batches(
            Histogram(part.terms, part.sizes.astype(complex)) for part in parts
        )
    )
    is_rare = ~is_frequent(sizes.real)
    if not is_rare.all():
        yield FrequentTerms.pack(terms[~is_rare], parts, row_counts)
        parts = [
            part.of_terms(np.flatnonzero(is_rare[np.searchsorted(terms, part.terms)]))
            for part in parts
        ]
        terms, sizes = terms[is_rare], sizes[is_rare]
    chunk_start_terms = terms[
        find_run_starts((np.cumsum(sizes) - sizes).real // _WEIGHTS_PER_STEP)
    ]

    def iter_chunks(
        part: Postings, row_offset: np.int64
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        posting_slice = slice(0)
        bounds = [
            *np.searchsorted(part.terms, chunk_start_terms).tolist(),
            len(part.terms),
        ]
        for term_slice in map(slice, bounds, bounds[1:]):
            posting_slice = slice(
                posting_slice.stop, posting_slice.stop + part.sizes[term_slice].sum()
            )
            chunk = Postings(
                part.terms[term_slice],
                part.sizes[term_slice],
                part.bins[posting_slice],
                part.rows[posting_slice],
            )
            yield chunk.as_keys(), chunk.rows + row_offset

    for aligned_chunks in zip(
        *map(iter_chunks, parts, np.cumsum(row_counts) - row_counts)
    ):
        keys, rows = map(np.concatenate, zip(*aligned_chunks))
        order = np.argsort(keys, kind="stable")
        yield Postings.pack(keys[order], rows[order], sum(row_counts))


def send_rows(
    block: ExampleBlock, state: RowState
) -> Iterator[tuple[int, BlockMessage]]:
    """Yield a message for each shard with a replica of its rows from this block."""
    for shard, row_indices in block.members.items():
        replica = ReplicatedRows(
            block.places[row_indices],
            block.labels[row_indices],
            state.margins.take(row_indices, axis=1),
        )
        yield shard, BlockMessage(int(block.places[0]), replica)


def merge_rows(messages: Iterator[BlockMessage]) -> Iterator[ReplicatedRows]:
    """Concatenate a shard's replicated rows and yield them in chunks."""
    columns = [
        np.concatenate(parts, axis=-1) for parts in zip(*ordered_payloads(messages))
    ]
    for start in range(0, len(columns[0]), _ROWS_PER_STEP):
        yield ReplicatedRows(
            *(column[..., start : start + _ROWS_PER_STEP] for column in columns)
        )


def send_leaves(
    forest: Forest, block: ExampleBlock, _: RowState
) -> Iterator[tuple[int, BlockMessage]]:
    """Yield each shard's leaf indices per tree and row. A leaf index takes one byte, versus eight for a margin."""
    leaf_indices = block.leaves(forest) - forest.roots[:, None]
    leaf_indices = leaf_indices.astype(np.min_scalar_type(leaf_indices.max()))
    for shard, row_indices in block.members.items():
        yield shard, BlockMessage(
            int(block.places[0]), Compressed.of(leaf_indices.take(row_indices, axis=1))
        )


def add_leaves(
    values: np.ndarray,
    roots: np.ndarray,
    pieces: Iterator[BlockMessage | ReplicatedRows],
) -> Iterator[ReplicatedRows]:
    """Add the leaf values of one tree per class to a shard's margins. Leaf index messages must precede the rows."""
    messages, leaf_indices, row_offset = [], None, 0
    for item in pieces:
        if isinstance(item, BlockMessage):
            messages.append(item)
            continue
        if leaf_indices is None:
            leaf_indices = np.concatenate(
                [payload.unpacked() for payload in ordered_payloads(messages)], axis=1
            )
        leaves = (
            leaf_indices[:, row_offset : row_offset + len(item.labels)] + roots[:, None]
        )
        yield item._replace(margins=item.margins + values[leaves])
        row_offset += len(item.labels)
