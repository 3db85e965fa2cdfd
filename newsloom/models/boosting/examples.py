"""Compact, binned representation of the training rows cached on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from newsloom.models.boosting.histograms import run_lengths, find_run_starts
from newsloom.models.boosting.settings import BIN_BITS
from newsloom.models.forest import Forest, SparseColumns, concat_ranges

_LAST_BIN = (1 << BIN_BITS) - 1


class Postings(NamedTuple):
    """Posting lists for sorted ``terms``. Term ``i`` has ``sizes[i]`` entries in ``rows`` and ``bins``, in bin order."""

    terms: np.ndarray
    sizes: np.ndarray
    bins: np.ndarray
    rows: np.ndarray

    @classmethod
    def pack(cls, keys: np.ndarray, rows: np.ndarray, n_rows: int) -> "Postings":
        """Build postings from parallel arrays of sorted keys and row indices below ``n_rows``."""
        starts = find_run_starts(keys >> BIN_BITS)
        bins = (keys & _LAST_BIN).astype(np.min_scalar_type(_LAST_BIN))
        rows = rows.astype(np.min_scalar_type(n_rows))
        return cls(keys[starts] >> BIN_BITS, run_lengths(starts, len(keys)), bins, rows)

    def as_keys(self) -> np.ndarray:
        """Return each posting's key, with the term id in the high bits and the bin in the low bits."""
        return np.repeat(self.terms << BIN_BITS, self.sizes) | self.bins

    def of_terms(self, term_indices: np.ndarray) -> "Postings":
        """Return the postings of the terms at the given ascending indices."""
        sizes = self.sizes[term_indices]
        indices = concat_ranges(np.cumsum(self.sizes)[term_indices] - sizes, sizes)
        return Postings(
            self.terms[term_indices],
            sizes,
            self.bins.take(indices),
            self.rows.take(indices),
        )

    def dealt(
        self, excluded_terms: np.ndarray, n_shards: int
    ) -> Iterator[tuple[int, np.ndarray, "Postings"]]:
        """Partition the postings by term shard, skipping ``excluded_terms``.

        Yields each shard, the rows that contain its terms, and its postings reindexed to those rows.
        """
        included = self.of_terms(np.flatnonzero(~np.isin(self.terms, excluded_terms)))
        keys = included.as_keys()
        for shard, indices in group_by_shard(keys >> BIN_BITS, n_shards):
            shard_rows, local_rows = np.unique(
                included.rows[indices], return_inverse=True
            )
            yield shard, shard_rows, Postings.pack(
                keys[indices], local_rows, len(shard_rows)
            )


def group_by_shard(
    terms: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with the ascending indices of its entries in ``terms``."""
    shards = (terms % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    for indices in np.split(order, find_run_starts(shards[order]))[1:]:
        yield int(shards[indices[0]]), indices


class ExampleBlock(NamedTuple):
    """Immutable data for a block of rows: their positions in a seeded permutation, their labels and their postings.

    The block aggregates the ``common`` postings locally and copies the rest to their terms' shards. ``members`` maps
    each of those shards to the rows that contain its terms.
    """

    places: np.ndarray
    labels: np.ndarray
    postings: Postings
    common: Postings
    members: dict[int, np.ndarray]

    @classmethod
    def pack(cls, postings: pa.Table, n_shards: int | None = None) -> "ExampleBlock":
        """Build a block from unsorted ``place, label, key`` postings. A row without terms has one null-key posting.

        If ``n_shards`` is set, the ``is_common`` column marks the postings that stay local. Otherwise all stay local.
        """
        positions, first_indices, rows = np.unique(
            postings["place"].to_numpy(), return_index=True, return_inverse=True
        )
        keys = postings["key"].fill_null(-1).to_numpy()
        labels = postings["label"].to_numpy()[first_indices]
        is_common = (
            postings["is_common"].fill_null(False).to_numpy()
            if n_shards
            else np.ones(len(keys), bool)
        )
        return cls.of(
            positions,
            labels,
            *(column[keys >= 0] for column in (keys, rows, is_common)),
            n_shards or 1
        )

    @classmethod
    def of(
        cls,
        positions: np.ndarray,
        labels: np.ndarray,
        keys: np.ndarray,
        rows: np.ndarray,
        is_common: np.ndarray,
        n_shards: int,
    ) -> "ExampleBlock":
        """Build a block from ascending row positions and unsorted per-posting ``keys``, ``rows`` and ``is_common``."""
        order = np.lexsort((rows, keys))
        packed = Postings.pack(keys[order], rows[order], len(positions))
        order = order[is_common[order]]
        common = Postings.pack(keys[order], rows[order], len(positions))
        rows_by_shard = {
            shard: shard_rows
            for shard, shard_rows, _ in packed.dealt(common.terms, n_shards)
        }
        return cls(positions, labels, packed, common, rows_by_shard)

    def leaves(self, forest: Forest) -> np.ndarray:
        """Return each row's leaf, shaped trees x rows. Thresholds must be bins. Only split terms are unpacked."""
        starts, ends = (
            np.searchsorted(self.postings.terms, forest.split_terms + offset)
            for offset in (0, 1)
        )
        terms, sizes, bins, rows = self.postings.of_terms(starts[starts < ends])
        return forest.leaves(
            SparseColumns(len(self.labels), np.repeat(terms, sizes), rows, bins)
        )


class RowState(NamedTuple):
    """Per-iteration state of a block's rows, shaped classes x rows. Derivatives are 0 for rows that are not sampled."""

    margins: np.ndarray
    derivatives: np.ndarray
