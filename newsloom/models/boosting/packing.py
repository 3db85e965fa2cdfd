"""Convert rows of term weights to binned blocks, shuffling the weights as packed arrays instead of one row each.

Each block sends its weights to groups partitioned by term and receives a one-byte bin index for each weight. Only
common terms are too large for a group. Their weights are sketched in place, and both paths give the same cut points.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    get,
    inline,
    pmod,
    shiftleft,
    struct,
)

from newsloom.models.boosting.bins import (
    find_bin,
    bin_terms_in_memory,
    compute_cut_points,
    sketch_weights,
)
from newsloom.models.boosting.examples import ExampleBlock, group_by_shard
from newsloom.models.boosting.histograms import run_lengths, find_run_starts
from newsloom.models.boosting.passes import dealt, concat_partitionwise
from newsloom.models.boosting.settings import BIN_BITS
from newsloom.operators.joins import lookup_join
from newsloom.session import checkpoint
from newsloom.small_tables import create_local_dataframe

# The task that bins a group uses about 100 bytes of memory per weight.
_WEIGHTS_PER_GROUP = 1_000_000


class _PackedRows(NamedTuple):
    """A block's rows sorted by ``place`` and its (term, row, weight) postings sorted by term, without common terms."""

    places: np.ndarray
    labels: np.ndarray
    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _pack_by_block(
    rows: DataFrame, n_blocks: int, pack_fn: Callable[[pa.Table], object]
) -> RDD:
    """Group rows into blocks and return a ``(block_id, pack_fn(table))`` pair for each block."""

    def serialize_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {"block": table["block"][:1], "packed": [pickle.dumps(pack_fn(table))]}
        )

    grouped = (
        rows.withColumn("block", pmod("place", n_blocks))
        .repartition(n_blocks, "block")
        .groupBy("block")
    )
    serialized_df = grouped.applyInArrow(serialize_block, "block bigint, packed binary")
    return serialized_df.rdd.map(lambda row: (row.block, pickle.loads(row.packed)))


def _pack_rows(common_terms: np.ndarray, table: pa.Table) -> _PackedRows:
    table = table.sort_by("place")
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    order = np.flatnonzero(~np.isin(terms, common_terms))
    order = order[np.argsort(terms[order], kind="stable")]
    rows = pc.list_parent_indices(table["terms"].combine_chunks()).to_numpy()
    row_ids = table["place"].to_numpy()
    labels = table["label"].to_numpy()
    return _PackedRows(
        row_ids,
        labels,
        _downcast_counts(terms[order]),
        _downcast_counts(rows[order]),
        weights[order],
    )


def _emit_weights_by_group(
    n_groups: int, numbered: tuple[int, _PackedRows]
) -> Iterator[tuple]:
    block_id, block = numbered
    for group, idx in group_by_shard(block.terms.astype(np.int64), n_groups):
        starts = find_run_starts(terms := block.terms[idx])
        yield group, (
            block_id,
            terms[starts],
            _downcast_counts(run_lengths(starts, len(idx))),
            block.weights[idx],
        )


def _bin_term_group(n_bins: int, group: int, pairs: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the group's cut points and, for each source block, the bin indices of its weights."""
    if payloads := [payload for _, payload in pairs]:
        block_ids, terms, sizes, weights = zip(*payloads)
        terms = np.concatenate(terms).astype(np.int64).repeat(np.concatenate(sizes))
        bins, cuts = bin_terms_in_memory(terms, np.concatenate(weights), n_bins)
        bins_by_block = np.split(
            bins, np.cumsum([len(chunk) for chunk in weights[:-1]], dtype=np.intp)
        )
        yield cuts, [
            (block_id, (group, block_bins))
            for block_id, block_bins in zip(block_ids, bins_by_block)
        ]


def _build_binned_blocks(
    n_groups: int, n_shards: int, pairs: Iterable[tuple]
) -> Iterator[tuple[int, ExampleBlock]]:
    """Build blocks from the groups' bin indices, the common-term postings and the packed rows, which must come last."""
    group_bins, common_postings = {}, {}
    for block_id, payload in pairs:
        if isinstance(payload, pa.Table):
            common_postings[block_id] = (
                payload["key"].to_numpy(),
                payload["place"].to_numpy(),
            )
        elif not isinstance(payload, _PackedRows):
            group_bins[block_id, payload[0]] = payload[1]
        else:
            keys = payload.terms.astype(np.int64) << BIN_BITS
            for group, idx in group_by_shard(keys >> BIN_BITS, n_groups):
                keys[idx] |= group_bins.pop((block_id, group))
            common_keys, row_ids = common_postings.pop(
                block_id, (keys[:0], payload.places[:0])
            )
            is_common = np.arange(len(keys) + len(common_keys)) >= len(keys)
            keys = np.r_[keys, common_keys]
            rows = np.r_[payload.rows, np.searchsorted(payload.places, row_ids)]
            yield block_id, ExampleBlock.of(
                payload.places, payload.labels, keys, rows, is_common, n_shards
            )


class Packing:
    """Bins rows with columns ``place``, ``label`` and the arrays ``terms`` and ``weights`` (single precision).

    Use it as a context manager to unpersist the cut points on exit.
    """

    def __init__(self, rows: DataFrame, common_terms: list[int], n_bins: int):
        self._rows = rows
        self._common_terms = common_terms
        self._n_bins = n_bins
        self._groups: RDD | None = None
        self._common_cuts: DataFrame | None = None

    def __enter__(self) -> "Packing":
        return self

    def __exit__(self, *_) -> None:
        if self._groups is not None:
            self._groups.unpersist()

    def blocks(self, n_weights: int, n_blocks: int, n_tasks: int, n_shards: int) -> RDD:
        """Return ``(block_id, block)`` pairs of similar size, distributed over ``n_tasks`` partitions by block id."""
        n_groups = n_tasks * math.ceil(n_weights / _WEIGHTS_PER_GROUP / n_tasks)
        pack_rows = partial(_pack_rows, np.array(self._common_terms, np.int64))
        rows = dealt(_pack_by_block(self._rows, n_blocks, pack_rows), n_tasks)
        groups = dealt(
            rows.flatMap(partial(_emit_weights_by_group, n_groups)), n_groups
        )
        binned = groups.mapPartitionsWithIndex(
            partial(_bin_term_group, self._n_bins)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self._groups = binned
        bin_rdds = [
            binned.values().flatMap(iter),
            *([self._common_keys(n_blocks)] if self._common_terms else []),
        ]
        payloads = concat_partitionwise(
            *(dealt(rdd, n_tasks) for rdd in bin_rdds), rows
        )
        return payloads.mapPartitions(partial(_build_binned_blocks, n_groups, n_shards))

    def _common_keys(self, n_blocks: int) -> RDD:
        entries = inline(arrays_zip("terms", "weights")).alias("term_id", "weight")
        postings = self._rows.select("place", entries).filter(
            col("term_id").isin(self._common_terms)
        )
        self._common_cuts = checkpoint(
            compute_cut_points(sketch_weights(postings, "place"), self._n_bins)
        )
        key = (shiftleft("term_id", BIN_BITS) + find_bin("weight", "cuts")).alias("key")
        keys_df = lookup_join(
            postings, self._common_cuts, "term_id", "inner", salt_by="place"
        ).select("place", key)
        return _pack_by_block(
            keys_df, n_blocks, lambda table: table.drop_columns("block")
        )

    def lower_edges(
        self, term_bins: set[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the lower edge of each ``(term, bin)``. A term's first bin has no lower edge and is omitted."""
        term_bins = sorted((term, bin_id) for term, bin_id in term_bins if bin_id)
        edges = (
            self._groups.keys()
            .flatMap(lambda cuts: cuts.lower_edges(term_bins))
            .collectAsMap()
        )
        if self._common_cuts is not None:
            rows = ({"term_id": term, "bin": bin_id} for term, bin_id in term_bins)
            bins_df = broadcast(
                create_local_dataframe(
                    self._rows.sparkSession, rows, "term_id bigint, bin int"
                )
            )
            matched_df = self._common_cuts.join(bins_df, "term_id")
            edges.update(
                matched_df.select(
                    struct("term_id", "bin"), get("cuts", col("bin") - 1)
                ).collect()
            )
        return edges
