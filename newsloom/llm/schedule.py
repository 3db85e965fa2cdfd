"""Assign a source block to each slot of a data mix, using only per-source counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.arrays import segment_ids, ranges, mix64
from newsloom.session import get_parallelism

_FEISTEL_ROUNDS = 6
_SLOTS_SCHEMA = "shard bigint, slot bigint, source_no bigint, block bigint, epoch bigint, room bigint"


def capped_shares(total: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate ``total`` by weight, capping each share and redistributing the excess to the others by weight."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (shares > caps)
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    A Feistel network permutes a domain rounded up to the next power of four and is reapplied until the result is
    in range (cycle walking), so the permutation is never materialized.
    """
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = permuted[pending] >> half_width
        right = permuted[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ mix64(mix64(keys[pending] + np.uint64(round_idx)) + right) & mask,
            )
        permuted[pending] = left << half_width | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``available``, resampling any draws beyond a source's capacity."""
    counts = np.zeros_like(available)
    while shortfall := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class Schedule:
    """Block sampling schedule for a data mix.

    Source ``s`` has ``sizes[s]`` words in blocks of ``block_words`` and contributes ``quotas[s]`` words to the mix.
    Blocks are sampled without replacement within an epoch and reshuffled between epochs. A source's partial block
    comes last in each epoch, and its final draw is truncated to meet the quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def _n_blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    @property
    def n_draws(self) -> np.ndarray:
        """Number of slots filled by each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._n_blocks(self.sizes) + self._n_blocks(remainder)

    @property
    def n_shards(self) -> int:
        """Number of shards in the mix. Only the last one may be partially filled."""
        return -(-int(self.n_draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source draw counts for all preceding shards combined and for this shard.

        The shard range is bisected repeatedly, splitting the counts with a multinomial sample seeded by the range.
        Each shard can therefore compute its counts independently, and the totals still match the quotas exactly.
        """
        low, high, counts = 0, self.n_shards, self.n_draws
        prior_counts = np.zeros_like(counts)
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (mid - low) * self.shard_blocks, counts
            )
            if shard < mid:
                high, counts = mid, left_counts
            else:
                low = mid
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
        return prior_counts, counts

    def _fill(self, shard: int) -> pa.RecordBatch:
        prior_counts, counts = self.source_counts(shard)
        sources = segment_ids(counts)
        sizes = self.sizes[sources]
        epochs, blocks = np.divmod(ranges(prior_counts, counts), self._n_blocks(sizes))
        capacity = np.minimum(
            self.quotas[sources] - epochs * sizes - blocks * self.block_words,
            self.block_words,
        )
        n_full_blocks = sizes // self.block_words
        full_idx = np.flatnonzero(blocks < n_full_blocks)
        keys = mix64(
            mix64(mix64(sources) + np.uint64(self.seed)) + epochs.astype(np.uint64)
        )
        blocks[full_idx] = permute(
            blocks[full_idx], n_full_blocks[full_idx], keys[full_idx]
        )
        slots = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(sources)
        )
        columns = [
            np.full(len(sources), shard),
            slots,
            sources,
            blocks,
            epochs,
            capacity,
        ]
        return pa.record_batch(
            columns, ["shard", "slot", "source_no", "block", "epoch", "room"]
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its source, block, epoch and word capacity (``room``)."""

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                self._fill(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        n_partitions = max(1, min(self.n_shards, get_parallelism(spark)))
        return spark.range(0, self.n_shards, 1, n_partitions).mapInArrow(
            generate_slots, _SLOTS_SCHEMA
        )
