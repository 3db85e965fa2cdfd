"""Executor-side logic for the map and reduce stages of one split search pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np

from newsloom.models.boosting import histograms
from newsloom.models.boosting.examples import (
    ExampleBlock,
    Postings,
    RowState,
    group_by_shard,
)
from newsloom.models.boosting.histograms import (
    EMPTY_HISTOGRAM,
    SLOT_SHIFT,
    SplitCollector,
    Histogram,
    Split,
    merge_in_batches,
)
from newsloom.models.boosting.settings import BIN_BITS, BoostingSettings
from newsloom.models.boosting.shards import (
    Compressed,
    BlockMessage,
    ReplicatedRows,
    ordered_payloads,
)
from newsloom.models.boosting.trunks import FrequentTerms, LevelRows
from newsloom.models.forest import Forest, softmax

# A task flushes its histogram at this size (about 200 MB) to limit memory use.
_MAX_HISTOGRAM_ENTRIES = 8_000_000
# The shuffle buffers up to a thousand records, so each chunk must be small.
_ENTRIES_PER_CHUNK = 1 << 13


class TrainingLayout(NamedTuple):
    """A training run's number of classes, number of term shards, and quantization step for derivatives."""

    n_classes: int
    n_shards: int
    grid: float


class SplitSearchResult(NamedTuple):
    """A shard's best split for each node, and each node's derivative sums."""

    splits: list[Split]
    totals: np.ndarray


class _ShardCache(NamedTuple):
    """Data cached for a shard's next pass: the level's histogram, each row's slot, and the root sums per batch."""

    histogram: Histogram
    slots: np.ndarray | None
    roots: list[np.ndarray | None]


_ShardPayload = (
    Histogram
    | BlockMessage
    | ReplicatedRows
    | FrequentTerms
    | Postings
    | _ShardCache
    | np.ndarray
)


def _bernoulli_sample_mask(
    ids: np.ndarray, seed: np.uint64, fraction: float
) -> np.ndarray:
    """Return a Bernoulli sample mask from a seeded SplitMix64 hash of each id, identical in every task and pass."""
    if fraction >= 1:
        return np.ones(len(ids), bool)
    hashes = ids.view(np.uint64) + seed
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes < np.uint64(fraction * 2**64)


@dataclass(frozen=True, eq=False)
class BoostingIteration:
    """Computes the derivatives and the row and term samples used to fit the trees of iteration ``number``."""

    settings: BoostingSettings
    layout: TrainingLayout
    number: int

    @cached_property
    def _seeds(self) -> list[np.ndarray]:
        entropies = (
            [self.settings.seed, self.number, code]
            for code in range(self.layout.n_classes)
        )
        return [
            np.random.SeedSequence(entropy).generate_state(2, np.uint64)
            for entropy in entropies
        ]

    def draws_terms(self, class_code: int, terms: np.ndarray) -> np.ndarray:
        """Return a mask of the terms sampled as split candidates for the class's tree."""
        return _bernoulli_sample_mask(
            terms, self._seeds[class_code][1], self.settings.term_share
        )

    def row_state(
        self,
        new_forests: Sequence[Forest],
        block: ExampleBlock,
        previous: RowState | None,
    ) -> RowState:
        """Add ``new_forests`` to the margins and recompute each sampled row's gradient and hessian."""
        margins = (
            previous.margins
            if previous
            else np.zeros((self.layout.n_classes, len(block.labels)))
        )
        for forest in new_forests:
            margins = forest.add_margins(margins, block.leaves(forest))
        return RowState(margins, self.derivatives(block.places, block.labels, margins))

    def derivatives(
        self, row_ids: np.ndarray, labels: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Return the gradients and hessians as a classes x rows array, with 0 for unsampled rows."""
        codes = range(self.layout.n_classes)
        grid = self.layout.grid
        probabilities = softmax(margins)
        # The grid step is a power of two, so multiplying by its inverse is as exact as dividing, and faster.
        gradients = np.rint(
            (probabilities - np.equal.outer(codes, labels)) * (1 / grid)
        )
        hessians = np.maximum(
            np.rint(probabilities * (1 - probabilities) * (2 / grid)), 1
        )
        derivatives = np.empty(margins.shape, complex)
        scales = grid
        if (fraction := self.settings.row_share) < 1:
            scales = grid * np.array(
                [
                    _bernoulli_sample_mask(row_ids, self._seeds[code][0], fraction)
                    for code in codes
                ]
            )
        np.multiply(gradients, scales, out=derivatives.real)
        np.multiply(hessians, scales, out=derivatives.imag)
        return derivatives


@dataclass(frozen=True, eq=False)
class SplitSearch:
    """Finds the best split of every node in one level of the ``growing`` trees.

    Slot ``i`` is the node ``summed_nodes[i]``. Below the roots, its sibling has slot ``len(parents) + i``, and
    their parent had slot ``parents[i]`` in the previous pass. ``totals`` are the derivative sums per slot;
    the root totals start at zero and are computed during the pass.
    """

    iteration: BoostingIteration
    growing: Forest
    summed_nodes: np.ndarray
    parents: np.ndarray
    totals: np.ndarray

    def scatter(
        self, blocks: Iterator[tuple[ExampleBlock, RowState]]
    ) -> Iterator[tuple[int, _ShardPayload]]:
        """Emit each shard's partial common-term histogram and the branches its rows took at the latest splits."""
        n_shards = self.iteration.layout.n_shards
        root_sums = []
        branches = []
        slot_of_node = self._slot_table(len(self.growing.values), self.summed_nodes)

        def build_common_histograms() -> Iterator[Histogram]:
            for block, state in blocks:
                root_sums.append(state.derivatives.sum(axis=1))
                slots = np.where(
                    state.derivatives.imag > 0,
                    slot_of_node[block.leaves(self.growing)],
                    self._no_slot,
                )
                for shard, rows in block.members.items() if len(self.parents) else ():
                    is_summed = np.packbits(
                        slots.take(rows, axis=1) != self._no_slot, axis=1
                    )
                    branches.append(
                        (
                            shard,
                            BlockMessage(
                                int(block.places[0]),
                                (len(rows), Compressed.of(is_summed)),
                            ),
                        )
                    )
                yield from map(
                    Histogram.collapsed,
                    self._weigh(block.common, slots, state.derivatives),
                )

        for merged in merge_in_batches(
            build_common_histograms(), _MAX_HISTOGRAM_ENTRIES
        ):
            for shard, indices in group_by_shard(
                (merged.keys & (1 << SLOT_SHIFT) - 1) >> BIN_BITS, n_shards
            ):
                for start in range(0, len(indices), _ENTRIES_PER_CHUNK):
                    yield shard, merged.take(
                        indices[start : start + _ENTRIES_PER_CHUNK]
                    )
        yield from branches
        if root_sums and not len(self.parents):
            yield from dict.fromkeys(range(n_shards), sum(root_sums)).items()

    def gather(
        self, payloads: Iterator[_ShardPayload]
    ) -> tuple[SplitSearchResult, _ShardCache]:
        """Return each node's best split among one shard's terms, and the shard's cache for the next level.

        The shard's static postings come last in ``payloads`` and are searched as a stream.
        """
        settings, cache, totals = (
            self.iteration.settings,
            _ShardCache(EMPTY_HISTOGRAM, None, []),
            self.totals,
        )
        branches, row_batches, first_static = [], [], []

        def extract_histograms() -> Iterator[Histogram]:
            nonlocal cache, totals
            for payload in payloads:
                match payload:
                    case Histogram():
                        yield payload
                    case _ShardCache():
                        cache = payload
                    case BlockMessage():
                        branches.append(payload)
                    case ReplicatedRows():
                        row_batches.append(payload)
                    case FrequentTerms() | Postings():
                        first_static.append(payload)
                        return
                    case _:
                        totals = totals + payload

        merged = next(merge_in_batches(extract_histograms()), EMPTY_HISTOGRAM)
        siblings = merged, histograms.subtract_child_histograms(
            merged, cache.histogram, self.parents
        )
        level = histograms.concat_histograms(
            histograms.prune_unsplittable_terms(hist, settings) for hist in siblings
        )
        derivatives = self._derivatives(row_batches)
        slots = self._slots(derivatives, cache.slots, branches)
        collector = SplitCollector(totals, settings)
        collector.search(level)
        level_rows = LevelRows(
            slots, self._no_slot, derivatives, self.iteration.draws_terms, collector
        )
        roots = [
            level_rows.search(*args)
            for args in zip_longest(chain(first_static, payloads), cache.roots)
        ]
        return SplitSearchResult(
            histograms.best_split_per_slot(collector.found), totals
        ), _ShardCache(level, slots, roots)

    @cached_property
    def _no_slot(self) -> np.unsignedinteger:
        """Sentinel slot for rows that are unsampled or whose node is not split further. It sorts after all others."""
        return np.min_scalar_type(len(self.totals)).type(len(self.totals))

    def _slot_table(self, size: int, positions: np.ndarray) -> np.ndarray:
        table = np.full(size, self._no_slot)
        table[positions] = np.arange(len(positions))
        return table

    def _derivatives(self, row_batches: list[ReplicatedRows]) -> np.ndarray:
        offsets = np.cumsum([0, *(len(batch.labels) for batch in row_batches)])
        derivatives = np.empty((self.iteration.layout.n_classes, offsets[-1]), complex)
        for batch, start, end in zip(row_batches, offsets, offsets[1:]):
            derivatives[:, start:end] = self.iteration.derivatives(*batch)
        return derivatives

    def _slots(
        self,
        derivatives: np.ndarray,
        previous: np.ndarray | None,
        branches: list[BlockMessage],
    ) -> np.ndarray:
        """Assign each of a shard's rows to a root slot or a child of its ``previous`` slot, as classes x rows."""
        if not branches:
            roots = np.arange(len(derivatives)).astype(self._no_slot.dtype)
            return np.where(derivatives.imag > 0, roots[:, None], self._no_slot)
        is_summed = np.hstack(
            [
                np.unpackbits(bits.unpacked(), axis=1, count=n)
                for n, bits in ordered_payloads(branches)
            ]
        )
        n_previous = int(max(previous.max(), self.parents.max())) + 1
        children = self._slot_table(
            2 * n_previous, np.r_[2 * self.parents + 1, 2 * self.parents]
        )
        return np.array(
            [
                children.take(2 * slots.astype(np.intp) + bits)
                for slots, bits in zip(previous, is_summed)
            ]
        )

    def _weigh(
        self, postings: Postings, slots: np.ndarray, derivatives: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield an unaggregated histogram per class, with one entry per sampled-term posting whose row has a slot."""
        keys = postings.as_keys()
        rows = postings.rows.astype(np.intp)
        for code, class_slots in enumerate(slots):
            posting_slots = class_slots.take(rows)
            if not (
                is_sampled := self.iteration.draws_terms(code, postings.terms)
            ).all():
                posting_slots = np.maximum(
                    posting_slots,
                    np.repeat(~is_sampled * self._no_slot, postings.sizes),
                )
            order = np.argsort(posting_slots, kind="stable")[
                : np.count_nonzero(posting_slots != self._no_slot)
            ]
            class_keys = posting_slots.take(order).astype(np.int64)
            class_keys <<= SLOT_SHIFT
            class_keys |= keys.take(order)
            yield Histogram(class_keys, derivatives[code].take(rows.take(order)))
