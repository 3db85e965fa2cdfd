"""Run hundreds of passes over immutable blocks of rows, each with a small state that is updated between passes.

Boosting is the only place where the library uses RDDs, as MLlib's own trees do. Co-partitioned RDDs can be read
together without a shuffle, so the state can be stored separately from the blocks and a shard's cached data stays on
its executor. There is also no query plan to grow or to optimise on every pass. Tasks are stateless: any partition
that an executor loses is recomputed from the checkpoints in the shared directory.

Defining the RDDs of a pass takes about as long as running one of its stages, so it overlaps with the previous pass.
The pass's functions are not known at that point, so they reach the tasks through a Spark local property. The
properties of earlier levels stay set, so their lost partitions can be recomputed too.
"""

import base64
import functools
import gc
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import numpy as np
from pyspark import RDD, AccumulatorParam, StorageLevel, TaskContext, cloudpickle

# The rows are already pickled. A serialised storage level would compress them and add decompression to every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_WORKING_MEMORY_BYTES = 16 << 20
# The Spark local property that holds the serialised functions of a level's pass.
_FUNCTIONS_PROPERTY = "newsloom.pass.{}"


@functools.cache
def _reduce_worker_gc_overhead() -> None:
    """Freeze existing objects, as workers run GC after every task and scanning modules can outlast a short task."""
    gc.freeze()
    # The C allocator retains free memory in proportion to the largest array it has freed. Until it frees a large one,
    # it returns a task's temporary arrays to the OS and remaps their pages many times per task.
    np.empty(_WORKING_MEMORY_BYTES, np.uint8)


def _attach_block_states(entries: Iterator[tuple], has_states: bool) -> Iterator[tuple]:
    """Join a partition's states and blocks by id, yielding ``(block_id, block, state)``. States must come first."""
    _reduce_worker_gc_overhead()
    states = {}
    for block_id, value in entries:
        if has_states and block_id not in states:
            states[block_id] = value
        else:
            yield block_id, value, states.pop(block_id, None)


def _serialize_functions(*functions: Callable) -> str:
    return base64.b64encode(
        zlib.compress(cloudpickle.dumps(functions), level=1)
    ).decode()


def _load_pass_functions(level: int) -> tuple[Callable, ...]:
    encoded = TaskContext.get().getLocalProperty(_FUNCTIONS_PROPERTY.format(level))
    return cloudpickle.loads(zlib.decompress(base64.b64decode(encoded)))


def dealt(pairs: RDD, n_shards: int) -> RDD:
    """Partition ``(shard, payload)`` pairs by shard."""
    shuffled = pairs.partitionBy(n_shards, int)
    # All these RDDs hold pickled batches. Unless they declare the same serializer, a union needs an extra Python worker.
    return RDD(shuffled._jrdd, shuffled.context, shuffled.context.serializer)


def concat_partitionwise(first: RDD, *others: RDD) -> RDD:
    """Union co-partitioned RDDs, concatenating their corresponding partitions in argument order."""
    union_jrdd = functools.reduce(
        lambda acc, rdd: acc.union(rdd._jrdd), others, first._jrdd
    )
    return RDD(union_jrdd, first.context, first.context.serializer)


def _build_cached_shards(pairs: RDD, combine_fn: Callable) -> RDD:
    """Apply ``combine_fn`` to the payloads of each non-empty shard and cache the output on the executors."""

    def combine_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        _reduce_worker_gc_overhead()
        if first := next(partition, None):
            shard = first[0]
            yield from (
                (shard, value)
                for value in combine_fn(
                    payload for _, payload in chain([first], partition)
                )
            )

    return pairs.mapPartitions(combine_partition, preservesPartitioning=True).persist(
        _STORAGE_LEVEL
    )


class _DictAccumulatorParam(AccumulatorParam):
    """Merges dicts by key, so updates from retried tasks are idempotent."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


class Passes:
    """Manages blocks that are checkpointed and cached once, their states, and the shard data derived from both.

    Not thread-safe. Use it as a context manager to release all cached data on exit.
    """

    def __init__(self, blocks: RDD, n_tasks: int):
        """``blocks`` holds ``(block_id, block)`` pairs. The session must have a checkpoint directory."""
        self._blocks = blocks.partitionBy(n_tasks, int).mapPartitions(
            iter, preservesPartitioning=True
        )
        self._blocks.persist(_STORAGE_LEVEL).checkpoint()
        self._blocks.count()
        self._results = blocks.context.accumulator({}, _DictAccumulatorParam())
        self._states: list[RDD] = []
        self._shuffles: list[RDD] = []
        self._shards: list[RDD] = []
        self._lent: list[RDD] = []
        self._copies: list[RDD] = []
        self._copy_shuffles: list[RDD] = []
        self._next_pass: tuple[RDD, RDD] | None = None
        self._meanwhile = ThreadPoolExecutor(max_workers=1)

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_) -> None:
        self._meanwhile.shutdown()
        self._release(n_states_kept=0)
        for static_rdd in [self._blocks, *self._lent]:
            static_rdd.unpersist()

    def _release(self, n_states_kept: int) -> None:
        self._next_pass = None
        while self._shards:
            self._shuffles.pop().cleanShuffleDependencies()
            self._shards.pop().unpersist()
            self._blocks.context.setLocalProperty(
                _FUNCTIONS_PROPERTY.format(len(self._shards)), None
            )
        while len(self._states) > n_states_kept:
            self._states.pop(0).unpersist()
        while self._copy_shuffles:
            self._copy_shuffles.pop().cleanShuffleDependencies()
        while len(self._copies) > n_states_kept:
            self._copies.pop(0).unpersist()

    def _entries(self) -> RDD:
        return (
            concat_partitionwise(self._states[-1], self._blocks)
            if self._states
            else self._blocks
        )

    def lend(self, n_shards: int, emit_fn: Callable, combine_fn: Callable) -> None:
        """Cache static data on the shards for all later passes.

        ``emit_fn(block)`` yields ``(shard, payload)`` pairs, and ``combine_fn`` builds a shard's data from its payloads.
        """
        shuffled = dealt(self._blocks.values().flatMap(emit_fn), n_shards)
        self._lent.append(_build_cached_shards(shuffled, combine_fn))
        self._lent[-1].checkpoint()
        self._lent[-1]._jrdd.count()
        shuffled.cleanShuffleDependencies()

    def advance(self, update_fn: Callable, cut_lineage: bool) -> None:
        """Set each block's state to ``update_fn(block, previous state or None)``, computed once by the next pass."""
        has_states = bool(self._states)

        def update_states(entries: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (key, update_fn(block, state))
                for key, block, state in _attach_block_states(entries, has_states)
            )

        self._release(n_states_kept=1)
        self._states.append(
            self._entries()
            .mapPartitions(update_states, preservesPartitioning=True)
            .persist(_STORAGE_LEVEL)
        )
        if cut_lineage:
            self._states[-1].checkpoint()

    def copy_states(
        self, n_shards: int, emit_fn: Callable, combine_fn: Callable, afresh: bool
    ) -> None:
        """Refresh the shards' state replicas during the next pass. Call this after :meth:`advance`.

        ``emit_fn(block, state)`` yields ``(shard, payload)`` pairs. ``combine_fn`` builds a shard's replicas from its
        payloads, followed by its previous replicas unless ``afresh`` is set. Only ``afresh`` truncates their lineage.
        """

        def emit_payloads(entries: Iterator[tuple]) -> Iterator[tuple]:
            return (
                pair
                for _, block, state in _attach_block_states(entries, has_states=True)
                for pair in emit_fn(block, state)
            )

        self._copy_shuffles.append(
            dealt(self._entries().mapPartitions(emit_payloads), n_shards)
        )
        previous = [] if afresh else self._copies[-1:]
        self._copies.append(
            _build_cached_shards(
                concat_partitionwise(self._copy_shuffles[-1], *previous), combine_fn
            )
        )

    def summarize_in_shards(
        self, n_shards: int, scatter: Callable, gather: Callable
    ) -> list:
        """Run a sharded aggregation that is too large for one machine, and return each shard's result.

        ``scatter`` maps a task's ``(block, state)`` pairs to ``(shard, payload)`` pairs, which are shuffled by shard.
        ``gather`` reduces a shard's payloads to a small result and a cache entry. The cache entry stays on the executor
        and follows the same shard's payloads in the next pass, unless the states advance. After it come the shard's
        state replicas, and finally its static data from :meth:`lend`.
        """
        accumulator = self._results
        level = len(self._shards)
        shuffled, shards = self._next_pass or self._define_pass(n_shards)
        self._shuffles.append(shuffled)
        self._shards.append(shards.persist(_STORAGE_LEVEL))
        shards.context.setLocalProperty(
            _FUNCTIONS_PROPERTY.format(level), _serialize_functions(scatter, gather)
        )
        next_pass_future = self._meanwhile.submit(self._define_pass, n_shards)
        # Use the accumulator, as collecting from the cached rows would deserialise every cache entry in Python again.
        # That fallback is needed only if a task found its row cached by an attempt that failed before reporting it.
        accumulator.value = {}
        n_results = shards._jrdd.count()
        self._next_pass = next_pass_future.result()
        results = [
            result
            for (result_level, _), result in accumulator.value.items()
            if result_level == level
        ]
        return results if len(results) == n_results else shards.keys().collect()

    def _define_pass(self, n_shards: int) -> tuple[RDD, RDD]:
        """Define the next level's RDDs: the shuffled payloads and each shard's ``(result, cache entry)`` pair."""
        accumulator = self._results
        level = len(self._shards)

        def scatter_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
            scatter, _ = _load_pass_functions(level)
            return scatter(
                (block, state)
                for _, block, state in _attach_block_states(entries, has_states=True)
            )

        def gather_partition(shard: int, pairs: Iterator[tuple]) -> Iterator[tuple]:
            _, gather = _load_pass_functions(level)
            _reduce_worker_gc_overhead()
            if first := next(pairs, None):
                result, cache_entry = gather(
                    payload for _, payload in chain([first], pairs)
                )
                accumulator.add({(level, shard): result})
                yield result, cache_entry

        shuffled = dealt(self._entries().mapPartitions(scatter_partition), n_shards)
        payloads = concat_partitionwise(
            shuffled, *self._shards[-1:], *self._copies[-1:], *self._lent
        )
        shards = payloads.mapPartitionsWithIndex(
            gather_partition, preservesPartitioning=True
        )
        # setName forces Spark to create the JVM RDD now instead of on first use.
        return shuffled, shards.setName(f"level {level}")
