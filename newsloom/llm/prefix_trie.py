"""Build a prefix trie over conversation turns and measure the savings from deduplicating shared prefixes.

Each turn is hashed to a 128-bit big-endian id and each conversation is keyed by its concatenated ids, so no text is
shuffled. The keys are range-partitioned, which spreads a common prefix or a heavily duplicated conversation across as
many tasks as needed. Each partition is processed with adaptive radix trees (see ``trie_nodes``), and a second pass
merges the few nodes that span partition boundaries.

A key holds one *band*: a chunk of at most ``band_turns`` turns. Longer conversations are split across several keys,
and windows over a whole conversation only see one narrow row per band.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    desc,
    lead,
    length,
    lit,
    lpad,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from newsloom.llm.documents import text_or_empty
from newsloom.llm.trie_nodes import (
    BRANCH_COLUMNS,
    ID_BYTES,
    ROW_SCHEMA,
    build_trie_nodes,
)
from newsloom.llm.turns import TURNS_PER_TASK, number_turns
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.session import ship_package, stage_as_parquet

NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_BAND_KEY = ["conv_id", "first_depth"]
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class TrieLimits:
    """Size limits per key, per radix tree and per ranking task. They do not affect the resulting trie."""

    band_turns: int = 256
    tree_bytes: int = 1 << 20
    turns_per_task: int = TURNS_PER_TASK


def _turn_id() -> Column:
    role = text_or_empty("role")
    text = text_or_empty("text")
    return unhex(
        substring(sha2(concat_ws(":", length(role), role, text), 256), 1, 2 * ID_BYTES)
    )


def _halves_to_id(halves: Sequence[Column]) -> Column:
    return unhex(concat(*[lpad(F.hex(half), ID_BYTES, "0") for half in halves]))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id list incrementally, without buffering it. Input must be sorted by node and chunk."""

    def iter_digests() -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for node_id, chunks in groupby(rows, itemgetter("node_id")):
            digest = hashlib.sha256(next(chunks)["listed"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['listed']}".encode())
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct turn prefix; ``ends`` maps each conversation to its terminal node.

    Each node has ``node_id``, ``parent_id``, ``depth`` and ``n_children``, plus the ``turn_id`` and ``size`` of its
    last turn. ``n_convs`` counts the conversations that share the prefix, ``conv_id`` is their minimum id, and
    ``parent_conv_id`` is the parent's ``conv_id``. Over the node's subtree, including the node itself, ``n_leaves``
    counts the leaves and ``saved_tokens`` is the total size saved by storing only one copy of each node's turn.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Join each node to its last turn's ``role`` and ``text``, giving the prefix-deduplicated conversations."""
        join_key = ["conv_id", "turn_id"]
        turns = conversations.select(
            "conv_id",
            _turn_id().alias("turn_id"),
            text_or_empty("role"),
            text_or_empty(),
        )
        return join_by_id(self.nodes, turns.dropDuplicates(join_key), join_key, "left")

    def with_end_digests(self) -> DataFrame:
        """Add ``ends_sha256``, the hash of the sorted, comma-separated ids of the conversations ending at each node."""
        id_list = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).alias("listed")
        chunks = self.ends.groupBy(
            "node_id", shiftright("conv_id", 8).alias("stretch")
        ).agg(id_list)
        sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
            "node_id", "stretch"
        )
        digests = sorted_chunks.mapInArrow(
            _hash_lists, "node_id binary, ends_sha256 string"
        )
        return join_by_id(self.nodes, digests, "node_id", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def _build_bands(
    turns: DataFrame, conv_ids: DataFrame | None, limits: TrieLimits
) -> DataFrame:
    """Group turns by conversation and ``first_depth`` into concatenated ``turn_ids``, ``sizes`` and two hash halves."""
    first_depth = (col("place") - col("place") % limits.band_turns).alias("first_depth")
    numbered = number_turns(turns, ["turn", "turn_id"], limits.turns_per_task)
    steps = numbered.select(
        "conv_id", first_depth, struct("place", "turn_id", "size").alias("step")
    )
    if conv_ids is not None:
        root_rows = conv_ids.select(
            col("conv_id").cast("bigint"), lit(0).alias("first_depth")
        ).dropna()
        steps = steps.unionByName(root_rows, allowMissingColumns=True)
    grouped = steps.groupBy(*_BAND_KEY).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    turn_ids = unhex(
        array_join(transform("steps", lambda step: F.hex(step["turn_id"])), "")
    )
    bands = grouped.select(
        *_BAND_KEY, turn_ids.alias("turn_ids"), col("steps.size").alias("sizes")
    )
    digest = sha2(
        concat(col("first_depth").cast("string").cast("binary"), lit(b":"), "turn_ids"),
        256,
    )
    halves = [
        conv(substring(digest, pos, ID_BYTES), 16, -10).cast("bigint")
        for pos in (1, 1 + ID_BYTES)
    ]
    return bands.withColumns(
        {
            name: when(F.size("sizes") > 0, h).otherwise(0)
            for name, h in zip(_HASH_HALVES, halves)
        }
    )


def _grow(bands: DataFrame, limits: TrieLimits) -> DataFrame:
    """Build trie nodes from bands that already have their root id (``stem_*``) and subtree statistics."""

    def build_partition_nodes(branches: DataFrame, has_neighbours: bool) -> DataFrame:
        trie_rows = branches.sortWithinPartitions("key").mapInArrow(
            lambda batches: build_trie_nodes(
                batches, limits.tree_bytes, has_neighbours
            ),
            ROW_SCHEMA,
        )
        return stage_as_parquet(trie_rows, "trie")

    key = concat(
        _halves_to_id([col(f"stem_{half}") for half in _HASH_HALVES]), "turn_ids"
    )
    branches = bands.withColumns({"key": key, "n_convs": lit(1)}).select(
        *BRANCH_COLUMNS
    )
    first_pass = build_partition_nodes(
        branches.repartitionByRange("key", "conv_id"), has_neighbours=True
    )
    # Each partition emits only the branches along its two boundary keys, however many conversations it holds.
    boundary_branches = (
        first_pass.filter("key is not null").select(*BRANCH_COLUMNS).repartition(1)
    )
    return first_pass.filter("key is null").union(
        build_partition_nodes(boundary_branches, has_neighbours=False)
    )


def _with_band_roots(bands: DataFrame) -> DataFrame:
    """Add the halves of each band's root node id (``stem_*``) and ``goes_on``, true if another band follows."""
    window = Window.partitionBy("conv_id").orderBy("first_depth")
    root_halves = [
        bit_xor(half).over(window).bitwiseXOR(col(half)).alias(f"stem_{half}")
        for half in _HASH_HALVES
    ]
    has_next_band = lead("first_depth").over(window).isNotNull().alias("goes_on")
    return join_by_id(
        bands, bands.select(*_BAND_KEY, *root_halves, has_next_band), _BAND_KEY
    )


def _with_subtree_stats(bands: DataFrame, limits: TrieLimits) -> DataFrame:
    """Add each conversation's contribution to the statistics of the subtree below each of its bands.

    Nodes for all bands after the first are built once, and each is attributed to its minimum ``conv_id``. That
    conversation also passes through all the node's ancestors, so summing over conversations gives the ancestors'
    totals without a separate pass per band.
    """
    seeded = bands.withColumns(
        dict.fromkeys(_SUBTREE_COLUMNS, lit(0))
        | {"n_children": col("goes_on").cast("int")}
    )
    nodes = _grow(seeded.filter("first_depth > 0"), limits)
    band_offset = (col("depth") - 1) % limits.band_turns
    prev_band_depth = (col("depth") - 1 - band_offset - limits.band_turns).alias(
        "first_depth"
    )
    band_stats = nodes.groupBy("conv_id", prev_band_depth).agg(
        count_if(band_offset == 0).alias("n_children"),
        count_if(col("n_children") == 0).alias("n_leaves"),
        F.sum((col("n_convs") - 1) * col("size")).alias("saved_tokens"),
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("first_depth"))
    next_band = join_by_id(
        bands.select(*_BAND_KEY), band_stats, _BAND_KEY, "left"
    ).fillna(0)
    totals = next_band.withColumns(
        {name: F.sum(name).over(suffix_window) for name in ("n_leaves", "saved_tokens")}
    )
    return join_by_id(bands, totals, _BAND_KEY)


def build_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Callable[[Column], Column] = length,
    limits: TrieLimits = TrieLimits(),
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows. The root has depth 0 and no turn.

    ``conv_ids`` optionally lists conversations to include at the root even if they have no turns. ``size`` measures
    a text, in code points by default. Turns are compared by the SHA-256 of role and text, truncated to 128 bits.

    A null ``turn`` sorts first, and a null role or text is treated as empty. Duplicate rows count as separate turns,
    and ties on turn number are broken by turn id. Rows with a null ``conv_id`` are dropped. Long texts are not
    truncated. Empty input produces no nodes, not even a root. Extra columns are ignored, regardless of their names.
    """
    ship_package(conversations.sparkSession)
    turn_cols = _turn_id().alias("turn_id"), size(text_or_empty()).cast("bigint").alias(
        "size"
    )
    turns = conversations.select(
        col("conv_id").cast("bigint"), "turn", *turn_cols
    ).dropna(subset="conv_id")
    bands = stage_as_parquet(
        _build_bands(stage_as_parquet(turns, "turns"), conv_ids, limits), "bands"
    )

    root_defaults = {f"stem_{half}": lit(0).cast("bigint") for half in _HASH_HALVES} | {
        "goes_on": lit(False)
    }
    linked_bands = bands.withColumns(
        root_defaults | dict.fromkeys(_SUBTREE_COLUMNS, lit(0))
    )
    if not bands.filter("first_depth > 0").isEmpty():
        is_long = (col("first_depth") > 0) | (F.size("sizes") == limits.band_turns)
        long_bands = _with_subtree_stats(
            stage_as_parquet(_with_band_roots(bands.filter(is_long)), "bands"), limits
        )
        linked_bands = linked_bands.filter(~is_long).unionByName(
            stage_as_parquet(long_bands, "bands")
        )

    nodes = _grow(linked_bands, limits)
    band_roots = nodes.filter("is_joint").select(
        col("node_id").alias("parent_id"), col("conv_id").alias("at_joint")
    )
    nodes = lookup_join(nodes, band_roots, "parent_id", "left", salt_by="conv_id")
    nodes = nodes.withColumn("parent_conv_id", coalesce("parent_conv_id", "at_joint"))
    last_node_id = _halves_to_id(
        [col(f"stem_{half}").bitwiseXOR(col(half)) for half in _HASH_HALVES]
    )
    return PrefixTrie(
        nodes.select(*NODE_STAT_COLUMNS, "node_id", "parent_id", "turn_id", "size"),
        linked_bands.filter("not goes_on").select(
            "conv_id", last_node_id.alias("node_id")
        ),
    )
