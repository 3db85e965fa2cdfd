"""Task-side conversion of a sorted range of conversation keys into prefix trie nodes.

A key is a *base id*, the id of the node at which its band of turns begins, followed by the ids of those turns. A task
inserts its keys into a sequence of size-bounded radix trees. A node on the path of the range's first or last key may
also have conversations in other ranges, so its partial aggregate is emitted as an unfinished *branch* to merge later.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.llm.arrays import slice_batches
from newsloom.llm.radix_tree import Node, RadixTree

ID_BYTES = 16
AGGREGATE_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
BRANCH_COLUMNS = ("key", "first_depth", "sizes", *AGGREGATE_COLUMNS)

# Rows with a non-null key are unfinished branches; all others are finished nodes.
_ARROW_ROW_SCHEMA = pa.schema(
    dict.fromkeys(["node_id", "parent_id", "turn_id", "key"], pa.binary())
    | dict.fromkeys(
        ["depth", "size", "parent_conv_id", "first_depth", *AGGREGATE_COLUMNS],
        pa.int64(),
    )
    | {"sizes": pa.list_(pa.int64()), "is_joint": pa.bool_()}
)
ROW_SCHEMA = from_arrow_schema(_ARROW_ROW_SCHEMA)


@dataclass(slots=True)
class _Branch:
    """Partial aggregate of the conversations that end at a key and the finished subtrees below it.

    ``children`` holds the root rows of those subtrees, but only the ones built in the current radix tree.
    """

    first_depth: int
    sizes: list[int]
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    children: list[dict] = field(default_factory=list)

    def absorb(self, other: "_Branch") -> "_Branch":
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.children += other.children
        return self

    def totals(self) -> dict:
        return {name: getattr(self, name) for name in AGGREGATE_COLUMNS}


def _compute_node_id(key: bytes, first_depth: int) -> bytes:
    """Return the base id XORed with a hash of the starting depth and turn ids, or the base id if there are no turns."""
    base_id, turn_ids = key[:ID_BYTES], key[ID_BYTES:]
    if not turn_ids:
        return base_id
    digest = hashlib.sha256(b"%d:%b" % (first_depth, turn_ids)).digest()[:ID_BYTES]
    return (int.from_bytes(base_id) ^ int.from_bytes(digest)).to_bytes(ID_BYTES)


class _TrieOutput:
    """The finished ``nodes`` of one radix tree, and the ``unfinished`` branches on the path to a boundary key."""

    def __init__(self, branches: Iterable[dict], boundary_keys: Sequence[bytes]):
        self.edges = boundary_keys
        self.nodes = []
        self.unfinished = []
        tree = RadixTree()
        for row in branches:
            tree.insert(
                row["key"],
                _Branch(*[row[name] for name in BRANCH_COLUMNS[1:]]),
                _Branch.absorb,
            )
        tree.fold(self._climb)

    def _climb(
        self, path: bytes, node: Node, child_branches: list[_Branch | None]
    ) -> _Branch | None:
        """Walk up a radix node's prefix, emitting a trie node at each id boundary. Mid-id splits only aggregate."""
        if not (
            partials := [
                partial for partial in (node.value, *child_branches) if partial
            ]
        ):
            return None
        branch = reduce(_Branch.absorb, partials)
        for end in range(
            len(path) - len(path) % ID_BYTES, len(path) - len(node.prefix), -ID_BYTES
        ):
            key, n_turns = path[:end], end // ID_BYTES - 1
            if any(boundary_key.startswith(key) for boundary_key in self.edges):
                key_fields = {
                    "key": key,
                    "first_depth": branch.first_depth,
                    "sizes": branch.sizes[:n_turns],
                }
                self.unfinished.append(key_fields | branch.totals())
                return None
            # Only the first band emits its base node; later base nodes belong to the previous band.
            if n_turns or not branch.first_depth:
                self._finish(key, n_turns, branch)
            if not n_turns:
                return None
        return branch

    def _finish(self, key: bytes, n_turns: int, branch: _Branch) -> None:
        """Emit the node at ``key`` and update ``branch`` in place to hold the node's contribution to its parent."""
        size = branch.sizes[n_turns - 1] if n_turns else 0
        branch.n_leaves += not branch.n_children
        branch.saved_tokens += (branch.n_convs - 1) * size
        for child in branch.children:
            child["parent_conv_id"] = branch.conv_id
        row = branch.totals() | {
            "node_id": _compute_node_id(key, branch.first_depth),
            "parent_id": (
                _compute_node_id(key[:-ID_BYTES], branch.first_depth)
                if n_turns
                else None
            ),
            "turn_id": key[-ID_BYTES:] if n_turns else None,
            "depth": branch.first_depth + n_turns,
            "size": size,
            "is_joint": branch.n_children > len(branch.children),
        }
        self.nodes.append(row)
        branch.n_children, branch.children = 1, [row]


def build_trie_nodes(
    batches: Iterator[pa.RecordBatch], tree_bytes: int, has_neighbours: bool
) -> Iterator[pa.RecordBatch]:
    """Yield trie nodes from branches sorted by key, plus the boundary branches if there are neighbouring ranges.

    ``is_joint`` marks nodes with children built in another radix tree; those children have no ``parent_conv_id``.
    """
    first_key, unfinished = [], []
    for batch in slice_batches(batches, "key", tree_bytes):
        branches = batch.to_pylist()
        if has_neighbours and not first_key:
            first_key.append(branches[0]["key"])
        output = _TrieOutput(
            [*unfinished, *branches], [*first_key, branches[-1]["key"]]
        )
        unfinished = output.unfinished
        yield pa.RecordBatch.from_pylist(output.nodes, _ARROW_ROW_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        unfinished if has_neighbours else _TrieOutput(unfinished, []).nodes,
        _ARROW_ROW_SCHEMA,
    )
