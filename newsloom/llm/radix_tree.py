"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node indexes its children by one byte, using the smallest of four layouts that fits them. Paths are compressed:
a non-branching byte sequence is stored once, as the prefix of the node at its end.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import Any


class Node4:
    """Layout for up to 4 children, with a parallel sorted array of their first bytes."""

    __slots__ = ("_bytes", "_children")
    capacity = 4

    def __init__(self):
        self._bytes, self._children = bytearray(), []

    def __len__(self) -> int:
        return len(self._children)

    def __iter__(self) -> Iterator["Node"]:
        return iter(self._children)

    def find(self, byte: int) -> "Node | None":
        index = self._bytes.find(byte)
        return self._children[index] if index >= 0 else None

    def add(self, child: "Node") -> None:
        index = bisect_left(self._bytes, child.prefix[0])
        self._bytes.insert(index, child.prefix[0])
        self._children.insert(index, child)


class Node16(Node4):
    """Layout for up to 16 children, looked up by binary search."""

    __slots__ = ()
    capacity = 16

    def find(self, byte: int) -> "Node | None":
        index = bisect_left(self._bytes, byte, hi=len(self._bytes) - 1)
        return self._children[index] if self._bytes[index] == byte else None


class Node48:
    """Layout for up to 48 children in insertion order, with a byte-to-slot lookup table."""

    __slots__ = ("_slots", "_children")
    capacity = 48

    def __init__(self):
        self._slots = bytearray(256)
        self._children = [None]

    def __len__(self) -> int:
        return len(self._children) - 1

    def __iter__(self) -> Iterator["Node"]:
        return (self._children[slot] for slot in self._slots if slot)

    def find(self, byte: int) -> "Node | None":
        return self._children[self._slots[byte]]

    def add(self, child: "Node") -> None:
        self._slots[child.prefix[0]] = len(self._children)
        self._children.append(child)


class Node256:
    """Layout for up to 256 children, indexed directly by byte."""

    __slots__ = ("_children",)
    capacity = 256

    def __init__(self):
        self._children = [None] * 256

    def __len__(self) -> int:
        return 256 - self._children.count(None)

    def __iter__(self) -> Iterator["Node"]:
        return filter(None, self._children)

    def find(self, byte: int) -> "Node | None":
        return self._children[byte]

    def add(self, child: "Node") -> None:
        self._children[child.prefix[0]] = child


_NEXT_LAYOUT = {Node4: Node16, Node16: Node48, Node48: Node256}


class Node:
    """A tree node with the edge label from its parent, the value of the key ending here, and any children."""

    __slots__ = ("prefix", "value", "children")

    def __init__(
        self,
        prefix: bytes,
        value: Any = None,
        children: Node4 | Node48 | Node256 | None = None,
    ):
        self.prefix = prefix
        self.value = value
        self.children = children

    def adopt(self, child: "Node") -> None:
        """Add a child, growing to the next layout if the current one is full."""
        if self.children is None:
            self.children = Node4()
        elif len(self.children) == self.children.capacity:
            old_children, self.children = (
                self.children,
                _NEXT_LAYOUT[type(self.children)](),
            )
            for old_child in old_children:
                self.children.add(old_child)
        self.children.add(child)

    def split(self, n_bytes: int) -> None:
        """Truncate the prefix to ``n_bytes``, moving its suffix, the value and the children to a single new child."""
        suffix_node = Node(self.prefix[n_bytes:], self.value, self.children)
        self.prefix, self.value, self.children = self.prefix[:n_bytes], None, None
        self.adopt(suffix_node)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the common prefix length. Read as big-endian integers, the inputs first differ at their XOR's top set bit."""
    n_bytes = min(len(left), len(right))
    return (
        n_bytes
        - (
            (
                int.from_bytes(left[:n_bytes]) ^ int.from_bytes(right[:n_bytes])
            ).bit_length()
            + 7
        )
        // 8
    )


class RadixTree:
    """A map from byte strings to non-None values. A key may be a prefix of another key."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any, merge: Callable[[Any, Any], Any]) -> None:
        """Insert a key. If it already exists, its value becomes ``merge(old, value)``."""
        node, depth = self.root, 0
        while True:
            if not key.startswith(node.prefix, depth):
                node.split(_common_prefix_length(node.prefix, key[depth:]))
            depth += len(node.prefix)
            if depth == len(key):
                node.value = value if node.value is None else merge(node.value, value)
                return
            child = None if node.children is None else node.children.find(key[depth])
            if child is None:
                node.adopt(Node(key[depth:], value))
                return
            node = child

    def fold(self, combine: Callable[[bytes, Node, list], Any]) -> Any:
        """Call ``combine(path, node, child_results)`` in post-order, by ascending key, and return the root's result."""
        stack = [(b"", self.root, iter(self.root.children or ()), [])]
        while True:
            path, node, children, child_results = stack[-1]
            if child := next(children, None):
                stack.append(
                    (path + child.prefix, child, iter(child.children or ()), [])
                )
                continue
            stack.pop()
            result = combine(path, node, child_results)
            if not stack:
                return result
            stack[-1][-1].append(result)
