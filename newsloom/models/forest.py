"""Decision trees over sparse term weights, stored as arrays for vectorized batch traversal."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass
class Node:
    """Either a split on ``term``, with a child node index for each outcome, or a ``leaf`` value."""

    term: int | None = None
    threshold: float | None = None
    below: int | None = None
    above: int | None = None
    missing: int | None = None
    gain: float | None = None
    leaf: float | None = None


class Tree(NamedTuple):
    """A decision tree whose leaf values are added to the margin of one class. The first node is the root."""

    class_code: int
    nodes: list[Node]


class SparseColumns(NamedTuple):
    """The non-zero entries of a document-term matrix, sorted by term."""

    n_rows: int
    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities. Both have shape (classes, rows)."""
    exponentials = np.exp(margins - margins.max(axis=0))
    return exponentials / exponentials.sum(axis=0)


class Forest:
    """A tree ensemble with consecutively indexed nodes. ``roots[tree]`` is the index of a tree's root."""

    def __init__(self, trees: Sequence[Tree]):
        nodes = [node for tree in trees for node in tree.nodes]
        sizes = np.array([len(tree.nodes) for tree in trees], dtype=np.int64)
        self.class_codes = [tree.class_code for tree in trees]
        self.roots = np.cumsum(sizes) - sizes
        self.values = np.array([node.leaf or 0.0 for node in nodes])
        self._tree_of = np.repeat(np.arange(len(trees)), sizes)
        self._terms = np.array(
            [-1 if node.term is None else node.term for node in nodes], dtype=np.int64
        )
        self.split_terms = np.unique(self._terms[self._terms >= 0])
        self._thresholds = np.array([node.threshold or 0.0 for node in nodes])
        children = np.array(
            [(node.below or 0, node.above or 0, node.missing or 0) for node in nodes],
            dtype=np.int64,
        )
        children = children.reshape(-1, 3) + self.roots[self._tree_of, None]

        self._levels = []
        level = self.roots
        while len(level := level[self._terms[level] >= 0]):
            if len(self._levels) >= sizes.max():
                raise ValueError("The nodes of a tree form a cycle.")
            self._levels.append(level)
            level = np.unique(children[level])
        # Each node's default leaf: the one a document reaches if every term along the path is missing.
        self._exits = np.arange(len(nodes), dtype=np.int32)
        for level in reversed(self._levels):
            self._exits[level] = self._exits[children[level, 2]]
        self._exits_below, self._exits_above = (
            self._exits[children[:, 0]],
            self._exits[children[:, 1]],
        )

    def leaves(self, matrix: SparseColumns) -> np.ndarray:
        """Return the leaf that each document reaches in each tree, with shape (trees, rows).

        Features are sparse, so every document starts at the root's default (all-missing) leaf. At each level, only
        documents that contain a split's term and are still assigned to that split's default leaf are rerouted.
        """
        current_leaves = np.repeat(self._exits[self.roots], matrix.n_rows)
        for level in self._levels:
            starts = np.searchsorted(matrix.terms, self._terms[level], side="left")
            counts = (
                np.searchsorted(matrix.terms, self._terms[level], side="right") - starts
            )
            entries = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(self._tree_of[level] * matrix.n_rows, counts)
                + matrix.rows[entries]
            )
            matches = np.flatnonzero(
                current_leaves[flat_indices] == np.repeat(self._exits[level], counts)
            )
            splits = np.repeat(level, counts)[matches]
            is_below = matrix.weights[entries[matches]] < self._thresholds[splits]
            current_leaves[flat_indices[matches]] = np.where(
                is_below, self._exits_below[splits], self._exits_above[splits]
            )
        return current_leaves.reshape(len(self.roots), matrix.n_rows)

    def add_margins(self, margins: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return ``margins`` (classes, rows) plus the values of ``leaves``, which may cover only the first trees."""
        margins = margins.copy()
        for class_code, tree_leaves in zip(self.class_codes, leaves):
            margins[class_code] += self.values[tree_leaves]
        return margins
