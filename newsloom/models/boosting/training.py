"""The driver-side training loop, which grows the trees by one level per pass over the examples."""

import math
import sys
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode_outer,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.keys import shuffle_key
from newsloom.models.boosting import shards
from newsloom.models.boosting.histograms import Split, best_split_per_slot
from newsloom.models.boosting.packing import Packing
from newsloom.models.boosting.passes import Passes
from newsloom.models.boosting.search import (
    BoostingIteration,
    TrainingLayout,
    SplitSearchResult,
    SplitSearch,
)
from newsloom.models.boosting.settings import PLAIN, BoostingSettings
from newsloom.models.boosting.snapshots import Snapshots
from newsloom.models.forest import Forest, Node, Tree
from newsloom.sources.store import Store

_MIN_GAIN = 1e-6
_MIN_WEIGHTS_PER_TASK = 200_000
_WEIGHTS_PER_BLOCK = 1_000_000
_MAX_BLOCKS_PER_TASK = 32
# Terms above this limit are "common": blocks aggregate them locally, as a histogram is far smaller than the postings.
_MAX_WEIGHTS_PER_REPLICATED_TERM = 2_000_000
# A shard's task uses about 100 bytes per row, plus a one-time cost of a few bytes per weight.
_MAX_ROWS_PER_SHARD = 5_000_000
_MAX_WEIGHTS_PER_SHARD = 32_000_000
# Bounds the number of iterations recomputed after an executor is lost or a fit is interrupted.
_ITERATIONS_PER_CHECKPOINT = 5
# How often shards receive a full copy of their margins. In between they apply leaf updates, which grows their lineage.
_ITERATIONS_PER_SNAPSHOT = 25


class _Leaf(NamedTuple):
    """An unsplit node with the sums of its rows' gradients (real part) and hessians (imaginary part)."""

    tree: Tree
    position: int
    sums: complex


def _add_leaf(tree: Tree, sums: complex, settings: BoostingSettings) -> _Leaf:
    tree.nodes.append(Node(leaf=settings.leaf_value(sums.real, sums.imag)))
    return _Leaf(tree, len(tree.nodes) - 1, sums)


def _split_leaf(leaf: _Leaf, split: Split, settings: BoostingSettings) -> list[_Leaf]:
    """Split a leaf and return its two children, the one with the smaller hessian sum first."""
    below, above = (
        _add_leaf(leaf.tree, sums, settings)
        for sums in (leaf.sums - split.above_sums, split.above_sums)
    )
    missing = above if split.missing_goes_above else below
    child_indices = below.position, above.position, missing.position
    leaf.tree.nodes[leaf.position] = Node(
        split.term, split.threshold, *child_indices, split.gain
    )
    return sorted([below, above], key=lambda child: child.sums.imag)


def _find_best_splits(passes: Passes, search: SplitSearch) -> SplitSearchResult:
    """Return each node's highest-gain split across all shards, ordered by slot. Ties go to the lowest term ID."""
    shard_results = passes.summarize_in_shards(
        search.iteration.layout.n_shards, search.scatter, search.gather
    )
    splits = [
        split
        for result in shard_results
        for split in result.splits
        if split.gain > _MIN_GAIN
    ]
    return SplitSearchResult(best_split_per_slot(splits), shard_results[0].totals)


def _create_roots(totals: np.ndarray, settings: BoostingSettings) -> list[_Leaf]:
    return [
        _add_leaf(Tree(class_code, []), sums, settings)
        for class_code, sums in enumerate(totals.tolist())
    ]


def _grow_trees(passes: Passes, iteration: BoostingIteration) -> list[Tree]:
    """Grow one tree per class. The first pass also computes the root sums; child sums come from the parent's split."""
    settings = iteration.settings
    roots = _create_roots(np.zeros(iteration.layout.n_classes, complex), settings)
    to_aggregate, siblings, parent_slots = roots, [], []
    for _ in range(settings.max_depth):
        forest, level = Forest([root.tree for root in roots]), [
            *to_aggregate,
            *siblings,
        ]
        nodes = np.array(
            [
                forest.roots[leaf.tree.class_code] + leaf.position
                for leaf in to_aggregate
            ]
        )
        search = SplitSearch(
            iteration,
            forest,
            nodes,
            np.array(parent_slots, np.int64),
            np.array([n.sums for n in level]),
        )
        splits, totals = _find_best_splits(passes, search)
        if not parent_slots:
            level = roots = _create_roots(totals, settings)
        expansions = [
            (*_split_leaf(level[split.slot], split, settings), split.slot)
            for split in splits
        ]
        expansions = [
            expansion
            for expansion in expansions
            if expansion[1].sums.imag >= 2 * settings.min_child_weight
        ]
        if not expansions:
            break
        to_aggregate, siblings, parent_slots = zip(*expansions)
    return [root.tree for root in roots]


def _run_boosting(
    settings: BoostingSettings,
    layout: TrainingLayout,
    passes: Passes,
    snapshots: Snapshots,
) -> list[Tree]:
    trees, n_classes = snapshots.load(settings.iterations), layout.n_classes
    pending_forests = [
        Forest(trees[start : start + n_classes])
        for start in range(0, len(trees), n_classes)
    ]
    for n_completed, index in enumerate(
        range(len(pending_forests), settings.iterations)
    ):
        iteration = BoostingIteration(settings, layout, index)
        should_checkpoint = (index + 1) % _ITERATIONS_PER_CHECKPOINT == 0
        passes.advance(
            partial(iteration.row_state, pending_forests), cut_lineage=should_checkpoint
        )
        if n_completed % _ITERATIONS_PER_SNAPSHOT:
            (last_forest,) = pending_forests
            add_leaves = partial(
                shards.add_leaves, last_forest.values, last_forest.roots
            )
            passes.copy_states(
                layout.n_shards,
                partial(shards.send_leaves, last_forest),
                add_leaves,
                afresh=False,
            )
        else:
            passes.copy_states(
                layout.n_shards, shards.send_rows, shards.merge_rows, afresh=True
            )
        trees += _grow_trees(passes, iteration)
        pending_forests = [Forest(trees[-n_classes:])]
        if should_checkpoint:
            snapshots.save(index + 1, trees[-_ITERATIONS_PER_CHECKPOINT * n_classes :])
    return trees


def _choose_shard_count(
    n_rows: int, n_postings: int, n_sampled: float, n_cores: int
) -> int:
    """Return the parallelism that the sampled weights justify, multiplied as needed to bound memory per shard."""
    parallelism = min(n_cores, int(n_sampled // _MIN_WEIGHTS_PER_TASK) + 1)
    # A shard never has more rows than weights, so capping its weights also caps its rows.
    max_weights = (
        _MAX_WEIGHTS_PER_SHARD if n_rows <= _MAX_ROWS_PER_SHARD else _MAX_ROWS_PER_SHARD
    )
    return parallelism * math.ceil(n_postings / max_weights / parallelism)


def _common_terms(postings_df: DataFrame, n_rows: int) -> list[int]:
    """Return the few terms with too many weights for a single task. A term has at most one weight per row."""
    if n_rows <= _MAX_WEIGHTS_PER_REPLICATED_TERM:
        return []
    counts_df = postings_df.filter("pos is not null").groupBy("term_id").count()
    return [
        row.term_id
        for row in counts_df.filter(
            col("count") > _MAX_WEIGHTS_PER_REPLICATED_TERM
        ).collect()
    ]


def _set_thresholds(trees: list[Tree], packing: Packing, floor: float) -> None:
    """Replace each split's bin index with the bin's lower edge, or ``floor`` for bin 0. Only used edges are fetched."""
    split_nodes = [
        node for tree in trees for node in tree.nodes if node.term is not None
    ]
    bin_edges = packing.lower_edges(
        {(node.term, node.threshold) for node in split_nodes}
    )
    for node in split_nodes:
        node.threshold = (
            bin_edges[node.term, node.threshold] if node.threshold else floor
        )


def fit_trees(
    examples_df: DataFrame,
    row_id: str,
    n_classes: int,
    settings: BoostingSettings = PLAIN,
    store: Store | None = None,
) -> list[Tree]:
    """Train boosted trees on checkpointed rows with a unique ID, a class code in ``label`` and non-zero ``features``.

    Each feature is a struct of ``term_id``, ``doc_freq`` and ``weight``. The trees reference terms by ID. Each pass is
    one Spark job, and the result does not depend on partitioning. If ``store`` is given, the trees are saved every
    few iterations, and a later fit with the same examples and settings resumes from the latest snapshot.
    """
    # A hessian is at most 1/2, so rarer terms can never reach min_child_weight on one side of a split.
    usable_features = F.filter(
        "features", lambda feature: feature["doc_freq"] >= 2 * settings.min_child_weight
    )
    keyed_df = examples_df.select(
        shuffle_key(row_id, settings.seed).alias("place"),
        "label",
        usable_features.alias("usable"),
    )
    exploded_df = keyed_df.select("place", "label", posexplode_outer("usable"))
    postings_df = exploded_df.select(
        "place", "label", "pos", "col.term_id", "col.weight"
    )
    n_rows, n_postings, min_weight, max_abs_weight, checksum = postings_df.agg(
        count_if(zeroifnull("pos") == 0),
        count("*"),
        zeroifnull(F.min("weight")),
        zeroifnull(F.max(F.abs(col("weight").cast("float")))),
        F.sum(
            xxhash64("place", "label", "term_id", col("weight").cast("float")).cast(
                "decimal(20)"
            )
        ),
    ).first()
    if not n_rows:
        raise ValueError("There are no training examples.")
    if not math.isfinite(max_abs_weight):
        raise ValueError("Every weight must be a finite number in single precision.")

    n_cores = examples_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = n_postings // _WEIGHTS_PER_BLOCK + 1
    n_tasks = max(min(n_cores, n_blocks), math.ceil(n_blocks / _MAX_BLOCKS_PER_TASK))
    n_sampled = n_classes * n_postings * settings.row_share * settings.term_share
    # Use the smallest quantization step for which a sum over all rows is still exact in double precision.
    quantization_step = 2.0 ** (n_rows.bit_length() - 52)
    layout = TrainingLayout(
        n_classes,
        _choose_shard_count(n_rows, n_postings, n_sampled, n_cores),
        quantization_step,
    )

    terms = col("usable.term_id").cast("array<bigint>")
    weights = col("usable.weight").cast("array<float>")
    rows_df = keyed_df.select(
        "place", "label", terms.alias("terms"), weights.alias("weights")
    )
    snapshots = Snapshots.of_fit(store, (n_postings, n_classes, checksum), settings)
    with Packing(
        rows_df, _common_terms(postings_df, n_rows), settings.n_bins
    ) as packing:
        blocks = packing.blocks(
            n_postings,
            n_tasks * math.ceil(n_blocks / n_tasks),
            n_tasks,
            layout.n_shards,
        )
        with Passes(blocks, n_tasks) as passes:
            passes.lend(
                layout.n_shards,
                partial(shards.lend_postings, layout.n_shards),
                shards.merge_postings,
            )
            trees = _run_boosting(settings, layout, passes, snapshots)
        _set_thresholds(
            trees, packing, floor=-sys.float_info.max if min_weight < 0 else 0.0
        )
    return trees
