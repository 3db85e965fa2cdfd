"""Approximate equal-frequency binning of each term's weights, using a mergeable quantile sketch.

A sketch counts a term's weights in fixed logarithmic buckets. Sketches merge by adding counts, which tasks do before
the shuffle, so cut points are independent of partitioning and merge order. The few buckets that are too heavy for the
target rank error are recounted by distinct weight. Weights that are equal in single precision are treated as ties, so
a term's sketch has a bounded size regardless of how many documents contain the term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    get,
    lag,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from newsloom.models.boosting.histograms import run_lengths, find_run_starts
from newsloom.models.boosting.settings import BIN_BITS
from newsloom.operators.joins import lookup_join
from newsloom.session import checkpoint

RANK_ERROR = 0.001

_CELLS_PER_OCTAVE = 2048


def sketch_weights(
    postings: DataFrame, id_col: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Summarize each ``term_id``'s non-zero weights as disjoint intervals from ``least`` to ``most`` with count ``n``.

    Each interval covers either a single distinct weight or a fraction of at most ``2 * rank_error`` of the weights.
    """
    weight = col("weight").cast("float").cast("double")
    bucket_id = 2 * floor(log2(F.abs(weight)) * _CELLS_PER_OCTAVE) + (weight < 0).cast(
        "int"
    )
    bucket_key = struct("term_id", bucket_id.alias("number"))
    bucketed = postings.select(
        id_col, "term_id", weight.alias("weight"), bucket_key.alias("cell")
    )
    aggs = (
        F.min("weight").alias("least"),
        F.max("weight").alias("most"),
        count("*").alias("n"),
    )

    max_count = 2 * rank_error * F.sum("n").over(Window.partitionBy("term_id"))
    is_heavy = (col("n") > max_count) & (col("least") < col("most"))
    coarse = checkpoint(
        bucketed.groupBy("term_id", "cell.number")
        .agg(*aggs)
        .withColumn("is_heavy", is_heavy)
    )
    heavy_keys = coarse.filter("is_heavy").select(
        struct("term_id", "number").alias("cell")
    )
    fine = (
        lookup_join(bucketed, heavy_keys, "cell", "left_semi", salt_by=id_col)
        .groupBy("term_id", "weight")
        .agg(*aggs)
    )
    return (
        coarse.filter("not is_heavy")
        .drop("number", "is_heavy")
        .unionByName(fine.drop("weight"))
    )


def compute_cut_points(sketch: DataFrame, n_bins: int) -> DataFrame:
    """Return each ``term_id``'s weight count ``n`` and up to ``n_bins - 1`` ascending ``cuts``.

    Each cut is the midpoint of two adjacent weights. For every multiple of ``1 / n_bins``, some cut's quantile is
    within the sketch's rank error of it, or as close as ties allow. A term with at most ``n_bins`` weights gets a cut
    between every pair of adjacent distinct weights.
    """
    term_window = Window.partitionBy("term_id")
    ordered = term_window.orderBy("least")
    mid_rank = (F.sum("n").over(ordered) - col("n") / 2) / F.sum("n").over(term_window)
    binned = sketch.withColumn("bin", floor(n_bins * mid_rank))
    cut = when(
        col("bin") > lag("bin").over(ordered),
        (lag("most").over(ordered) + col("least")) / 2,
    )
    by_term = binned.withColumn("cut", cut).groupBy("term_id")
    return by_term.agg(
        sort_array(collect_list("cut")).alias("cuts"), F.sum("n").alias("n")
    )


def find_bin(weight_col: str, cuts_col: str) -> Column:
    """Return the bin index, the number of cuts less than or equal to the weight, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(cuts_col, index + step - 1) <= col(weight_col), index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(BIN_BITS))]), lit(0), advance
    )


class CutPoints(NamedTuple):
    """Parallel arrays of terms and their cut points, sorted by term and then by weight."""

    terms: np.ndarray
    weights: np.ndarray

    def lower_edges(
        self, term_bins: list[tuple[int, int]]
    ) -> Iterator[tuple[tuple[int, int], float]]:
        """Yield each ``(term, bin)`` pair with its lower edge, skipping bins that do not start at one of these cuts."""
        terms, bins = np.array(term_bins, np.int64).reshape(-1, 2).T
        starts, ends = (
            np.searchsorted(self.terms, terms, side) for side in ("left", "right")
        )
        for i in np.flatnonzero((bins > 0) & (starts + bins <= ends)):
            yield term_bins[i], float(self.weights[starts[i] + bins[i] - 1])


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def bin_terms_in_memory(
    terms: np.ndarray, weights: np.ndarray, n_bins: int
) -> tuple[np.ndarray, CutPoints]:
    """Return each weight's bin and the cut points, matching the sketch. Requires all float32 weights of each term."""
    order = np.lexsort((weights, terms))
    terms = terms[order]
    weights = weights[order].astype(float)
    term_starts = find_run_starts(terms)
    term_sizes = run_lengths(term_starts, len(terms))
    with np.errstate(divide="ignore"):
        buckets = 2 * np.floor(
            np.log(np.abs(weights)) / np.log(2) * _CELLS_PER_OCTAVE
        ) + (weights < 0)
    is_bucket_start = _run_start_mask(terms) | _run_start_mask(buckets)
    bucket_sizes = run_lengths(np.flatnonzero(is_bucket_start), len(terms))
    is_heavy = bucket_sizes.repeat(bucket_sizes) > (2 * RANK_ERROR * term_sizes).repeat(
        term_sizes
    )

    starts = np.flatnonzero(is_bucket_start | is_heavy & _run_start_mask(weights))
    term_indices = np.searchsorted(term_starts, starts, side="right") - 1
    mid_ranks = (
        starts - term_starts[term_indices] + run_lengths(starts, len(terms)) / 2
    ) / term_sizes[term_indices]
    is_cut = np.zeros(len(terms), bool)
    is_cut[starts] = _run_start_mask(np.floor(n_bins * mid_ranks)) & ~_run_start_mask(
        term_indices
    )
    n_cuts = np.cumsum(is_cut)
    bins = np.empty(len(terms), np.min_scalar_type(n_bins - 1))
    bins[order] = n_cuts - n_cuts[term_starts].repeat(term_sizes)
    cut_indices = np.flatnonzero(is_cut)
    return bins, CutPoints(
        terms[cut_indices], (weights[cut_indices - 1] + weights[cut_indices]) / 2
    )
