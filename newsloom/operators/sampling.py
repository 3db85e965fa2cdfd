"""Seeded, exact-size sampling that depends only on row ids, not on row order or partitioning."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, when

from newsloom.functions.keys import shuffle_key
from newsloom.operators.ordering import top_n_per_group

_BITS_PER_STEP = 12


def exact_sample_condition(
    ids: DataFrame, id_col: str, sample_size_fn: Callable[[int], int], seed: int
) -> Column:
    """Return a predicate matching exactly ``sample_size_fn(n)`` of the ``n`` distinct ids, or all if there are fewer.

    The sample consists of the rows with the smallest seeded shuffle keys. The cutoff is found by radix
    selection rather than sorting: count the rows under each 12-bit key prefix, then refine only the prefix
    that contains the cutoff. Each iteration collects at most 4,096 counts to the driver.
    """
    sort_key = shuffle_key(id_col, seed)
    shift, n_remaining = 64 - _BITS_PER_STEP, None
    while True:
        prefix = shiftright(sort_key, shift)
        counts = sorted(ids.groupBy(prefix).count().collect())
        cumulative_counts = list(accumulate(n_rows for _, n_rows in counts))
        if n_remaining is None:
            n_remaining = (
                min(sample_size_fn(cumulative_counts[-1]), cumulative_counts[-1])
                if counts
                else 0
            )
        if n_remaining <= 0:
            return lit(False)
        index = bisect_left(cumulative_counts, n_remaining)
        cutoff_prefix, n_rows = counts[index]
        if cumulative_counts[index] == n_remaining or shift == 0:
            return prefix <= cutoff_prefix
        ids = ids.filter(prefix == cutoff_prefix)
        n_remaining -= cumulative_counts[index] - n_rows
        shift = 0 if n_rows <= 1 << _BITS_PER_STEP else max(shift - _BITS_PER_STEP, 0)


def train_test_split(
    frame: DataFrame, id_col: str, test_fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_fraction * n)`` random rows, 'train' for the rest."""
    exact_fraction = Fraction(str(test_fraction))
    is_test = exact_sample_condition(
        frame.select(id_col),
        id_col,
        lambda n_rows: math.ceil(exact_fraction * n_rows),
        seed,
    )
    return frame.withColumn("split", when(is_test, "test").otherwise("train"))


def sample_per_group(
    frame: DataFrame, by: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, numbered from 1 in ``draw_no``. Smaller groups are returned in full."""
    keyed_df = frame.withColumn("_place", shuffle_key(id_col, seed))
    return top_n_per_group(keyed_df, by, ["_place"], size, "draw_no").drop("_place")
