"""Ranking, running totals and per-key deduplication that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from newsloom.session import checkpoint, get_parallelism

RANGE_ID_COLUMN = "_range"


def max_row_per_key(
    frame: DataFrame,
    key: Sequence[str],
    precedence: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key (nulls rank lowest).

    Columns in ``sum_cols`` are summed over the key's rows instead. This uses an aggregation rather than
    a window, so each task shuffles one row per key regardless of how many duplicates it reads.
    """
    value_cols = [name for name in frame.columns if name not in {*key, *sum_cols}]
    max_row = max_by(struct(*value_cols), struct(*precedence)).alias("_winner")
    aggregated = frame.groupBy(*key).agg(
        max_row, *[F.sum(name).alias(name) for name in sum_cols]
    )
    return aggregated.select(
        *[
            col("_winner")[name].alias(name) if name in value_cols else name
            for name in frame.columns
        ]
    )


def smallest_id_precedence(id_col: str) -> Column:
    """Return a precedence that ranks the smallest id highest. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not(id_col)


def first_row_per_key(
    frame: DataFrame, key: Sequence[str], id_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate with :func:`max_row_per_key`, keeping the row with the smallest ``id_col``."""
    return max_row_per_key(frame, key, [smallest_id_precedence(id_col)], sum_cols)


def top_n_per_group(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each task to ``n`` rows per group before the shuffle (``WindowGroupLimit``), but only
    for small ``n``. Above that threshold, a first pass over salted groups serves the same purpose.
    """

    def keep_top_n(df: DataFrame, partition_cols: Sequence[Column | str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*frame.columns), get_parallelism(frame.sparkSession))
        frame = keep_top_n(frame, [*by, salt])
    return keep_top_n(frame, by)


def with_range_ids(frame: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order`` into similar-sized partitions and add ``RANGE_ID_COLUMN``.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        frame.repartitionByRange(*order).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def with_running_totals(
    frame: DataFrame,
    by: Sequence[str],
    stretch: str,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each entry in ``amounts``, add its running total as ``name`` and its group total as ``name_total``.

    The ``stretch`` column splits each group into contiguous ranges and must be non-decreasing along ``order``.
    Ranges are summed independently and offset by the totals of the preceding ranges, so the group-wide
    window processes only one row per range. Neither ``by`` nor ``stretch`` may be null.
    """
    range_key = [*by, stretch]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(stretch).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    range_totals = frame.groupBy(*range_key).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = range_totals.select(
        *range_key,
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    running_totals = {
        name: col(f"_before_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        frame.join(offsets, range_key)
        .withColumns(running_totals)
        .drop(*[f"_before_{name}" for name in amounts])
    )


def with_row_numbers(
    frame: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers by ``order``. Return the result and its row count."""
    sorted_df = checkpoint(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per partition. Generated ids are consecutive within a partition, with gaps between partitions.
    partition_stats = sorted(
        sorted_df.groupBy(RANGE_ID_COLUMN).agg(F.min("_serial"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][RANGE_ID_COLUMN] + 1 if partition_stats else 1, np.int64
    )
    n_rows = 0
    for partition_id, first_id, partition_size in partition_stats:
        offsets[partition_id] = n_rows - first_id
        n_rows += partition_size
    return (
        sorted_df.select(
            *frame.columns,
            (col("_serial") + lit(offsets)[col(RANGE_ID_COLUMN)]).alias(output_col),
        ),
        n_rows,
    )
