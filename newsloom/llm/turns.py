"""Skew-tolerant numbering of the turns within each conversation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import (
    RANGE_ID_COLUMN,
    with_running_totals,
    with_range_ids,
)
from newsloom.session import checkpoint

TURNS_PER_TASK = 1 << 14


def number_turns(
    turns: DataFrame, order_by: Sequence[str], turns_per_task: int = TURNS_PER_TASK
) -> DataFrame:
    """Add ``place``, the zero-based row number within each non-null ``conv_id``, sorted by ``order_by``, nulls first.

    Conversations with more than ``turns_per_task`` rows are range-partitioned and ranked in parallel.
    """
    turn_index = (
        row_number().over(Window.partitionBy("conv_id").orderBy(*order_by)) - 1
    ).cast("bigint")
    long_ids = checkpoint(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_task)
        .select("conv_id")
    )
    if long_ids.isEmpty():
        return turns.withColumn("place", turn_index)
    # Duplicate rows are interchangeable. Breaking ties by source partition lets many duplicates span several ranges.
    salted = turns.withColumn("_origin", spark_partition_id())
    short, long = (
        lookup_join(salted, long_ids, "conv_id", how, salt_by="_origin")
        for how in ("left_anti", "left_semi")
    )
    ranged = with_range_ids(long, ["conv_id", *order_by, "_origin"])
    ranked = with_running_totals(
        ranged, ["conv_id"], RANGE_ID_COLUMN, order_by, {"_rank": lit(1)}
    )
    return short.select(*turns.columns, turn_index.alias("place")).union(
        ranked.select(*turns.columns, col("_rank") - 1)
    )
