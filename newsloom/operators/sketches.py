"""Single-pass approximate statistics for sizing a corpus before running the more expensive exact jobs."""

import math
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.text import terms

_SKETCHES_PER_MERGE = 256


def estimate_distinct_counts(
    normalized_df: DataFrame, register_bits: int = 15
) -> DataFrame:
    """Return ``measure, n_values, n_distinct`` for titles, contents and terms.

    ``n_values`` is exact. ``n_distinct`` is a HyperLogLog estimate, with a standard error of 0.6% at the
    default number of registers.
    """

    def hash_non_null(text_col: str) -> Column:
        # The sketch ignores empty strings, so hash the values to have them counted.
        return when(col(text_col).isNotNull(), xxhash64(text_col))

    articles = normalized_df.select(
        hash_non_null("title").alias("title"),
        hash_non_null("content").alias("content"),
        terms("normalized").alias("terms"),
    )
    occurrences = articles.select(
        "title", "content", posexplode_outer("terms").alias("position", "term")
    )
    is_first = zeroifnull("position") == 0
    measures = {
        "titles": when(is_first, col("title")),
        "contents": when(is_first, col("content")),
        "terms": hash_non_null("term"),
    }

    def aggregate_counts(measure: str, value: Column) -> Column:
        sketch = hll_sketch_agg(value, register_bits)
        # A unioned sketch estimates from its registers only, which makes the result independent of row order.
        estimate = hll_sketch_estimate(hll_union(sketch, sketch))
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("n_values"),
            estimate.alias("n_distinct"),
        )

    return occurrences.agg(
        array(*starmap(aggregate_counts, measures.items())).alias("counts")
    ).select(inline("counts"))


def find_frequent_terms(
    normalized_df: DataFrame, min_support: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Return ``term, n_occurrences, n_total`` for non-numeric terms with a relative frequency of at least ``min_support``.

    Counts come from a frequent-items sketch and are accurate to within ``max_error * n_total``. There are no
    false negatives, but terms up to ``2 * max_error`` below the threshold may be included.
    """
    # The sketch's error is at most 3.5 / slots of the total, and it has 4/3 slots per tracked item.
    max_items_tracked = math.ceil(3.5 * 0.75 / max_error)
    k = math.ceil(1 / (min_support - 2 * max_error))
    occurrences = (
        normalized_df.select(terms("normalized").alias("terms"))
        .select(explode_outer("terms").alias("term"))
        .filter(col("term").rlike(r"\P{Nd}"))
    )
    # Merge in two stages to keep the final task small regardless of the number of partitions.
    sketches = (
        occurrences.withColumn(
            "bundle", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("bundle")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
            count("*").alias("n_total"),
        )
    )
    # Group by a constant: on an empty partition, a global aggregate merges zero sketches, which Spark cannot serialise.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_total").alias("n_total"),
    )
    top_terms = inline(expr(f"approx_top_k_estimate(sketch, {k})")).alias(
        "term", "n_occurrences"
    )
    return merged.select(top_terms, "n_total").filter(
        col("n_occurrences") >= (min_support - max_error) * col("n_total")
    )
