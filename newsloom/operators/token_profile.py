"""Token length statistics and embedding cost estimates for articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from newsloom.functions.bpe import EncodingLoader, byte_bpe_50k, with_token_count
from newsloom.functions.keys import utc_date
from newsloom.functions.text import plain_text
from newsloom.operators.columns import with_expensive_column

# The embedding model's input limit, and its price in US dollars per 1,000 tokens.
TOKEN_LIMIT = 8191
PRICE_PER_THOUSAND_TOKENS = 0.00013


def with_token_counts(
    articles: DataFrame,
    encoding: EncodingLoader = byte_bpe_50k,
    token_limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Add ``plain`` text, ``n_tokens`` and ``fits`` (within the token limit). All are null if the title or body is missing."""
    token_counts = with_expensive_column(
        articles, "_counted", with_token_count(plain_text(), encoding)
    )
    plain = col("_counted.text")
    n_tokens = col("_counted.n_tokens")
    return token_counts.withColumns(
        {"plain": plain, "n_tokens": n_tokens, "fits": n_tokens <= token_limit}
    ).drop("_counted")


def _tokens_within_limit() -> Column:
    return when(col("fits"), col("n_tokens"))


def _sum_if(condition: Column, value: Column | int) -> Column:
    return zeroifnull(F.sum(when(condition, value)))


def _count_without_text(n_articles: Column | int = 1) -> Column:
    return _sum_if(col("fits").isNull(), n_articles).alias("n_without_text")


def _billing_totals(n_articles: Column | int = 1) -> list[Column]:
    return [
        _sum_if(~col("fits"), n_articles).alias("n_too_long"),
        _sum_if(col("fits"), n_articles).alias("n_kept"),
        _sum_if(col("fits"), n_articles * col("n_tokens")).alias("total_tokens"),
    ]


def count_by_token_length(token_counts: DataFrame) -> DataFrame:
    """Return ``fits, n_tokens, n_articles`` per length. Over-limit articles share one row, so the limit bounds the row count."""
    return token_counts.groupBy("fits", _tokens_within_limit().alias("n_tokens")).agg(
        count("*").alias("n_articles")
    )


def filter_within_token_limit(
    token_counts: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return the articles within the model's token limit.

    The first action on the result also populates ``observation``, in the same pass, with ``n_without_text``,
    ``n_too_long``, ``n_kept`` and ``total_tokens``.
    """
    if observation is not None:
        token_counts = token_counts.observe(
            observation, _count_without_text(), *_billing_totals()
        )
    return token_counts.filter("fits")


def _with_cost(totals: DataFrame, price: float) -> DataFrame:
    return totals.withColumn("cost_usd", col("total_tokens") / 1000 * price)


def embedding_cost(
    token_counts: DataFrame,
    price: float = PRICE_PER_THOUSAND_TOKENS,
    n_articles: Column | int = 1,
) -> DataFrame:
    """Return one row counting articles without text, over the limit and kept, with token statistics and cost for those kept.

    Each input row is weighted by ``n_articles``, so the output of :func:`count_by_token_length` is also valid input.
    """
    n_too_long, n_kept, total_tokens = _billing_totals(n_articles)
    totals = token_counts.agg(
        _count_without_text(n_articles),
        n_too_long,
        n_kept,
        total_tokens,
        try_divide(total_tokens, n_kept).alias("mean_tokens"),
        F.max(_tokens_within_limit()).alias("max_tokens"),
    )
    return _with_cost(totals, price)


def estimate_daily_cost(
    token_counts: DataFrame, price: float = PRICE_PER_THOUSAND_TOKENS
) -> DataFrame:
    """Return article counts, tokens and cost per UTC publication date. Undated articles are grouped under null."""
    by_date = token_counts.groupBy(utc_date("published_at").alias("published_on"))
    return _with_cost(
        by_date.agg(count("*").alias("n_articles"), *_billing_totals()), price
    )


def length_summary(token_counts: DataFrame) -> DataFrame:
    """Return one row with the number of articles within the token limit and their mean and maximum token counts."""
    return embedding_cost(token_counts).select(
        col("n_kept").alias("n_articles"), "mean_tokens", "max_tokens"
    )


def length_histogram(
    token_counts: DataFrame, n_bins: int = 30, n_articles: Column | int = 1
) -> DataFrame:
    """Return ``bin, lower_edge, upper_edge, n_articles`` for articles within the token limit, including empty bins.

    Bins have equal width and the last includes its upper edge. If all lengths are equal, the range is padded
    by 0.5 on each side.
    Each input row is weighted by ``n_articles``, so the output of :func:`count_by_token_length` is also valid input.
    """
    # The token limit bounds the number of distinct lengths, so they all fit in a single row.
    lengths = (
        token_counts.filter("fits")
        .groupBy("n_tokens")
        .agg(F.sum(lit(n_articles)).alias("count"))
        .agg(
            F.min("n_tokens").alias("least"),
            F.max("n_tokens").alias("most"),
            collect_list(struct("n_tokens", "count")).alias("lengths"),
        )
        .filter(col("least").isNotNull())
    )
    padding = when(col("least") == col("most"), 0.5).otherwise(0.0)
    lower_bound = col("least") - padding
    span = col("most") - col("least") + 2 * padding
    bin_index = col("bin")

    def add_if_in_bin(acc: Column, entry: Column) -> Column:
        entry_bin = least(
            floor(n_bins * (entry["n_tokens"] - lower_bound) / span), lit(n_bins - 1)
        )
        return acc + when(entry_bin == bin_index, entry["count"]).otherwise(0)

    return lengths.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1)))).select(
        "bin",
        (lower_bound + bin_index * span / n_bins).alias("lower_edge"),
        (lower_bound + (bin_index + 1) * span / n_bins).alias("upper_edge"),
        aggregate("lengths", lit(0).cast("bigint"), add_if_in_bin).alias("n_articles"),
    )


def length_quantiles(
    token_counts: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``pct, n_tokens, n_articles`` over all articles with text. The relative rank error is at most ``1 / accuracy``."""
    estimates = token_counts.agg(
        percentile_approx(
            "n_tokens", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("n_tokens"),
        count("n_tokens").alias("n_articles"),
    )
    percentile_rows = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "n_tokens")
    )
    return estimates.filter("n_articles > 0").select(percentile_rows, "n_articles")
