"""Join helpers that broadcast based on measured size and handle key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from newsloom.session import get_parallelism
from newsloom.small_tables import fits_broadcast

_MAX_SALTS = 512


def join_by_id(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two tables that are both unique per key and grow with the corpus.

    Without the hint, Spark would broadcast a side that it estimates to be small from its compressed file size,
    but texts or parsed vectors can be many times larger than that estimate.
    """
    return left_df.join(right_df.hint("merge"), join_key, how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, how: str, *, salt_by: str
) -> DataFrame:
    """Shuffle join ``fact_df`` to ``dim_df``, which must be unique per key, salting the skewed keys.

    A single bounded-memory pass detects the hot keys. Their fact rows are spread across tasks by
    hashing the ``salt_by`` column, and only their dimension rows are replicated for each salt.
    That pass reads only the join key, so materialise ``fact_df`` first if the key is expensive to compute.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    n_salts = min(4 * get_parallelism(fact_df.sparkSession), _MAX_SALTS)
    # Cast to string so that equal keys get the same hash even if the two sides use different integer types.
    key_hash = xxhash64(col(join_key).cast("string"))
    hot_key_hashes = (
        fact_df.select(key_hash.alias("hash"))
        .freqItems(["hash"], 1 / n_salts)
        .first()[0]
    )
    salts_per_key = when(key_hash.isin(hot_key_hashes), n_salts).otherwise(1)
    salted_fact_df = fact_df.withColumn("_salt", pmod(F.hash(salt_by), salts_per_key))
    replicated_dim_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_fact_df.join(
        replicated_dim_df.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    how: str,
    *,
    salt_by: str,
    is_small: bool | None = None
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df``, using a broadcast join if ``dim_df`` is small and a salted join otherwise.

    ``dim_df`` must be unique per key. To skip measuring it, pass ``is_small`` as the ``fits_broadcast`` result
    for a table that is at least as large and cheaper to measure, such as the one it is aggregated from.
    """
    if fits_broadcast(dim_df) if is_small is None else is_small:
        return fact_df.join(broadcast(dim_df), join_key, how)
    return salted_join(fact_df, dim_df, join_key, how, salt_by=salt_by)
