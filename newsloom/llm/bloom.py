"""A blocked Bloom filter (Putze et al., 2007) built with DataFrame functions, to prefilter rows before a shuffle.

All bits of a key fall in one 64-bit word, so the filter is built by a ``bit_or`` aggregate and probed with one lookup.
The words are grouped into pages and broadcast as a table, which adds little size overhead.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from newsloom.small_tables import get_broadcast_row_limit

MAX_FILTER_BYTES = 64 << 20

# The false positive rate is about 1 in 200 at the target bits per key, and 1 in 6 at the minimum.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4
_PROBES = 4
_PAGE_WORDS = 64
_PAGE_BITS = 64 * _PAGE_WORDS


def _bit_address(key: Column, n_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index within the page and bitmask, derived from disjoint bits of one hash."""
    key_hash = xxhash64(key.cast("bigint"))

    def extract_six_bits(index: int) -> Column:
        return shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")

    probe_masks = [
        call_function("shiftleft", lit(1).cast("bigint"), extract_six_bits(probe))
        for probe in range(_PROBES)
    ]
    page = shiftrightunsigned(key_hash, 6 * (_PROBES + 1)) % n_pages
    return (
        page,
        extract_six_bits(_PROBES),
        reduce(lambda acc, mask: acc.bitwiseOR(mask), probe_masks),
    )


def _build_filter_pages(keys_df: DataFrame, key_col: str, n_pages: int) -> DataFrame:
    """Build the filter as one row per non-empty ``_page``, with a dense ``_words`` array."""
    page, word, bitmask = _bit_address(col(key_col), n_pages)
    words_df = keys_df.groupBy(page.alias("_page"), word.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    pages_df = words_df.groupBy("_page").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("used")
    )
    word_indices = sequence(lit(0), lit(_PAGE_WORDS - 1))
    dense_words = transform(
        word_indices, lambda index: zeroifnull(try_element_at("used", index))
    )
    return pages_df.select("_page", dense_words.alias("_words"))


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    key_col: str,
    unless: Column | None = None,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Drop most rows whose integer ``key_col`` is not in ``keys_df``. False positives remain, so follow with an exact check.

    Rows with a matching key are always kept, as are rows where ``unless`` is true. Null is treated as a regular key.
    ``keys_df`` should be cheap to read, as it is counted first to size the filter. If the filter would be saturated
    within ``max_bytes`` and the session's broadcast row limit, it is skipped and ``df`` is returned unchanged.
    """
    n_keys = keys_df.count()
    max_pages = min(
        8 * max_bytes // _PAGE_BITS, get_broadcast_row_limit(df.sparkSession)
    )
    n_pages = min(max(math.ceil(n_keys * _BITS_PER_KEY / _PAGE_BITS), 1), max_pages)
    if n_pages * _PAGE_BITS <= n_keys * _MIN_BITS_PER_KEY:
        return df
    pages_df = _build_filter_pages(keys_df, key_col, n_pages).alias("bloom")
    page, word, bitmask = _bit_address(col(f"probed.{key_col}"), n_pages)
    might_contain = get("bloom._words", word).bitwiseAND(bitmask) == bitmask
    joined_df = df.alias("probed").join(
        broadcast(pages_df), page == col("bloom._page"), "left"
    )
    return joined_df.filter(
        might_contain if unless is None else unless | might_contain
    ).select("probed.*")
