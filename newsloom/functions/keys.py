"""Deterministic keys derived from row values, stable across partitionings and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    sha2,
    unhex,
    unix_seconds,
    xxhash64,
)

_SECONDS_PER_DAY = 86_400


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text. Null maps to empty bytes, so the digest is a null-safe join key."""
    return coalesce(unhex(sha2(text, 256)), lit(b""))


def shuffle_key(id_col: str, seed: int) -> Column:
    """Return the sort key for a seeded shuffle. The hash is a bijection on 64-bit ids, so distinct ids never collide."""
    return xxhash64(lit(seed).cast("bigint"), col(id_col).cast("bigint"))


def uniform_hash(id_col: str, seed: int) -> Column:
    """Scale :func:`shuffle_key` to a uniform value between 0 and 1."""
    return shuffle_key(id_col, seed) / 2.0**64 + 0.5


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
