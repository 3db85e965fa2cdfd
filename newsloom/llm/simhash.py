"""Group near-duplicate documents by SimHash using the anchor-point algorithm (Afrati et al., 2012).

Anchors are the codewords of a Hamming code with covering radius 1: every fingerprint is within one bit of exactly
one anchor, its *home* anchor. Two fingerprints within ``d`` bits of each other are therefore both within ``1 + d``
bits of either home anchor. Each distinct fingerprint probes the anchors within that radius and is compared with the
fingerprints in their buckets. A bucket holds at most 64 fingerprints for any corpus, which prevents hot join keys.
Most buckets are empty, so a Bloom filter of the non-empty ones drops most unmatched probes before the shuffle.
"""

import functools
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    shiftleft,
    when,
)
from xxhash import xxh64_intdigest

from newsloom.llm.bloom import bloom_prefilter
from newsloom.llm.components import connected_components
from newsloom.llm.documents import select_id_and_text, deduplicate_by_id
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.session import checkpoint, get_parallelism, ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
HAMMING_COVERING_RADIUS = 1

_FINGERPRINT_BITS = 64
_MAX_HAMMING_DISTANCE = 3
_SHINGLE_BATCH_SIZE = 1 << 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, shift, None) for shift in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by frequency. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _hamming_syndrome(bits: Column) -> Column:
    """Return the XOR of all set bit positions: 0 for an anchor, otherwise the bit to flip to reach one."""
    masks = [
        sum(1 << pos for pos in range(_FINGERPRINT_BITS) if pos >> parity_bit & 1)
        - (1 << _FINGERPRINT_BITS)
        for parity_bit in range(6)
    ]
    return sum(
        shiftleft(bit_count(bits.bitwiseAND(mask)) % 2, parity_bit)
        for parity_bit, mask in enumerate(masks)
    )


@functools.cache
def anchor_flips(reach: int) -> list[list[int]]:
    """Return, for each syndrome, all XOR masks of at most ``reach`` set bits that map a fingerprint to an anchor."""
    masks_by_syndrome = [[] for _ in range(_FINGERPRINT_BITS)]
    for n_bits in range(reach + 1):
        for positions in combinations(range(_FINGERPRINT_BITS), n_bits):
            masks_by_syndrome[functools.reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return [
        np.array(masks, np.uint64).view(np.int64).tolist()
        for masks in masks_by_syndrome
    ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find all pairs among the distinct ``fingerprint`` values that are within Hamming distance ``max_distance``.

    Each pair is returned once, as ``visitor`` (probe side) and ``resident`` (bucket side). A pair would match at
    both home anchors, so only the greater one is probed. This averages 342 probes per fingerprint at distance 2 and
    5,300 at the maximum distance of 3. The input is read several times, so it should be materialized.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_HAMMING_DISTANCE}.")
    spark = fingerprints.sparkSession
    bits = col("fingerprint")
    syndrome = col("syndrome")
    home_anchor = when(syndrome == 0, bits).otherwise(
        bits.bitwiseXOR(expr("shiftleft(1L, syndrome)"))
    )
    anchored = fingerprints.select(
        bits, _hamming_syndrome(bits).alias("syndrome")
    ).withColumn("home", home_anchor)
    buckets = anchored.select(col("home").alias("anchor"), bits.alias("resident"))

    flip_masks = pa.table(
        {
            "syndrome": range(_FINGERPRINT_BITS),
            "flips": anchor_flips(HAMMING_COVERING_RADIUS + max_distance),
        }
    )
    probes = (
        anchored.repartition(get_parallelism(spark), bits)
        .join(broadcast(spark.createDataFrame(flip_masks)), "syndrome")
        .select(bits.alias("visitor"), "home", explode("flips").alias("flip"))
        .withColumn("anchor", col("visitor").bitwiseXOR(col("flip")))
        .filter("anchor >= home")
        .select("anchor", "visitor")
    )
    is_within_distance = expr("bit_count(visitor ^ resident)") <= max_distance
    is_same_bucket = expr("bit_count(visitor ^ anchor) <= 1 and visitor ^ anchor != 1")
    candidates = bloom_prefilter(probes, buckets, "anchor").join(
        buckets.hint("merge"), "anchor"
    )
    return candidates.filter(
        is_within_distance & (~is_same_bucket | (col("visitor") < col("resident")))
    ).select("visitor", "resident")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints within Hamming distance ``max_distance`` are linked, and links are transitive. Identical
    fingerprints are deduplicated before comparison. Null and empty texts have fingerprint zero, which is matched
    like any other, and long texts are not truncated. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    ship_package(docs.sparkSession)
    texts = deduplicate_by_id(select_id_and_text(docs))
    doc_fingerprints = checkpoint(
        texts.select(
            "doc_id",
            simhash_fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )

    members = components.union(components.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    grouped = join_by_id(distinct_fingerprints, members, "fingerprint", "left").filter(
        "n > 1 or root is not null"
    )
    grouped = checkpoint(
        grouped.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    root_labels = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    fingerprint_labels = lookup_join(
        grouped, root_labels, "root", "inner", salt_by="fingerprint"
    ).select("fingerprint", "component_id")
    labelled = lookup_join(
        doc_fingerprints,
        checkpoint(fingerprint_labels),
        "fingerprint",
        "left",
        salt_by="doc_id",
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )
