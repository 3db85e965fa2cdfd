"""Tests for source mixing: target sizes, permutations, shard sampling and the contents of the mixed output."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from newsloom.llm import queries
from newsloom.llm.mixing import MixSettings, mix_sources, rotating_weights
from newsloom.llm.schedule import Schedule, capped_shares, permute
from tests.llm.rows import DOCUMENTS_SCHEMA, awkward_documents, deduplicate_by_id, table
from tests.support import collect_by_key, read_rows, collect_rows, settings


def reference_targets(totals):
    """Compute per-source targets from cycling weights 5, 2, 1, iteratively capping each at three times its size."""
    weights = dict(zip(range(len(totals)), cycle([5, 2, 1])))
    capped = {}
    while True:
        remaining = sum(totals) - sum(capped.values())
        shares = {
            source: Fraction(remaining * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        over_cap = next(
            (source for source, share in shares.items() if share > 3 * totals[source]),
            None,
        )
        if over_cap is None:
            return [float(target) for _, target in sorted((shares | capped).items())]
        capped[over_cap] = 3 * totals[over_cap]
        del weights[over_cap]


def assert_matches_default_weights(usage, rows):
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, *_ in rows}
    sources = sorted(
        {row[3] for row in rows}, key=lambda source: (source is None, source)
    )
    source_doc_ids = [
        [row[0] for row in rows if row[3] == source] for source in sources
    ]
    totals = [sum(sizes[doc_id] for doc_id in doc_ids) for doc_ids in source_doc_ids]
    targets = reference_targets(totals)
    assert {doc_id: row["size"] for doc_id, row in usage.items()} == sizes
    assert all(row["taken"] <= 3 * row["size"] for row in usage.values())
    for doc_ids, total, target in zip(source_doc_ids, totals, targets):
        (reported,) = {
            (usage[doc_id]["source_size"], usage[doc_id]["target"])
            for doc_id in doc_ids
        }
        assert reported == pytest.approx((total, target), rel=1e-14)
        assert sum(usage[doc_id]["taken"] for doc_id in doc_ids) == pytest.approx(
            target, abs=0.5
        )


def test_capped_shares_redistributes_excess():
    assert capped_shares(
        80, np.array([5.0, 2, 1, 0]), np.array([6, 30, 99, 99])
    ).tolist() == [6, 30, 44, 0]
    assert capped_shares(80, np.array([1.0, 1]), np.array([0, 9])).tolist() == [0, 9]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000])
def test_permute_is_key_dependent_bijection(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or np.mean(first == second) < 0.1


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    schedule = Schedule(
        np.array([40_000, 10_000, 0, 3]),
        np.array([20_000, 30_000, 0, 9]),
        1,
        100,
        seed=1,
    )
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(schedule.n_shards)))
    )
    assert counts.sum(axis=1).tolist() == [100] * 500 + [9]
    assert counts.sum(axis=0).tolist() == [20_000, 30_000, 0, 9]
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert 0.8 < counts[:-1, 0].std() / np.sqrt(100 * 0.4 * 0.6) < 1.6


def test_blocks_documents_and_usage_are_consistent(spark):
    """Each word encodes its document ID and position. The input is skewed towards one source."""
    sources = {n: ["small", "unwanted", *["hot"] * 8][n % 10] for n in range(100)}
    rows = [
        (n, " ".join(f"{n}:{i}" for i in range(n * 7 % 45)), "en", source, 0)
        for n, source in sources.items()
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    weights = {"hot": 3, "small": 1}
    config = MixSettings(scale=0.7, block_words=16, shard_blocks=10)
    mix = mix_sources(docs, weights, config)
    blocks = collect_rows(mix.blocks())
    segments = collect_rows(mix.documents())
    word_counts = Counter(word for block in blocks for word in block["tokens"])
    assert sorted((block["shard"], block["slot"]) for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(len(block["tokens"]) != 16 for block in blocks) <= 4
    assert all(
        {sources[piece["doc_id"]] for piece in block["pieces"]} == {block["source"]}
        for block in blocks
    )

    def parse_doc_id(word):
        return int(word.split(":")[0])

    sizes = Counter(source for _, text, _, source, _ in rows for _ in text.split())
    epochs = int(0.7 * sizes.total() / 4 / sizes["small"])
    repeats = {(sources[parse_doc_id(word)], n) for word, n in word_counts.items()}
    assert repeats == {("hot", 1), ("small", epochs), ("small", epochs + 1)}
    assert (
        Counter(word for row in segments for word in row["text"].split()) == word_counts
    )
    assert all(
        row["text"] in rows[row["doc_id"]][1] and row["n_chars"] == len(row["text"])
        for row in segments
    )
    assert list(segments[0]) == docs.columns
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        usage = collect_by_key(
            mix.usage(mix_sources(docs.repartition(3), weights, config).blocks()),
            "doc_id",
            "taken",
        )
    assert Counter(usage) == Counter(map(parse_doc_id, word_counts.elements()))


def test_blocks_match_reference_packing(spark):
    rows = [
        (n, " ".join(f"{n}:{i}" for i in range(n * 7 % 45)), "en", f"source {n % 3}", 0)
        for n in range(60)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    streams = {}
    for row in collect_rows(docs.orderBy(xxhash64(lit(42).cast("bigint"), "doc_id"))):
        streams.setdefault(row["source"], []).extend(row["text"].split())
    expected = [
        words[start : start + 16]
        for words in streams.values()
        for start in range(0, len(words), 16)
    ]
    weights = {source: len(words) for source, words in streams.items()}
    blocks = collect_rows(
        mix_sources(
            docs, weights, MixSettings(scale=2, block_words=16, shard_blocks=10)
        ).blocks()
    )
    assert sorted(block["tokens"] for block in blocks) == sorted(2 * expected)


def test_handles_edge_case_rows(awkward):
    rows = deduplicate_by_id(awkward_documents())
    mix = mix_sources(awkward, rotating_weights)
    usage = collect_by_key(mix.usage(mix.blocks()), "doc_id")
    assert_matches_default_weights(usage, rows.values())
    copy_counts = Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(mix.documents())
    )
    tripled_ids = [
        doc_id for doc_id, row in usage.items() if row["taken"] == 3 * row["size"] > 0
    ]
    assert {copy_counts[rows[doc_id][:2]] for doc_id in tripled_ids} == {3}


def test_handles_empty_input_and_rejects_negative_weights(awkward, no_documents):
    mix = mix_sources(no_documents, rotating_weights)
    assert mix.usage(mix.blocks()).isEmpty() and mix.blocks().isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(awkward, {"web": -1})


def test_source_mix_query_matches_reference(spark, small_dir):
    rows = [tuple(row.values()) for row in read_rows(small_dir, "documents")]
    assert_matches_default_weights(
        collect_by_key(queries.source_mix(spark, small_dir), "doc_id"), rows
    )
