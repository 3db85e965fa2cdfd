"""Test matching statistics and substring deduplication against brute-force string search."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from newsloom.llm import queries
from newsloom.llm.arrays import FlatTexts
from newsloom.llm.repeats import remove_spans, remove_duplicate_substrings
from newsloom.llm.routing import Anchoring, route_passages
from newsloom.llm.run_index import RunIndex
from tests.llm.rows import get_edge_case_texts, documents, prose
from tests.support import assert_rows


def reference_remove_repeats(texts, min_length=50):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows, mask = [
            data[i : i + min_length] for i in range(len(data) - min_length + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + min_length] = b"\1" * min_length
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": kept_bytes,
        }


@pytest.mark.parametrize("horizon", [1, 6, 200])
def test_matching_statistics_returns_longest_match_lengths(horizon):
    rng = random.Random(horizon)
    passages = [
        bytes(rng.choices(b"aab\n\0\xff", k=rng.randint(1, 60))) for _ in range(12)
    ] + [b"ab" * 70]
    patterns = [
        bytes(rng.choices(b"aabbz\n\0\xff", k=rng.randrange(40))) + p
        for p in [b"", *passages * 4]
    ]
    passage_groups = np.arange(len(passages)) // 4
    pattern_groups = np.arange(len(patterns)) % 4
    index = RunIndex.build(FlatTexts(pa.array(passages)), passage_groups, horizon)

    def find_longest_match(suffix, group):
        candidates = passages[4 * group : 4 * group + 4]
        return max(
            n
            for n in range(min(len(suffix), horizon) + 1)
            if any(suffix[:n] in passage for passage in candidates)
        )

    expected = [
        find_longest_match(pattern[i:], group)
        for pattern, group in zip(patterns, pattern_groups)
        for i in range(len(pattern) + 1)
    ]
    assert (
        index.matching_statistics(
            FlatTexts(pa.array(patterns)), pattern_groups
        ).tolist()
        == expected
    )


def test_duplicate_passages_add_few_index_runs():
    def count_runs(n_copies):
        return len(
            RunIndex.build(
                FlatTexts(pa.array([prose(0, 100)] * n_copies)),
                np.zeros(n_copies, int),
                50,
            ).keys
        )

    assert count_runs(100) <= count_runs(1) + 3


def test_identical_windows_share_anchor_regardless_of_position():
    texts = FlatTexts(
        pa.array([f"{prose(n, n)} {prose(0, 40)} {'ab' * 60}" for n in range(200)])
    )
    anchors = {}
    for start, n_windows, anchor in zip(*Anchoring.sparse(50).stretches(texts)):
        for i in range(start, start + n_windows):
            assert (
                anchors.setdefault(texts.data[i : i + 50].tobytes(), anchor) == anchor
            )
    assert len(set(anchors.values())) < len(anchors) / 10


def test_finds_duplicate_windows_missing_from_anchor_source(spark):
    """A two-letter alphabet causes frequent anchor collisions. A third of the documents are exact duplicates."""
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices("ab", k=rng.randrange(300))) if n % 3 else prose(0, 60)
        for n in range(240)
    }
    result = remove_duplicate_substrings(
        documents(spark, texts), min_length=18, shard_bytes=10_000
    )
    assert_rows(result, reference_remove_repeats(texts, 18), ["doc_id"])


@pytest.mark.parametrize("anchoring", [Anchoring.sparse(50), Anchoring(50)])
def test_routing_is_independent_of_region_size(spark, anchoring):
    """Each document has one unique passage, one shared by all documents and one shared with a single other document."""
    texts = {
        n: f"{prose(n, 15)} {prose('all', 15)} {prose(f'pair {n // 2}', 15)}"
        for n in range(80)
    }
    pieces = documents(spark, texts).selectExpr(
        "doc_id", "0L as start", "cast(text as binary) as data"
    )
    single_region, multi_region = (
        sorted(route_passages(pieces, 20_000, anchoring, size).collect())
        for size in (1000, 3)
    )
    assert multi_region == single_region
    assert {row.source_doc for row in single_region} >= set(range(0, 80, 2))


def test_handles_edge_case_rows(awkward):
    assert_rows(
        remove_duplicate_substrings(awkward),
        reference_remove_repeats(get_edge_case_texts()),
        ["doc_id"],
    )


def test_remove_spans_runs_in_linear_time_on_long_text(spark):
    input_df = spark.range(1).selectExpr(
        "cast(repeat(repeat('-', 99) || 'x', cast(id as int) + 100000) as binary) as data",
        "sequence(id, 9999900, 100) as starts",
        "sequence(id + 99, 9999999, 100) as ends",
    )
    start_time = time.monotonic()
    (kept_bytes,) = (
        input_df.repartition(2)
        .select(remove_spans(*map(col, input_df.columns)))
        .first()
    )
    assert kept_bytes == b"x" * 100_000
    assert time.monotonic() - start_time < 20


def test_handles_input_without_cross_document_duplicates(spark, no_documents):
    assert remove_duplicate_substrings(no_documents).isEmpty()
    texts = {1: prose(1, 30) * 3, 2: prose(2, 30)}
    assert_rows(
        remove_duplicate_substrings(documents(spark, texts)),
        reference_remove_repeats(texts),
        ["doc_id"],
    )


def test_repeated_strings_query_matches_reference(spark, small_dir, small_texts):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_remove_repeats(small_texts)
    ]
    assert_rows(queries.repeated_strings(spark, small_dir), expected, ["doc_id"])
