"""Test packing plans against brute force and best-fit decreasing, and packed sequences against the tokenizer."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsloom.llm import queries
from newsloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
)
from newsloom.llm.packing_plan import SumIndex, best_fit_decreasing, plan_packing
from newsloom.llm.tokenizing import read_tokenizer_definition
from tests.llm.rows import awkward_documents, table
from tests.support import collect_rows, settings

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_best_fit(lengths, capacity):
    """Pack with best-fit decreasing and return the sorted token counts of the sequences."""
    sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max((n for n in sizes if n + length <= capacity), default=0)
        if best_fit:
            sizes.remove(best_fit)
        sizes.append(best_fit + length)
    return sorted(sizes)


def expand_patterns(patterns):
    return [
        list(pattern.lengths.elements())
        for pattern in patterns
        for _ in range(pattern.n_sequences)
    ]


def reference_pieces(texts, capacity):
    """Yield (doc_id, piece, start, ids) for (doc_id, text) pairs, splitting from the end of each document."""
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece, max(end - capacity, 0), tuple(
                ids[max(end - capacity, 0) : end]
            )


def unpacked(sequences):
    for row in collect_rows(sequences):
        assert len(row["ids"]) == sum(piece["length"] for piece in row["pieces"])
        for offset, length, *piece_key in map(dict.values, row["pieces"]):
            yield *piece_key, tuple(row["ids"][offset : offset + length])


def validate_and_get_sizes(rows, capacity):
    """Yield each sequence's token count after asserting that its pieces are contiguous and fit the capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        *starts, size = accumulate(lengths, initial=0)
        assert list(offsets) == starts and size <= capacity
        yield size


def test_sum_index_matches_brute_force_combinations():
    rng, capacity = random.Random(0), 40
    length_counts = Counter(rng.choices(range(1, capacity + 1), k=16) + [7] * 5)
    index = SumIndex(length_counts, capacity)
    while length_counts:
        for size in (1, 2, 3):
            candidates = set(combinations(sorted(length_counts.elements()), size))
            for gap in range(capacity + 1):
                exact_fits = [lengths for lengths in candidates if sum(lengths) == gap]
                assert index.ways[size, gap] == len(exact_fits)
                actual = index.complement(gap, size)
                assert (
                    tuple(sorted(actual)) in exact_fits
                    if exact_fits
                    else actual is None
                )
        removed_length = rng.choice(list(length_counts))
        index.add(removed_length, -1)
        length_counts -= Counter([removed_length])


@pytest.mark.parametrize("seed", range(40))
def test_plan_uses_each_piece_once_and_is_within_one_sequence_of_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 17, 100, 1024])
    low, high = sorted(rng.choices(range(1, capacity + 1), k=2))
    lengths = [
        rng.randint(low, high) // rng.choice([1, 1, 2, 20]) or 1
        for _ in range(rng.randrange(400))
    ]
    baseline = reference_best_fit(lengths, capacity)
    assert (
        sorted(
            map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), capacity)))
        )
        == baseline
    )
    sequences = expand_patterns(plan_packing(Counter(lengths), capacity))
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)
    assert len(sequences) <= len(baseline) + 1


def test_exact_complements_outperform_best_fit_at_scale():
    length_counts = Counter({51: 6, 27: 6, 26: 6, 23: 12})
    assert len(reference_best_fit(length_counts.elements(), 100)) == 11
    plan = plan_packing(
        {length: n * 10**12 for length, n in length_counts.items()}, 100
    )
    assert [
        (sorted(pattern.lengths.elements()), pattern.n_sequences) for pattern in plan
    ] == [
        ([23, 26, 51], 6 * 10**12),
        ([23, 23, 27, 27], 3 * 10**12),
    ]


def test_assignments_match_plan_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, 0, 30 if n % 3 == 0 else rng.randint(1, 100)) for n in range(3000)]
    pieces = table(spark, rows, PIECES_SCHEMA)
    assigned = collect_rows(assign_sequences(pieces, 100).orderBy("doc_id"))
    planned = expand_patterns(plan_packing(Counter(row[2] for row in rows), 100))
    assert sorted(validate_and_get_sizes(assigned, 100)) == sorted(map(sum, planned))
    assert set(assigned[0]) == set(pieces.columns) and assigned[0]["rank"] == "extra"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_rows(
                assign_sequences(pieces.repartition(5, "doc_id"), 100).orderBy("doc_id")
            )
            == assigned
        )


@pytest.mark.parametrize("capacity", [1024, 7])
def test_edge_case_documents_round_trip_through_packing(awkward, capacity):
    assigned = assign_sequences(tokenize_and_split(awkward, capacity), capacity)
    expected = Counter(
        reference_pieces([row[:2] for row in awkward_documents()], capacity)
    )
    assert Counter(unpacked(assemble_sequences(assigned))) == expected
    assert sum(validate_and_get_sizes(collect_rows(assigned), capacity)) == sum(
        len(piece[-1]) for piece in expected.elements()
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, no_documents):
    assert assemble_sequences(
        assign_sequences(tokenize_and_split(no_documents))
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        assign_sequences(
            table(
                spark, [(1, 0, 0), (2, 0, None), (3, 0, 11), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )


def test_packed_sequences_query_matches_reference(spark, small_dir, small_texts, store):
    expected = sorted(reference_pieces(small_texts.items(), 1024))
    rows = collect_rows(
        queries.packed_sequences(spark, small_dir).orderBy("doc_id", "piece")
    )
    assert [tuple(row.values())[:5] for row in rows] == [
        (*piece_key, len(ids), crc32(np.array(ids, "<u4")))
        for *piece_key, ids in expected
    ]
    assert len(list(validate_and_get_sizes(rows, 1024))) <= len(
        reference_best_fit([row["length"] for row in rows], 1024)
    )
    assert (
        collect_rows(
            queries.packed_sequences(spark, small_dir, output_dir=store.root).orderBy(
                "doc_id", "piece"
            )
        )
        == rows
    )
    assert (
        sorted(unpacked(store.load("datasets/packed").table("sequences"))) == expected
    )
