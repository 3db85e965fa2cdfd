"""Test the SimHash anchor-point search and connected components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64

from newsloom.llm import queries
from newsloom.llm.components import connected_components
from newsloom.llm.simhash import find_near_duplicate_pairs, group_near_duplicates
from tests.llm.rows import get_edge_case_texts, documents, prose, table
from tests.support import assert_rows, collect_by_key, read_rows, collect_rows, settings


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *[
            f"{xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        ]
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def reference_components(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        {"doc_id": n, "fingerprint": bits, "component_id": min(components[n])}
        for n, bits in fingerprints.items()
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_each_near_duplicate_pair_once(spark, max_distance, join_mode):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(6)]]
    positions = [0, 1, 2, 3, 17, 31, 32, 45, 62, 63]
    fingerprints = {
        c ^ sum(1 << i for i in rng.sample(positions, rng.randrange(4)))
        for c in centres
        for _ in range(25)
    }
    df = table(spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint")
    actual = sorted(
        sorted(row.values())
        for row in collect_rows(find_near_duplicate_pairs(df, max_distance))
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    assert actual == sorted(sorted(map(signed, pair)) for pair in expected)


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *pairwise(chain),
        *[(500, node) for node in range(100, 200)],
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components_df = connected_components(
            table(spark, edges, "a bigint, b bigint").select("a", "b")
        )
    expected = (
        dict.fromkeys(range(-29, 30), -30)
        | dict.fromkeys([*range(101, 200), 500], 100)
        | {901: 900}
    )
    assert collect_by_key(components_df, "node", "root") == expected


def test_groups_near_duplicates_transitively(spark):
    words = prose(0, 900).split()
    texts = {n * 37 % 101: " ".join(words[n : n + 800]) for n in range(100)}
    components = reference_components(texts)
    assert (
        len({row["component_id"] for row in components})
        < len({row["fingerprint"] for row in components}) / 2
    )
    expected = [row | {"fingerprint": signed(row["fingerprint"])} for row in components]
    assert_rows(group_near_duplicates(documents(spark, texts)), expected, ["doc_id"])


def test_handles_edge_case_rows(awkward, join_mode):
    expected = [
        row | {"fingerprint": signed(row["fingerprint"])}
        for row in reference_components(get_edge_case_texts())
    ]
    assert_rows(group_near_duplicates(awkward), expected, ["doc_id"])


def test_handles_empty_input(no_documents):
    assert group_near_duplicates(no_documents).isEmpty()


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    components = reference_components(
        {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    )
    expected = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in components
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir), expected, ["doc_id"])
