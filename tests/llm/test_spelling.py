"""Test the letter-count trie search against brute-force pairwise comparison, using synthetic words."""

import random
import re
import time
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries
from newsloom.llm.count_trie import N_GROUPS, CountTrie, EncodedWords, reachable_vectors
from newsloom.llm.spelling import (
    count_words,
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.rows import DOCUMENTS_SCHEMA, awkward_documents, table
from tests.llm.sql import run_sql_on_tables
from tests.support import assert_rows, collect_by_key, collect_rows

COUNTS_SCHEMA = "word string, n bigint"


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1 or left == right:
        return False
    first_diff = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[first_diff + 1 :]
        == shorter[first_diff + (len(shorter) == len(longer)) :]
    )


def reference_variants(counts):
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other for word, other in best.items() if counts[other] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield {
            "word": word,
            "form": form,
            "root": root,
            "n": n,
            "n_near": len(neighbours[word]),
            "form_n": counts.get(form),
        }


def make_edge_case_words(seed):
    """Generate words covering anagrams, letter-group collisions, counts near the storage cap, and long or empty strings."""
    rng = random.Random(seed)
    words = {
        "".join(rng.choices("aiqbcé\U0001d4b6", k=rng.randrange(6))) for _ in range(500)
    }
    words |= set(map("".join, permutations("aiqyb")))
    for stem in ("a" * 15 + "b" * 14, "ab" * 16, "abcdefgh" * 40):
        for i in rng.sample(range(len(stem)), 6):
            words |= {
                stem[:i] + letter + stem[i + n_deleted :]
                for letter in ("", "a", "b", "c")
                for n_deleted in (0, 1)
            }
    return sorted(words)


def test_trie_search_visits_exactly_the_leaves_within_edit_budget():
    words = [word for word in make_edge_case_words(0) if len(word) < 10]
    encoded_words = EncodedWords(pa.array(words))
    trie = CountTrie(encoded_words)
    vectors = encoded_words.vectors().tolist()
    counts = {
        vector: Counter(ord(letter) % N_GROUPS for letter in word)
        for vector, word in zip(vectors, words)
    }
    expected = {
        (query_idx, leaf)
        for query_idx, vector in enumerate(vectors)
        for leaf in counts
        if leaf <= vector
        and (counts[vector] - counts[leaf]).total()
        <= 1
        >= (counts[leaf] - counts[vector]).total()
    }
    leaves = sorted(counts)
    visited = [
        (query_idx, leaves[leaf])
        for batch in trie.visits(encoded_words)
        for query_idx, leaf in zip(*batch)
    ]
    assert sorted(visited) == sorted(expected)
    reachable = {
        pair for batch in reachable_vectors(np.array(vectors)) for pair in zip(*batch)
    }
    assert {
        (query_idx, leaf) for query_idx, leaf in reachable if leaf in counts
    } == expected


def test_anagram_leaf_avoids_pairwise_comparison():
    encoded_words = EncodedWords(
        pa.array(
            ["international" + "".join(letters) for letters in permutations("abcdefgh")]
        )
    )
    start_time = time.process_time()
    assert not any(
        len(query_indices)
        for query_indices, _ in CountTrie(encoded_words).near_words(encoded_words)
    )
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("trie_letters", [1 << 19, 150])
def test_finds_each_one_edit_pair_once(spark, trie_letters):
    words = make_edge_case_words(1)
    pairs = collect_rows(
        find_one_edit_pairs(
            table(spark, enumerate(words), "word_id bigint, word string"), trie_letters
        )
    )
    expected = [
        [i, j]
        for i, j in combinations(range(len(words)), 2)
        if is_within_one_edit(words[i], words[j])
    ]
    assert sorted(sorted(pair.values()) for pair in pairs) == expected


def test_group_variants_resolves_forms_ties_and_long_chains(spark):
    rng = random.Random(2)
    counts = {
        word: rng.choice([1, 2, 3, 4, 8, 9, 40]) for word in make_edge_case_words(2)
    }
    counts |= {"z" * (30 - step): 2**step for step in range(20)}
    counts |= {
        "wwww": 3,
        "wwwx": 6,
        "wwwé": 6,
        "kkkk": 4,
        "kkkl": 7,
        "x" * 70_000: 1,
        "x" * 70_001: 2,
    }
    rows = [
        *counts.items(),
        (None, 99),
        ("wwwy", None),
        ("wwwz", 0),
        ("wwww", -1),
        ("wwww", 1),
    ]
    expected = {row["word"]: row for row in reference_variants(counts)}
    assert_rows(
        group_variants(table(spark, rows, COUNTS_SCHEMA), trie_letters=2000),
        expected.values(),
        ["word"],
    )
    assert [expected[word]["root"] for word in ("z" * 30, "wwww", "kkkk")] == [
        "z" * 11,
        "wwwx",
        "kkkk",
    ]


def test_counts_words_in_edge_case_documents(spark):
    rows = [
        *awkward_documents(),
        *[(7, "ÀRVORE Àrvore àrvore ab×cd1longer LONGĀword")] * 3,
    ]
    tokens = [
        token
        for row in rows
        for token in re.findall("[A-Za-z\xc0-\xff]+", row[1] or "")
    ]
    counts = Counter(token.encode().lower().decode() for token in tokens)
    actual = collect_by_key(
        count_words(extract_word_occurrences(table(spark, rows, DOCUMENTS_SCHEMA))),
        "word",
        "n",
    )
    assert actual == {
        word: n for word, n in counts.items() if n >= 3 and len(word) >= 5
    }
    assert (actual["Àrvore"], actual["àrvore"], actual["ab×cd"]) == (6, 3, 3)


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark, no_documents):
    assert group_variants(count_words(extract_word_occurrences(no_documents))).isEmpty()
    with pytest.raises(ValueError, match="above 1"):
        group_variants(table(spark, [], COUNTS_SCHEMA), form_ratio=1)


def test_spelling_variants_query_matches_sql(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql_on_tables(
        queries.SPELLING_VARIANTS_SQL,
        documents=documents,
        occurrences=queries.WORD_OCCURRENCES_SQL,
    )
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_rows(queries.spelling_variants(spark, sample_dir), expected, ["word"])
