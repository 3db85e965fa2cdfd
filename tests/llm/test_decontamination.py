"""Tests for BM25 retrieval against brute-force scoring, and leak verification on injected synthetic benchmark items."""

import math
import pickle
from collections import Counter

import numpy as np
import pytest

from newsloom.llm import queries
from newsloom.llm.arrays import segment_ids
from newsloom.llm.bm25 import Bm25Index
from newsloom.llm.decontamination import (
    LeakRules,
    find_overlaps,
    flag_documents,
    split_items,
)
from tests.llm.rows import documents, prose, table
from tests.support import assert_rows, collect_by_key, read_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def bm25(query, entry, entries):
    mean_length = np.mean([len(entry_terms) for entry_terms in entries])
    score = 0.0
    for term, term_freq in Counter(entry).items():
        if term in query:
            doc_freq = sum(term in entry_terms for entry_terms in entries)
            idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
    return score


@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.0, np.resize([0.3, 1.0, 0.7], 45)])
def test_pruning_keeps_all_entries_above_threshold(threshold):
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 12)) % 60).tolist() for _ in range(45)]
    index = Bm25Index.build(
        np.concatenate(entries), np.array([len(entry) for entry in entries]), threshold
    )
    query_terms = [rng.choice(len(index.terms), rng.integers(1, 60)) for _ in range(60)]
    actual = {
        (query_id, entry_id): score
        for hits in index.search(
            segment_ids([len(terms) for terms in query_terms]),
            np.concatenate(query_terms),
        )
        for query_id, entry_id, score in zip(*hits)
    }
    reference_scores = {
        (query_id, entry_id): bm25(set(index.terms[terms]), entry, entries)
        / bm25(entry, entry, entries)
        for query_id, terms in enumerate(query_terms)
        for entry_id, entry in enumerate(entries)
    }
    min_scores = np.full(len(entries), threshold)
    assert actual == pytest.approx(
        {
            pair: score
            for pair, score in reference_scores.items()
            if round(score, 9) >= min_scores[pair[1]]
        }
    )
    assert actual


def test_batched_search_matches_summing_all_postings():
    rng = np.random.default_rng(3)
    entry_lengths = rng.integers(1, 20, 3000)
    query_lengths = rng.integers(1, 200, 500)
    index = Bm25Index.build(
        rng.zipf(1.1, entry_lengths.sum()) % 2000,
        entry_lengths,
        np.resize([0.5, 1.0], len(entry_lengths)),
    )
    terms = rng.zipf(1.1, query_lengths.sum()) % len(index.terms)
    query_term_matrix = np.zeros((len(query_lengths), len(index.terms)))
    impacts = np.zeros((len(index.terms), len(entry_lengths)))
    query_term_matrix[segment_ids(query_lengths), terms] = 1
    impacts[
        np.repeat(index.block_terms, np.diff(index.block_offsets)), index.entries
    ] = index.impacts
    actual = [
        [query_id, entry_id]
        for hits in index.search(segment_ids(query_lengths), terms)
        for query_id, entry_id, _ in zip(*hits)
    ]
    assert len(actual) > 10_000
    assert (
        sorted(actual)
        == np.argwhere(
            (query_term_matrix @ impacts).round(9) >= index.thresholds
        ).tolist()
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_detects_injected_items_and_ignores_near_misses(spark, index_bytes):
    question = prose("q", 24)
    answer = prose("a", 15)
    essay = prose("essay", 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, "Which moon of Tharn is largest?", "Old Brim"),
    ]
    items += [
        (3, essay, None),
        (4, None, None),
        (5, "Yes", ""),
        (None, prose("anonymous", 12), ""),
    ]
    edited_words = question.split()
    edited_words[11] = "changed"
    injected_texts = {
        1: f"{question} {answer}",
        2: f"“{question.upper().replace(' ', ',\u00a0')}” {prose(0, 200)} {answer}",
        3: " ".join(edited_words),
        4: answer,
        5: "which moon of Tharn is largest: old Brim",
        6: essay,
        7: prose("anonymous", 12),
        8: " ".join(sorted(f"{question} {answer}".split())),
        9: "Which moon of Tharn is largest? Yes, nobody knows",
        10: " ".join(question.split()[:6]),
        11: " ".join(f"{question} {answer}".split()[8:27]),
    }
    prefixes = {
        doc_id: prose(doc_id, 40_000 if doc_id == 1 else 17 * doc_id)
        for doc_id in injected_texts
    }
    docs_df = documents(
        spark,
        {
            doc_id: f"{prefixes[doc_id]} {text} {prose(-doc_id, 90)}"
            for doc_id, text in injected_texts.items()
        },
    )
    rows = collect_rows(
        find_overlaps(
            docs_df, table(spark, items, ITEMS_SCHEMA), index_bytes=index_bytes
        )
    )
    leaks = [(row["doc_id"], row["item_id"]) for row in rows if row["leaked"]]
    assert sorted(leaks) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 2),
        (6, 3),
        (7, None),
        (11, 1),
    ]
    overlaps = {
        row["doc_id"]: (row["question_overlap"], row["answer_overlap"]) for row in rows
    }
    assert [overlaps[doc_id] for doc_id in (1, 3, 6, 8, 9)] == [
        (1, 1),
        (23 / 24, 0),
        (1, None),
        (0, 0),
        (1, 0),
    ]


def test_hits_and_scores_are_independent_of_index_sharding(spark):
    rng = np.random.default_rng(1)

    def random_zipf_text(max_words):
        return " ".join(
            f"w{rank % 300}" for rank in rng.zipf(1.2, rng.integers(max_words))
        )

    items_df = table(
        spark,
        [(i, random_zipf_text(30), random_zipf_text(6)) for i in range(80)]
        + [(80, "?" * 900, None)],
        ITEMS_SCHEMA,
    )
    docs_df = documents(spark, {doc_id: random_zipf_text(400) for doc_id in range(40)})
    single_index_rows = collect_rows(find_overlaps(docs_df, items_df))
    assert len({row["score"] for row in single_index_rows}) > 50
    assert_rows(
        find_overlaps(docs_df, items_df, index_bytes=30_000),
        single_index_rows,
        ["doc_id", "item_id"],
    )


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(stride=1, gram=1, quoted_words=1)]
)
def test_indexes_respect_size_limit_and_are_broadcast_one_at_a_time(
    spark, monkeypatch, rules
):
    # Every word is unique, which is the worst case for index size.
    texts = {
        i: " ".join(f"{i}x{position}" for position in range(28)) for i in range(1000)
    }
    items_df = table(
        spark, [(i, text, None) for i, text in texts.items()], ITEMS_SCHEMA
    )
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    sizes = []
    max_bytes = 1_200_000

    def broadcast_spy(index):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        sizes.append(len(pickle.dumps(index)))
        broadcasts.append(original_broadcast(index))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    leaks_df = find_overlaps(
        documents(spark, texts), items_df, rules, max_bytes
    ).filter("leaked")
    assert collect_by_key(leaks_df, "doc_id", "item_id") == {i: i for i in texts}
    assert len(sizes) == 3 and max_bytes / 2 < max(sizes) <= max_bytes


def test_verification_matches_brute_force_ngram_comparison(spark):
    rng = np.random.default_rng(2)
    rules = LeakRules(quoted_words=6)

    def random_words(max_words):
        return rng.choice(list("abcdef"), rng.integers(max_words)).tolist()

    def find_matching_ngram_starts(part, text, n):
        return [
            start
            for start in range(len(part) - n + 1)
            if "".join(part[start : start + n]) in "".join(text)
        ]

    def compute_overlap(part, text):
        n = min(rules.gram, len(part))
        return (
            len(
                {
                    start + offset
                    for start in find_matching_ngram_starts(part, text, n)
                    for offset in range(n)
                }
            )
            / len(part)
            if part
            else None
        )

    def compute_expected(doc_id, item_id):
        parts, text = items[item_id], texts[doc_id]
        overlaps = [compute_overlap(part, text) for part in parts]
        all_parts_match = all(
            overlap >= 0.6 for overlap in overlaps if overlap is not None
        )
        long_part_matches = any(
            len(part) >= 8 and overlap >= 0.8 for part, overlap in zip(parts, overlaps)
        )
        return *overlaps, all_parts_match or long_part_matches or bool(
            find_matching_ngram_starts(parts[0] + parts[1], text, 6)
        )

    items = [(random_words(90), random_words(5)) for _ in range(600)]
    texts = [random_words(90) for _ in range(30)]
    items_df = table(
        spark,
        [(item_id, *map(" ".join, parts)) for item_id, parts in enumerate(items)],
        ITEMS_SCHEMA,
    )
    hits = find_overlaps(
        documents(spark, dict(enumerate(map(" ".join, texts)))).coalesce(1),
        items_df,
        rules,
    ).collect()
    assert len(hits) > 10_000 and {hit.leaked for hit in hits} == {False, True}
    assert [hit[3:] for hit in hits] == [compute_expected(*hit[:2]) for hit in hits]


@pytest.mark.parametrize("n_quoted", [13, 20])
def test_detects_short_quote_from_any_offset_in_long_item(spark, n_quoted):
    question = prose("long question", 150)
    answer = prose("long answer", 70)
    words = f"{question} {answer}".split()
    offsets = range(len(words) - n_quoted + 1)
    quotes = {start: words[start : start + n_quoted] for start in offsets} | {
        ~start: words[start : start + n_quoted - 1] for start in offsets
    }
    docs_df = documents(
        spark,
        {
            doc_id: f"{'7 ' * (doc_id * 5 % 190)}{' '.join(quote)}{' 7' * 70}"
            for doc_id, quote in quotes.items()
        },
    )
    items_df = table(
        spark, [(1, prose("other", 9), None), (2, question, answer)], ITEMS_SCHEMA
    )
    leaks_df = find_overlaps(
        docs_df, items_df, LeakRules(quoted_words=n_quoted)
    ).filter("leaked")
    assert collect_by_key(leaks_df, "doc_id", "item_id") == dict.fromkeys(offsets, 2)


def test_detects_quotes_with_ten_percent_of_words_edited(spark):
    rng = np.random.default_rng(4)
    items = []
    quotes = {}
    for i in range(300):
        items.append((i, prose(f"question {i}", 25), prose(f"answer {i}", 15)))
        words = " ".join(items[i][1:]).split()
        for position in rng.choice(len(words), len(words) // 10, replace=False):
            words[position] = ["replaced", "", f"{words[position]} inserted"][i % 3]
        quotes[i] = f"{prose(i, i)} {' '.join(words)} {prose(-i, 80)}"
    leaks_df = find_overlaps(
        documents(spark, quotes), table(spark, items, ITEMS_SCHEMA)
    ).filter("leaked")
    assert collect_by_key(leaks_df, "doc_id", "item_id") == {i: i for i in quotes}


def test_rejects_rules_where_quote_does_not_fit_in_passage():
    with pytest.raises(ValueError, match="passage"):
        LeakRules(stride=6)


def test_splits_items_at_last_question_mark_or_midpoint(spark):
    items_df = table(
        spark,
        enumerate(["Who? Why? Because.", "a b\nc", "", None]),
        "item_id bigint, text string",
    )
    parts = [
        (row["question"], row["answer"])
        for row in collect_rows(split_items(items_df).orderBy("item_id"))
    ]
    assert parts == [("Who? Why?", " Because."), ("a b", "c"), ("", ""), ("", "")]


def test_edge_case_rows(spark, awkward):
    items_df = table(
        spark,
        [(1, prose("passage", 70), ""), (2, prose("passage", 70), "")],
        ITEMS_SCHEMA,
    )
    overlaps_df = find_overlaps(awkward, items_df)
    assert Counter(row["doc_id"] for row in collect_rows(overlaps_df)) == {
        12: 4,
        15: 2,
        18: 2,
        21: 2,
        24: 2,
        None: 2,
    }
    flags_by_doc_id = collect_by_key(flag_documents(awkward, overlaps_df), "doc_id")
    assert len(flags_by_doc_id) == 20
    assert {(row["n_leaked"], row["item_id"]) for row in flags_by_doc_id.values()} == {
        (0, None),
        (2, 2),
    }


def test_empty_inputs(spark, awkward, no_documents):
    assert find_overlaps(
        no_documents, table(spark, [(1, "a b c", "d")], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_overlaps(awkward, table(spark, [], ITEMS_SCHEMA)).isEmpty()
    assert find_overlaps(awkward, table(spark, [(1, None, "")], ITEMS_SCHEMA)).isEmpty()


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [row["text"].casefold() for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
