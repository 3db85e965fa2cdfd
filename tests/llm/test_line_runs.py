"""Tests for winnowing-based deduplication of line runs against a brute-force reference."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries
from newsloom.llm.line_runs import delete_repeated_runs
from tests.llm.rows import get_edge_case_texts, documents, prose
from tests.llm.sql import run_sql_on_documents
from tests.support import assert_rows


def reference_remove_repeated_runs(texts, min_run, max_phrase_words=50):
    seen_runs = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for length in range(1, min_run + 1):
            for start in range(len(non_blank_indices) - length + 1):
                run = tuple(
                    lines[i].strip() for i in non_blank_indices[start : start + length]
                )
                if run in seen_runs and (
                    length in (min_run, len(non_blank_indices))
                    or len(" ".join(run).split()) > max_phrase_words
                ):
                    removed_indices.update(non_blank_indices[start : start + length])
                seen_runs.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        counts = {"n_lines": len(non_blank_indices), "n_removed": len(removed_indices)}
        yield {
            "doc_id": doc_id,
            "text": deduplicated_text,
            **counts,
            "removed_lines": sorted(removed_indices),
        }


@pytest.mark.parametrize("min_run", [1, 4])
def test_removes_all_repeated_runs_even_if_fingerprint_first_occurs_elsewhere(
    spark, min_run
):
    rng = random.Random(0)
    lines = [*"abcdefg", " a\r", "", " "]
    texts = {
        doc_id: "\n".join(
            rng.choices(lines, k=rng.randrange(30)) if doc_id % 3 else "footer"
        )
        for doc_id in range(200)
    }
    result_df = delete_repeated_runs(documents(spark, texts), min_run)
    assert_rows(result_df, reference_remove_repeated_runs(texts, min_run), ["doc_id"])


def test_removes_one_or_two_repeated_lines_if_long_or_entire_document(spark):
    # All text is synthetic.
    line_51_words, line_50_words, line_25_words, line_26_words = (
        prose(n_words, n_words, words_per_line=n_words) for n_words in (51, 50, 25, 26)
    )
    line_50_words = line_50_words.replace(" ", " \t")
    cases = [
        (f"{line_25_words}\n{line_26_words}", []),
        (f"{line_25_words}\n{line_26_words}", [0, 1]),
        (f"a\n {line_25_words}\r\n\n{line_26_words}\nb", [1, 3]),
        (f"{line_26_words}\n{line_25_words}", []),
        (f"{line_51_words}\nc\n{line_51_words}\n{line_50_words}", [2]),
        (f"d\n{line_50_words}\ne\n{line_51_words}", [3]),
        ("short\ntext", []),
        ("short\n\ntext\n", [0, 2]),
        ("f\nshort\ntext", []),
        ("f\nshort", [0, 1]),
        (line_50_words, [0]),
    ]
    texts = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    result_df = delete_repeated_runs(documents(spark, texts))
    assert [row.removed_lines for row in result_df.orderBy("doc_id").collect()] == [
        removed_indices for _, removed_indices in cases
    ]
    arrow_table = pa.table({"doc_id": texts.keys(), "text": texts.values()})
    assert_rows(
        result_df.drop("removed_lines"),
        run_sql_on_documents(queries.WITHOUT_REPEATED_RUNS_SQL, arrow_table),
        ["doc_id"],
    )


@pytest.mark.parametrize("max_phrase_words", [0, 4])
def test_short_runs_respect_max_phrase_words(spark, max_phrase_words, join_mode):
    rng = random.Random(1)
    lines = [" ".join([f"w{i}"] * (i % 7 + 1)) for i in range(40)]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(7)))
        for doc_id in range(400)
    }
    result_df = delete_repeated_runs(documents(spark, texts), 4, max_phrase_words)
    assert_rows(
        result_df,
        reference_remove_repeated_runs(texts, 4, max_phrase_words),
        ["doc_id"],
    )


def test_document_with_many_lines(spark):
    texts = {1: "\n".join(str(i % 40_000) for i in range(60_000))}
    assert_rows(
        delete_repeated_runs(documents(spark, texts)),
        reference_remove_repeated_runs(texts, 3),
        ["doc_id"],
    )


def test_edge_case_rows(awkward):
    arrow_table = pa.table(
        {"doc_id": get_edge_case_texts().keys(), "text": get_edge_case_texts().values()}
    )
    expected = run_sql_on_documents(queries.WITHOUT_REPEATED_RUNS_SQL, arrow_table)
    assert_rows(
        delete_repeated_runs(awkward).drop("removed_lines"), expected, ["doc_id"]
    )


def test_empty_input(no_documents):
    assert delete_repeated_runs(no_documents).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(
        queries.WITHOUT_REPEATED_RUNS_SQL,
        pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert any(row["n_removed"] for row in expected)
    assert_rows(queries.repeated_lines(spark, sample_dir), expected, ["doc_id"])
