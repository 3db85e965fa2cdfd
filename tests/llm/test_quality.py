"""Test document statistics against reference SQL and the tree-based quality model against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries
from newsloom.llm.documents import CorpusTables
from newsloom.llm.quality import (
    COUNT_COLUMNS,
    fit_quality_model,
    score_documents,
    fit_and_score_quality,
)
from newsloom.llm.trees import TreeSettings, fit_forest
from tests.llm.rows import awkward_documents, documents, table
from tests.llm.sql import run_sql_on_documents
from tests.support import assert_rows, collect_by_key, read_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels that are non-monotonic in the first two features and depend on a range of the third."""
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    margins = (
        4 * (features[:, 0] - features[:, 1])
        + np.sin(15 * features[:, :2]).sum(axis=1)
        + 4 * (abs(features[:, 2] - 0.5) < 0.2)
    )
    return features, (margins + rng.normal(size=len(features)) / 2 > 1.5).astype(float)


def probability_diffs_along_feature(forest, feature):
    grid = np.repeat(np.random.default_rng(1).random((40, 1, 3)), 100, axis=1)
    grid[:, :, feature] = np.linspace(0, 1, 100)
    return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(40, 100))


def test_monotonic_constraints_hold_for_non_monotonic_labels(wavy):
    unconstrained, constrained = (
        fit_forest(*wavy, constraints) for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert probability_diffs_along_feature(unconstrained, 0).min() < -0.05
    assert probability_diffs_along_feature(constrained, 0).min() >= -1e-12
    assert probability_diffs_along_feature(constrained, 1).max() <= 1e-12
    assert (
        probability_diffs_along_feature(constrained, 2).min()
        < -0.05
        < 0.05
        < probability_diffs_along_feature(constrained, 2).max()
    )


def test_vectorized_scoring_matches_tree_traversal(wavy):
    features, labels = wavy
    forest = fit_forest(
        features[:2500], labels[:2500], [0, 0, 0], TreeSettings(n_trees=40)
    )

    def get_leaf_value(node, row):
        while forest.lefts[node] != node:
            node = (
                forest.lefts
                if row[forest.features[node]] <= forest.thresholds[node]
                else forest.rights
            )[node]
        return forest.values[node]

    margins = np.array(
        [
            sum(get_leaf_value(root, row) for root in forest.roots)
            for row in features[2500:]
        ]
    )
    assert forest.probabilities(features[2500:]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert np.mean((margins > 0) == labels[2500:]) >= 0.88


def test_quality_query_matches_sql(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    expected = run_sql_on_documents(
        queries.BASE_QUALITY_SQL, pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_rows(result.drop("kept", "score"), expected, ["doc_id"])
    assert all(
        row["kept"] == (not row["base_failed"] and row["score"] >= 0.5)
        for row in collect_rows(result)
    )


def reference_base_columns(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_base_columns_match_reference(spark, small_texts):
    texts = dict(
        enumerate([*small_texts.values(), *(row[1] for row in awkward_documents())])
    )
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    scored_df = (
        fit_and_score_quality(documents(spark, texts), table(spark, [], LABELS_SCHEMA))
        .orderBy("doc_id")
        .select(*columns)
    )
    assert list(map(tuple, scored_df.collect())) == [
        reference_base_columns(text or "") for text in texts.values()
    ]


def test_predicts_held_out_labels(spark, sample_dir):
    tables = CorpusTables(spark, sample_dir)
    scored_df = fit_and_score_quality(
        tables.read("documents"),
        tables.read("labels").filter("doc_id % 3 != 0"),
        max_examples=250,
    )
    scores = collect_by_key(scored_df, "doc_id", "score")
    held_out = [
        row for row in read_rows(sample_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    for quality in (0, 1):
        predictions = [
            scores[row["doc_id"]] >= 0.5
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(np.equal(predictions, quality)) >= 0.9


def test_handles_edge_case_rows_and_invalid_labels(spark, awkward):
    doc_ids, texts, *_ = zip(*awkward_documents())
    expected = run_sql_on_documents(
        queries.BASE_QUALITY_SQL, pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    rows = collect_rows(
        fit_and_score_quality(
            awkward,
            table(spark, [(None, 1), (0, None), (3, 7), (1000, 0)], LABELS_SCHEMA),
        )
    )
    actual = Counter(tuple(row[column] for column in expected[0]) for row in rows)
    assert actual == Counter(
        tuple((row | {"doc_id": doc_ids[row["doc_id"]]}).values()) for row in expected
    )
    assert all(
        row["score"] == 0.5 and row["kept"] != row["base_failed"] for row in rows
    )


def test_handles_empty_input(spark, no_documents):
    assert fit_and_score_quality(
        no_documents, table(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


def test_duplicate_labelled_rows_do_not_skew_training_sample(spark):
    count_exprs = dict.fromkeys(COUNT_COLUMNS, "100L") | {
        "n_symbols": "id % 2 * 40",
        "n_repeat_words": "0L",
    }
    stats_df = (
        spark.range(100)
        .selectExpr("id", *count_exprs.values())
        .toDF("doc_id", *count_exprs)
    )
    labels = spark.range(100).selectExpr("id as doc_id", "1 - id % 2 as quality")
    skewed_df = stats_df.selectExpr(
        "*", "explode(sequence(0, if(doc_id % 10 = 1, 500, 0)))"
    )
    baseline_model, skewed_model = (
        fit_quality_model(df, labels, max_examples=80) for df in (stats_df, skewed_df)
    )
    assert all(
        np.array_equal(values, vars(skewed_model)[name])
        for name, values in vars(baseline_model).items()
    )
    assert collect_by_key(
        score_documents(stats_df, skewed_model), "doc_id", "kept"
    ) == {n: n % 2 == 0 for n in range(100)}
