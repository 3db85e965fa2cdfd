"""Tests for properties shared by all queries: efficient query plans and well-defined results on empty tables."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, when

from newsloom.__main__ import discover_queries, main
from newsloom.sources import embeddings, feed
from tests.support import read_rows, collect_rows

QUERIES = discover_queries()
VECTOR_FIT_QUERIES = {
    "kmeans_fit",
    "reduced_kmeans",
    "cluster_corpus",
    "cluster_corpus_pca",
    "train_and_evaluate_clusters",
    "train_and_evaluate_clusters_pca",
}
EMPTY_INPUT_ROW_COUNTS = {
    "alignment_audit": 1,
    "approx_corpus_counts": 3,
    "cluster_centres_2d": 4,
    "compare_approaches": 12,
    "embedding_cost": 1,
    "evaluate_clusters": 7,
    "evaluate_clusters_pca": 7,
    "kmeans_refit": 4,
    "label_cluster_map": 16,
    "model_store": 16,
    "silhouette": 2,
    "token_stats": 1,
}
EMPTY_INPUT_NULL_COLUMNS = {
    "mean_pc1",
    "mean_pc2",
    "mean_tokens",
    "max_tokens",
    "silhouette",
}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    "clean_tokens normalize_corpus token_limit_filter tfidf_transform classifier_score classify_texts".split(),
)
def test_per_article_queries_use_single_python_eval_and_no_shuffle(
    spark, awkward_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "module", "parser"),
    [
        ("embedding_table_load", embeddings, "parse_vector"),
        ("stream_cluster_assign", embeddings, "parse_vector"),
        ("feed_flatten", feed, "_whole_json"),
        ("feed_merge", feed, "_whole_json"),
        ("stream_feed_upsert", feed, "_whole_json"),
        ("attach_labels", embeddings, "parse_vector"),
        ("train_and_evaluate_clusters_pca", embeddings, "parse_vector"),
    ],
)
def test_json_is_parsed_once_and_only_for_required_rows(
    spark, awkward_dir, monkeypatch, name, module, parser
):
    n_parsed = spark.sparkContext.accumulator(0)
    original_parser = getattr(module, parser)

    @arrow_udf("string")
    def track_parsed_rows(texts: pa.Array) -> pa.Array:
        n_parsed.add(len(texts))
        return texts

    monkeypatch.setattr(
        module,
        parser,
        lambda text: when(track_parsed_rows(text).isNotNull(), original_parser(text)),
    )
    collect_rows(QUERIES[name](spark, awkward_dir))
    required_rows = read_rows(
        awkward_dir, "feed_pages" if module is feed else "article_vectors"
    )
    if name == "attach_labels":
        labelled_contents = {
            row["content"] for row in read_rows(awkward_dir, "hand_labels")
        }
        labelled_ids = {
            row["doc_id"]
            for row in read_rows(awkward_dir, "articles")
            if row["content"] in labelled_contents
        }
        required_rows = [row for row in required_rows if row["doc_id"] in labelled_ids]
    assert 0 < n_parsed.value <= len(required_rows)


@pytest.mark.parametrize(
    "name", ["clustered_projection", "categorize_corpus", "alignment_audit"]
)
def test_unbounded_tables_are_not_broadcast_even_when_small(
    spark, awkward_dir, capsys, name
):
    assert "Broadcast" not in get_query_plan(QUERIES[name](spark, awkward_dir), capsys)


def test_top_terms_limit_is_applied_before_shuffle(spark, awkward_dir, capsys):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(QUERIES["cluster_top_terms"](spark, awkward_dir), capsys),
    )


def test_cli_runs_query(spark, awkward_dir, store, capsys):
    main(["label_encode", "--data", awkward_dir, "--output", store.root])
    assert "|label_id|" in capsys.readouterr().out
    assert store.load("results/label_encode").table("rows").columns == [
        "label_id",
        "target",
        "code",
    ]
    assert store.versions("models/label_codes") == [1]


def test_cli_accepts_encoder_option(spark, awkward_dir, store):
    encoder = "newsloom.operators.embedding:HashingEncoder"
    main(
        [
            "embed_documents",
            "--data",
            awkward_dir,
            "--output",
            store.root,
            "--encoder",
            encoder,
        ]
    )
    rows = collect_rows(store.load("results/embed_documents").table("rows"))
    assert {len(row["embedding"]) for row in rows} == {64}
