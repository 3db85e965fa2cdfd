"""Tests for workflows whose jobs exchange outputs through a shared store."""

import json
import threading

import numpy as np
import pytest
from newsloom.operators.embedding import HashingEncoder
from newsloom.queries import clustering, features, ingest
from newsloom.sources.store import NotPublishedError
from tests import awkward_tables
from tests.brute_force import ReferenceCorpus
from tests.support import run_sql, write_tables


def reference_merged_corpus(input_dir, corpus):
    complete_crawls = {
        row["crawl_id"]: row
        for row in run_sql(input_dir, ingest.CRAWL_STATUS_SQL)
        if row["complete"]
    }
    valid_fetch_ids = {
        page["fetch_id"]
        for page in run_sql(input_dir, ingest.USABLE_PAGES_SQL)
        if page["crawl_id"] in complete_crawls
        and 1
        <= page["page_no"]
        <= max(complete_crawls[page["crawl_id"]]["expected_pages"], 1)
    }
    posts = [
        row
        for row in run_sql(input_dir, ingest.POSTS_SQL)
        if row["fetch_id"] in valid_fetch_ids and row["post_id"] is not None
    ]
    posts.sort(
        key=lambda post: (
            str(post["modified"] or ""),
            post["fetch_id"],
            post["post_no"],
        )
    )
    return corpus.articles | {
        post["post_id"]: post | {"doc_id": post["post_id"]} for post in posts
    }


def reference_refresh_rows(input_dir, scratch_dir):
    """Yield the expected rows of the first daily refresh, using a reference implementation of each step."""
    merged_articles = run_sql(input_dir, ingest.MERGED_ARTICLES_SQL)
    tables = awkward_tables.make_static_tables()
    corpus = ReferenceCorpus(
        write_tables(scratch_dir / "texts", tables | {"articles": merged_articles})
    )
    stored_vectors = ReferenceCorpus(input_dir).vectors
    reused_ids = {
        row["doc_id"] for row in merged_articles if row["action"] == "kept"
    } & stored_vectors.keys()
    vectors = {
        doc_id: (
            stored_vectors[doc_id]
            if doc_id in reused_ids
            else HashingEncoder()([corpus.plain[doc_id].replace("\n", " ")])[0].tolist()
        )
        for doc_id in corpus.fitting
    }
    vector_rows = [
        {"doc_id": doc_id, "attempt": 1, "embedding": json.dumps(vector)}
        for doc_id, vector in vectors.items()
    ]
    embedded_corpus = ReferenceCorpus(
        write_tables(
            scratch_dir / "vectors",
            tables | {"articles": merged_articles, "article_vectors": vector_rows},
        )
    )
    predictions_by_model = {"trees": corpus.by_trees} | {
        model_name: embedded_corpus.categories(model_name)
        for model_name in ("kmeans", "kmeans_pca")
    }
    for doc_id, action in ((row["doc_id"], row["action"]) for row in merged_articles):
        origin = (
            "none"
            if doc_id not in vectors
            else "stored" if doc_id in reused_ids else "new"
        )
        row = {"doc_id": doc_id, "action": action, "origin": origin}
        row |= {
            "billed_tokens": corpus.fitting[doc_id] if origin == "new" else 0,
            "embedding": vectors.get(doc_id),
        }
        yield row | {
            f"by_{model_name}": predictions.get(doc_id)
            for model_name, predictions in predictions_by_model.items()
        }


def test_stored_pca_variance_requires_published_pca_model(spark, tmp_path):
    with pytest.raises(NotPublishedError, match="kmeans_pca"):
        features.stored_pca_variance(spark, write_tables(tmp_path, {}))
