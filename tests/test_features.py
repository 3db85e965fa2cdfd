"""Tests for TF-IDF, feature scaling, and PCA."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from newsloom.functions.vectors import normalize_vector, l2_norm
from newsloom.models.projection import (
    fit_approximate_components,
    fit_components,
    fit_scaler,
)
from newsloom.operators import tfidf
from newsloom.queries import features
from newsloom.small_tables import BROADCAST_ROWS_SETTING
from tests import brute_force
from tests.support import (
    assert_rows,
    collect_by_key,
    make_indexed_df,
    collect_rows,
    settings,
    make_vector_df,
)


def test_tfidf_matches_known_values(spark, join_mode):
    def make_documents_df(*texts):
        return make_indexed_df(spark, "normalized string", texts)

    vocabulary = tfidf.fit_vocabulary(make_documents_df("aa bb BB", "bb c", None))
    assert (vocabulary.n_documents, vocabulary.n_terms) == (2, 2)
    assert collect_by_key(vocabulary.table, "term", "idf") == pytest.approx(
        {"aa": 1.405465, "bb": 1.0}
    )

    features_df = tfidf.Vectorizer(vocabulary.table).with_features(
        make_documents_df("aa bb bb", None, "bb c", "zz"), "id"
    )
    weights = {
        doc_id: {f["term"]: f["weight"] for f in doc_features}
        for doc_id, doc_features in collect_by_key(
            features_df, "id", "features"
        ).items()
    }
    assert weights == {
        0: pytest.approx({"aa": 0.574962, "bb": 0.818180}),
        1: {},
        2: {"bb": 1.0},
        3: {},
    }


def test_tfidf_fit_builds_vocabulary(spark, data_dir, corpus):
    doc_freqs, idf = brute_force.fit_idf(corpus.terms.values())
    expected = [
        {
            "term": term,
            "term_id": term_id,
            "doc_freq": doc_freqs[term],
            "idf": idf[term],
        }
        for term_id, term in enumerate(sorted(idf))
    ]
    assert_rows(features.tfidf_fit(spark, data_dir), expected, ["term"])


@pytest.mark.parametrize("broadcast_share", [1.0, 0.9, 0.0])
def test_tfidf_transform_uses_stored_vocabulary(
    spark, data_dir, corpus, broadcast_share
):
    expected = [
        {"doc_id": doc_id, "term": term, "weight": weight}
        for doc_id, weights in corpus.stored_weights.items()
        for term, weight in weights.items()
    ]
    with settings(
        spark,
        {
            BROADCAST_ROWS_SETTING: str(
                int(broadcast_share * len(corpus.rows("model_terms")))
            )
        },
    ):
        assert_rows(
            features.tfidf_transform(spark, data_dir), expected, ["doc_id", "term"]
        )


def test_feature_matrix_sink(spark, data_dir, corpus, join_mode, store):
    _, idf = brute_force.fit_idf(corpus.terms.values())
    term_ids = {term: term_id for term_id, term in enumerate(sorted(idf))}
    expected = [
        {"doc_id": doc_id, "term_id": term_ids[term], "weight": weight}
        for doc_id, terms in corpus.terms.items()
        for term, weight in brute_force.compute_tfidf(terms, idf).items()
    ]
    assert_rows(
        features.feature_matrix_sink(spark, data_dir, store.root),
        expected,
        ["doc_id", "term_id"],
    )
    stored = store.load("datasets/features")
    assert stored.facts == {"n_documents": len(corpus.terms), "n_terms": len(term_ids)}
    assert collect_by_key(stored.table("vocabulary"), "term", "term_id") == term_ids


def test_class_top_terms(spark, data_dir, corpus):
    examples = list(filter(brute_force.is_example, corpus.labels))
    documents = [
        corpus.terms_in(brute_force.combine_title_and_content(label))
        for label in examples
    ]
    _, idf = brute_force.fit_idf(documents)
    class_sizes = Counter(label["target"] for label in examples)
    weight_sums = {target: Counter() for target in class_sizes}
    for label, terms in zip(examples, documents):
        weight_sums[label["target"]].update(brute_force.compute_tfidf(terms, idf))
    expected = []
    for target, class_sums in weight_sums.items():
        rest_sums = sum(
            (sums for name, sums in weight_sums.items() if name != target), Counter()
        )
        n_class, n_rest = class_sizes[target], len(examples) - class_sizes[target]
        rows = [
            {
                "target": target,
                "term": term,
                "mean_weight": total / n_class,
                "other_weight": rest_sums[term] / n_rest,
            }
            for term, total in class_sums.items()
        ]
        rows.sort(
            key=lambda row: (
                -round(row["mean_weight"] - row["other_weight"], 9),
                row["term"],
            )
        )
        expected += [row | {"place": rank} for rank, row in enumerate(rows[:20], 1)]
    assert_rows(features.class_top_terms(spark, data_dir), expected, ["target", "term"])


def test_normalize_vector_is_scale_invariant(spark):
    vectors = make_vector_df(
        spark, [[3e200, -4e200], [3e-200, -4e-200], [3.0, -4.0], [0.0, 0.0]]
    )
    normalized_df = vectors.withColumn("norm", l2_norm("embedding")).withColumn(
        "unit", normalize_vector("embedding", col("norm"))
    )
    assert collect_by_key(normalized_df, "doc_id", "unit") == {
        **dict.fromkeys(range(3), pytest.approx([0.6, -0.8])),
        3: [0.0, 0.0],
    }


def test_scaler_uses_population_stddev_and_is_stable_with_large_mean(spark):
    vectors = make_vector_df(spark, [[value, 0.1, 1e9 + value] for value in (1, 2, 6)])
    scaler = fit_scaler(vectors, 3)
    scaled = collect_by_key(
        vectors.select("doc_id", scaler.apply("embedding").alias("scaled")),
        "doc_id",
        "scaled",
    )
    for doc_id, value in enumerate([-0.925820, -0.462910, 1.388730]):
        assert scaled[doc_id] == pytest.approx([value, 0.0, value], abs=1e-6)


def test_pca_projection(spark, data_dir, corpus):
    coordinates = corpus.coordinates(corpus.is_training, 2)
    expected = [
        {"doc_id": doc_id, "is_training": is_training, "pc1": pc1, "pc2": pc2}
        for (doc_id, is_training), (pc1, pc2) in zip(
            corpus.is_training.items(), coordinates
        )
    ]
    assert_rows(features.pca_project(spark, data_dir), expected, ["doc_id"])


def test_explained_variance(spark, data_dir, corpus):
    ratios = corpus.components[1]
    expected = [
        {
            "component": component,
            "explained_ratio": ratio,
            "explained": cumulative,
            "lost": 1 - cumulative,
        }
        for component, (ratio, cumulative) in enumerate(zip(ratios, ratios.cumsum()), 1)
    ]
    assert_rows(features.pca_variance(spark, data_dir), expected, ["component"])


def test_approx_pca(spark, data_dir, corpus):
    rows = collect_rows(features.approx_pca(spark, data_dir))
    directions = np.array([row["direction"] for row in rows])
    ratios = [row["explained_ratio"] for row in rows]
    scaled = corpus.scaled(corpus.training_ids)
    assert [row["component"] for row in rows] == [1, 2]
    assert directions @ directions.T == pytest.approx(np.eye(2), abs=1e-9)
    assert ratios == pytest.approx(
        (scaled @ directions.T).var(axis=0) / scaled.var(axis=0).sum(), abs=1e-9
    )
    assert ratios == pytest.approx(corpus.components[1][:2], rel=0.01)


def test_approx_pca_on_high_dimensional_noise(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 3072))
    singular_values = np.linalg.svd(
        (matrix - matrix.mean(axis=0)) / matrix.std(axis=0), compute_uv=False
    )
    components = fit_approximate_components(make_vector_df(spark, matrix), 3072)
    assert components.explained_ratios == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:2], rel=0.01
    )


def test_pca_on_degenerate_inputs(spark):
    collinear_df = make_vector_df(spark, np.outer(range(5), [1, -2, 0]))
    assert fit_components(collinear_df, 3).explained_ratios == pytest.approx(
        [1, 0, 0], abs=1e-12
    )
    assert fit_components(collinear_df, 3).directions[0] == pytest.approx(
        [0.5**0.5, -(0.5**0.5), 0]
    )
    assert fit_approximate_components(
        collinear_df, 3
    ).explained_ratios == pytest.approx([1, 0], abs=1e-12)

    constant_df = make_vector_df(spark, [[0.1, 0.7, 0.3]] * 7)
    assert not fit_components(constant_df, 3).explained_ratios.any()
    assert fit_approximate_components(constant_df, 3) is None
    assert fit_components(make_vector_df(spark, [[1.0, 2.0, 3.0]]), 3) is None
