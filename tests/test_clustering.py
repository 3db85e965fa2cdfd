"""Tests for fitting and evaluating clustering models and naming their clusters."""

from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod
from newsloom.models.clustering import ClusterModel
from newsloom.models.projection import Projection
from newsloom.plans import unsupervised
from newsloom.queries import clustering
from newsloom.queries.inputs import Inputs
from newsloom.session import checkpoint
from newsloom.sources.store import NotPublishedError
from tests import brute_force
from tests.brute_force import CLASSES, ReferenceCorpus
from tests.support import (
    assert_rows,
    collect_by_key,
    collect_rows,
    settings,
    write_tables,
)


def make_identity_projection(n_features):
    return Projection(np.zeros(n_features), np.ones(n_features))


def make_cluster_model(*centroids):
    return ClusterModel(
        make_identity_projection(len(centroids[0])), np.array(centroids, dtype=float)
    )


def best_mapping(contingency):
    return max(
        permutations(range(4)),
        key=lambda codes: sum(contingency[pair] for pair in enumerate(codes)),
    )


def test_kmeans_fit_is_near_optimal_and_deterministic(spark, data_dir, corpus):
    rows = collect_rows(clustering.kmeans_fit(spark, data_dir))
    points = corpus.scaled(corpus.training_ids)
    distances = brute_force.distances(
        np.array([row["centroid"] for row in rows]), points
    )
    nearest = distances.argmin(axis=0)
    assert [row["cluster"] for row in rows] == [0, 1, 2, 3]
    assert [row["n_rows"] for row in rows] == np.bincount(nearest).tolist()
    assert [row["inertia"] for row in rows] == pytest.approx(
        np.bincount(nearest, distances.min(axis=0) ** 2)
    )
    assert sum(row["inertia"] for row in rows) <= 1.01 * brute_force.best_inertia(
        points, 0.001
    )
    assert collect_rows(clustering.kmeans_fit(spark, data_dir)) == rows


def test_kmeans_refit_matches_lloyds_algorithm(spark, data_dir, corpus, store):
    stored_model = corpus.latest_model("kmeans")
    points = corpus.points(stored_model)
    centroids, iterations = brute_force.fit_lloyd_kmeans(
        points, np.array(stored_model["centroids"]), 0.001
    )
    distances = brute_force.distances(centroids, points)
    member_distances = [
        distances[cluster, distances.argmin(axis=0) == cluster] for cluster in range(4)
    ]
    expected = [
        {
            "cluster": c,
            "centroid": centroid,
            "n_rows": len(dists),
            "inertia": (dists**2).sum(),
            "iterations": iterations,
        }
        for c, (centroid, dists) in enumerate(zip(centroids.tolist(), member_distances))
    ]
    assert_rows(
        clustering.kmeans_refit(spark, data_dir, store.root), expected, ["cluster"]
    )
    assert ClusterModel.versions(store, "kmeans") == [stored_model["version_id"] + 1]
    assert ClusterModel.load(store, "kmeans").centroids == pytest.approx(centroids)


def test_reduced_kmeans_converges(spark, data_dir, corpus):
    result = collect_by_key(clustering.reduced_kmeans(spark, data_dir), "doc_id")
    assert {
        doc_id: row["is_training"] for doc_id, row in result.items()
    } == corpus.is_training
    points, clusters, is_training = (
        np.array([row[name] for row in result.values()])
        for name in ("coordinates", "cluster", "is_training")
    )
    np.testing.assert_allclose(points, corpus.coordinates(result, 4), atol=1e-8)
    means = np.array(
        [
            points[is_training & (clusters == cluster)].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = brute_force.distances(means, points)
    assert np.all(
        distances[clusters, np.arange(len(points))] <= distances.min(axis=0) + 0.001
    )


def test_clustered_projection_uses_stored_model(spark, data_dir, corpus):
    model = corpus.latest_model("kmeans_pca")
    expected = [
        {
            "doc_id": n,
            "combined": corpus.plain.get(n),
            "embedding": corpus.vectors[n],
            "cluster": c,
            "pc1": x,
            "pc2": y,
        }
        for (n, c), (x, y) in zip(corpus.clusters(model).items(), corpus.points(model))
        if n in corpus.articles
    ]
    assert_rows(clustering.clustered_projection(spark, data_dir), expected, ["doc_id"])


@pytest.mark.parametrize(
    ("query", "name", "tolerance", "slack"),
    [
        (clustering.cluster_corpus, "kmeans", 0.001, 1.01),
        (clustering.cluster_corpus_pca, "kmeans_pca", 0.1, 1.03),
    ],
)
def test_cluster_corpus_assigns_clusters_and_publishes_report(
    spark, data_dir, corpus, store, query, name, tolerance, slack
):
    result = collect_by_key(query(spark, data_dir, store.root), "doc_id")
    assert set(result) == set(corpus.training_ids)
    for doc_id, row in result.items():
        assert (row["combined"], row["embedding"]) == (
            corpus.plain.get(doc_id),
            corpus.vectors[doc_id],
        )
    points = (
        corpus.scaled(result) if name == "kmeans" else corpus.coordinates(result, 2)
    )
    if name == "kmeans_pca":
        np.testing.assert_allclose(
            [(row["pc1"], row["pc2"]) for row in result.values()], points, atol=1e-8
        )
    clusters = np.array([row["cluster"] for row in result.values()])
    assert set(clusters) == {0, 1, 2, 3}
    assert np.all(
        clusters
        == brute_force.distances(
            ClusterModel.load(store, name).centroids, points
        ).argmin(axis=0)
    )
    assert brute_force.within_cluster_sum_of_squares(
        points, clusters
    ) <= slack * brute_force.best_inertia(points, tolerance)

    report = store.load(f"reports/{name}_training")
    labelled_titles = {label["title"] for label in corpus.labels}
    n_unlabelled = sum(
        row["title"] not in labelled_titles for row in corpus.articles.values()
    )
    assert report.facts["n_without_vector"] == n_unlabelled - len(result)
    assert collect_by_key(report.table("centres"), "cluster", "n_rows") == Counter(
        clusters.tolist()
    )
    assert report.table("silhouette").first().silhouette == pytest.approx(
        brute_force.silhouette_scores(points, clusters).mean(),
        abs=1e-6 if len(points) <= 2000 else 0.03,
    )
    assert name == "kmeans_pca" or not report.table("word_cloud").isEmpty()


@pytest.mark.parametrize(
    ("query", "name", "least_accuracy"),
    [
        (clustering.train_and_evaluate_clusters, "kmeans", 0.8),
        (clustering.train_and_evaluate_clusters_pca, "kmeans_pca", 0.55),
    ],
)
def test_train_and_evaluate_recovers_from_failure(
    spark, sample_dir, store, monkeypatch, query, name, least_accuracy
):
    def fail(*_):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(unsupervised, "evaluate_clusters", fail)
        query(spark, sample_dir, store.root)
    result = collect_by_key(query(spark, sample_dir, store.root), "doc_id")
    assert ClusterModel.versions(store, name) == [1]

    corpus = ReferenceCorpus(sample_dir)
    clusters = corpus.clusters(ClusterModel.load(store, name).to_record())
    expected = {
        n: (label["label_id"], label["target"], clusters[n])
        for n, label in corpus.test_labels.items()
    }
    assert {
        n: (row["label_id"], row["target"], row["cluster"]) for n, row in result.items()
    } == expected
    contingency = Counter(
        (row["cluster"], CLASSES.index(row["target"])) for row in result.values()
    )
    assert all(
        row["prediction"] == CLASSES[best_mapping(contingency)[row["cluster"]]]
        for row in result.values()
    )
    assert (
        np.mean([row["prediction"] == row["target"] for row in result.values()])
        >= least_accuracy
    )


def test_holdout_by_content_excludes_labelled_articles(spark, awkward_dir, store):
    inputs = Inputs(spark, awkward_dir)
    corpus = ReferenceCorpus(awkward_dir)
    tables = inputs.read("articles"), inputs.attempts(), inputs.read("hand_labels")
    outputs = unsupervised.cluster_corpus(
        *tables, store, replace(unsupervised.PCA_CLUSTERING, holdout_by="content")
    )
    labelled_contents = {label["content"] for label in corpus.labels}
    expected = {
        n
        for n, row in corpus.articles.items()
        if row["content"] not in labelled_contents and n in corpus.vectors
    }
    assert (
        set(collect_by_key(outputs["dataset"].table("articles"), "doc_id"))
        == expected
        != set(corpus.training_ids)
    )


def test_evaluation_requires_stored_model(spark, tmp_path):
    with pytest.raises(NotPublishedError, match="kmeans_pca"):
        clustering.evaluate_clusters_pca(spark, write_tables(tmp_path, {}))


def test_label_cluster_map_is_optimal_for_each_model_version(spark, data_dir, corpus):
    expected = []
    for model in corpus.rows("cluster_models"):
        clusters = corpus.clusters(model)
        contingency = Counter(
            (clusters[n], CLASSES.index(label["target"]))
            for n, label in corpus.test_labels.items()
        )
        for cluster, code in enumerate(best_mapping(contingency)):
            counts = {
                "n_rows": sum(contingency[cluster, i] for i in range(4)),
                "n_matched": contingency[cluster, code],
            }
            expected.append(
                {
                    "version_id": model["version_id"],
                    "cluster": cluster,
                    "category": CLASSES[code],
                }
                | counts
            )
    assert_rows(
        clustering.label_cluster_map(spark, data_dir),
        expected,
        ["version_id", "cluster"],
    )


def test_stored_model_silhouette_scores_match_reference(spark, data_dir, corpus):
    exact = {}
    for name in ("kmeans_pca", "kmeans"):
        clusters = corpus.clusters(corpus.latest_model(name))
        exact[name] = brute_force.silhouette_scores(
            corpus.points(corpus.latest_model(name)), np.array([*clusters.values()])
        )
    size = min(len(clusters), 2000)
    expected = [
        {"model_name": name, "sample_size": size, "silhouette": scores.mean()}
        for name, scores in exact.items()
    ]
    tolerance = 1e-6 if size == len(clusters) else 0.03
    assert_rows(
        clustering.silhouette(spark, data_dir), expected, ["model_name"], tolerance
    )

    per_row = collect_by_key(
        clustering.approx_row_silhouettes(spark, data_dir), "doc_id"
    )
    assert {doc_id: row["cluster"] for doc_id, row in per_row.items()} == clusters
    assert [per_row[doc_id]["silhouette"] for doc_id in clusters] == pytest.approx(
        exact["kmeans"], abs=0.02
    )


def get_candidate_clusters(corpus, name="kmeans"):
    return {
        n: cluster
        for n, cluster in corpus.clusters(corpus.latest_model(name)).items()
        if n in corpus.plain
    }


def test_prompts_use_samples_disjoint_from_previews(spark, data_dir, corpus):
    assignments = get_candidate_clusters(corpus)
    sampled_ids = {}
    sizes = sorted(Counter(assignments.values()).items())
    for query, n_excluded in (
        (clustering.cluster_previews, 5),
        (clustering.sample_per_cluster, 0),
    ):
        expected_keys = [
            (cluster, n + 1)
            for cluster, size in sizes
            for n in range(min(size - n_excluded, 5))
        ]
        rows = collect_rows(query(spark, data_dir).orderBy("cluster", "draw_no"))
        sampled_ids[query] = [row["doc_id"] for row in rows]
        assert [(row["cluster"], row["draw_no"]) for row in rows] == expected_keys
        assert len(set(sampled_ids[query])) == len(rows)
        assert all(row["cluster"] == assignments[row["doc_id"]] for row in rows)
        assert all(row["preview"] == corpus.plain[row["doc_id"]][:120] for row in rows)
    assert set(sampled_ids[clustering.cluster_previews]).isdisjoint(
        sampled_ids[clustering.sample_per_cluster]
    )

    expected = []
    for cluster in set(assignments.values()):
        doc_ids = [
            doc_id
            for doc_id in sampled_ids[clustering.sample_per_cluster]
            if assignments[doc_id] == cluster
        ]
        texts = "\n\n\n".join(
            corpus.plain[n].replace("Título: ", "").replace("; Conteúdo: ", ":  ")
            for n in doc_ids
        )
        themes = '"Informes", "Ciências", "Eventos" e "Vagas"'
        question = (
            f"Entre os temas {themes}, qual deles as notícias abaixo tem em comum?"
        )
        prompt = f'{question}\n\nNotícias:\n"""\n{texts}\n"""\n\nTema:'
        expected.append(
            {
                "cluster": cluster,
                "n_articles": len(doc_ids),
                "doc_ids": doc_ids,
                "prompt": prompt,
            }
        )
    assert_rows(clustering.cluster_prompts(spark, data_dir), expected, ["cluster"])


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (clustering.name_clusters, "kmeans"),
        (clustering.name_clusters_pca, "kmeans_pca"),
    ],
)
def test_names_clusters_by_theme_keywords(
    spark, data_dir, corpus, join_mode, query, name
):
    result = collect_by_key(query(spark, data_dir), "doc_id")
    assert {
        doc_id: row["cluster"] for doc_id, row in result.items()
    } == get_candidate_clusters(corpus, name)
    keyword_themes = {
        (row["keyword"], row["theme"]) for row in corpus.rows("theme_keywords")
    }
    for cluster in {row["cluster"] for row in result.values()}:
        rows = [row for row in result.values() if row["cluster"] == cluster]
        words = [
            word
            for row in rows
            if row["sampled"]
            for word in corpus.normalized[row["doc_id"]].split(" ")
        ]
        hits = [
            sum((word, theme) in keyword_themes for word in words) for theme in CLASSES
        ]
        assert sum(row["sampled"] for row in rows) == min(5, len(rows))
        assert {row["theme"] for row in rows} == {
            CLASSES[np.argmax(hits)] if any(hits) else None
        }


def test_names_clusters_of_published_model(spark, awkward_dir, store):
    make_cluster_model([0] * 64).save(store, "kmeans")
    named_df = clustering.name_clusters(
        spark, awkward_dir, namer=lambda _: "Tudo", store_dir=store.root
    )
    assert {(row["cluster"], row["theme"]) for row in collect_rows(named_df)} == {
        (0, "Tudo")
    }


def test_namer_is_called_once_per_cluster(spark, awkward_dir, store):
    inputs = Inputs(spark, awkward_dir)
    n_calls = spark.sparkContext.accumulator(0)

    def namer(request):
        n_calls.add(1)
        return f"\n{request.prompt[-5:]}\n{len(request.normalized_texts)}"

    articles_df = inputs.read("articles")
    groups_df = articles_df.select("doc_id", pmod("doc_id", lit(3)).alias("group"))
    named_df = unsupervised.name_clusters(
        articles_df, groups_df, inputs.lexicon(), namer, store, cluster="group"
    )
    assert {(row["group"], row["theme"]) for row in collect_rows(named_df)} == {
        (group, "Tema:5") for group in range(3)
    }
    assert n_calls.value == 3
    assert [
        len(row["previews"])
        for row in collect_rows(store.load("reports/cluster_themes").table("themes"))
    ] == [5] * 3


def test_name_clusters_accepts_custom_table_and_column(spark, awkward_dir, tmp_path):
    named_df = clustering.name_clusters(spark, awkward_dir).withColumnRenamed(
        "cluster", "topic"
    )
    named_df.select("doc_id", "topic").write.parquet(
        path := str(tmp_path / "clustered")
    )
    result_df = clustering.name_clusters(
        spark, awkward_dir, clustered=path, cluster_column="topic"
    )
    assert collect_by_key(result_df, "doc_id") == collect_by_key(named_df, "doc_id")
