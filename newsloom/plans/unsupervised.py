"""Unsupervised pipelines: cluster full-dimensional or PCA-reduced embeddings, then evaluate and name the clusters.

Throughout this module, ``attempts`` is a table of valid embedding attempts: ``doc_id, attempt, embedding``.
"""

import logging
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from newsloom.categories import CLASSES
from newsloom.functions.scores import class_code
from newsloom.functions.text import combined, plain_text
from newsloom.models import kmeans
from newsloom.models.clustering import ClusterModel
from newsloom.models.projection import explained_ratios, fit_projection
from newsloom.models.silhouette import sampled_silhouettes
from newsloom.operators import corpus, metrics, naming
from newsloom.operators.cluster_summary import class_mapping, cluster_centres
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.operators.labels import has_known_class
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.word_cloud import top_terms
from newsloom.session import checkpoint, run_concurrently, stage_as_parquet
from newsloom.sources.embeddings import get_latest_attempts, get_vector_dim
from newsloom.sources.store import Outputs, Run, Store, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering settings, and the name under which the outputs are published.

    Articles whose ``holdout_by`` column matches a hand label are excluded from training. ``width`` is the
    embedding dimension and defaults to the value in the session config.
    """

    name: str
    settings: kmeans.KMeansSettings
    n_components: int | None = None
    holdout_by: str = "title"
    reports_word_cloud: bool = True
    width: int | None = None


FULL_WIDTH = ClusteringConfig("kmeans", kmeans.FULL_WIDTH)
PCA_CLUSTERING = ClusteringConfig(
    "kmeans_pca", kmeans.AFTER_PCA, n_components=2, reports_word_cloud=False
)

_TOO_FEW_VECTORS_MESSAGE = "Too few articles have a usable vector to be clustered."


def fit_clustering(
    training: DataFrame, approach: ClusteringConfig = FULL_WIDTH
) -> kmeans.KMeansFit:
    """Standardise checkpointed vectors, apply PCA if configured, and fit k-means on the result."""
    projection = fit_projection(
        training,
        approach.width or get_vector_dim(training.sparkSession),
        approach.n_components,
    )
    if projection is None:
        raise ValueError(_TOO_FEW_VECTORS_MESSAGE)
    return kmeans.fit_kmeans(training, projection, approach.settings)


def fit_reduced_clustering(training: DataFrame, n_clusters: int) -> kmeans.KMeansFit:
    """Run k-means to convergence from a single initialization, on ``n_clusters`` principal components."""
    projection = fit_projection(
        training, get_vector_dim(training.sparkSession), n_components=n_clusters
    )
    if projection is None:
        raise ValueError(_TOO_FEW_VECTORS_MESSAGE)
    return kmeans.fit_single_start(training, projection, n_clusters)


def _cluster_labelled_articles(
    articles: DataFrame,
    attempts: DataFrame | None,
    labels: DataFrame,
    model: ClusterModel,
) -> DataFrame:
    if attempts is None:
        attempts = articles.select(
            "doc_id", lit(1).alias("attempt"), "embedding"
        ).dropna(subset="embedding")
    pairs = corpus.attach_labels(articles, attempts, labels, model.assign_articles)
    return pairs.select("doc_id", "label_id", "target", "cluster")


def _with_best_class_mapping(model: ClusterModel, pairs: DataFrame) -> ClusterModel:
    """Return the model with the most accurate one-to-one class mapping, or unchanged if cluster and class counts differ."""
    if model.n_clusters != len(CLASSES):
        return model
    label_counts = (
        pairs.filter(has_known_class())
        .groupBy("cluster", class_code("target").alias("label"))
        .count()
    )
    return replace(
        model,
        classes=tuple(row.category for row in class_mapping(label_counts).collect()),
    )


def cluster_corpus(
    articles: DataFrame,
    attempts: DataFrame | None,
    labels: DataFrame,
    store: Store,
    approach: ClusteringConfig = FULL_WIDTH,
    stop_words: DataFrame | None = None,
) -> Outputs:
    """Cluster the articles that are not held out; publish the ``model``, the clustered ``dataset`` and a ``report``.

    The model is saved with its settings, the cluster-to-class mapping derived from the hand labels after fitting, and
    its explained variance ratios. The report includes a word cloud if enabled and ``stop_words`` is provided.
    Pass None as ``attempts`` for the output of ``embed_corpus``, which already has plain text and embedding columns.
    """
    unlabelled = corpus.exclude_labelled(articles, labels, approach.holdout_by)
    if attempts is not None:
        with_vectors = join_by_id(
            unlabelled, get_latest_attempts(attempts), "doc_id", "left"
        )
        unlabelled = with_vectors.withColumn("combined", plain_text())
    candidates = stage_as_parquet(
        unlabelled.select("doc_id", "combined", "embedding"), "candidates"
    )
    training = candidates.filter(col("embedding").isNotNull())
    fit, n_skipped = run_concurrently(
        store.spark,
        partial(fit_clustering, training, approach),
        candidates.filter(col("embedding").isNull()).count,
    )
    log.info("Skipped %d articles without a usable vector", n_skipped)
    model = fit.model

    def publish_model() -> Version:
        variance_ratios = (
            explained_ratios(training, [model.projection])[0].tolist()
            if approach.n_components
            else None
        )
        mapped_model = _with_best_class_mapping(
            model, _cluster_labelled_articles(articles, attempts, labels, model)
        )
        return mapped_model.save(
            store,
            approach.name,
            settings=asdict(approach),
            explained_ratios=variance_ratios,
        )

    def publish_dataset() -> Outputs:
        dataset = store.publish(
            f"datasets/{approach.name}",
            {"articles": model.assign(training).drop("distance")},
        )
        report = _publish_training_report(
            dataset.table("articles"), fit, n_skipped, store, approach, stop_words
        )
        return {"dataset": dataset, "report": report}

    model_version, outputs = run_concurrently(
        store.spark, publish_model, publish_dataset
    )
    return {"model": model_version} | outputs


def _publish_training_report(
    clustered: DataFrame,
    fit: kmeans.KMeansFit,
    n_skipped: int,
    store: Store,
    approach: ClusteringConfig,
    stop_words: DataFrame | None,
) -> Version:
    model = fit.model
    summaries = {
        "centres": cluster_centres(clustered, model.n_clusters, model.coordinate_names)
    }
    if approach.reports_word_cloud and stop_words is not None:
        summaries["word_cloud"] = top_terms(clustered, col("combined"), stop_words)
    with store.draft(f"reports/{approach.name}_training") as report:
        report.facts.update(
            n_without_vector=n_skipped,
            inertia=float(fit.inertias.sum()),
            iterations=fit.iterations,
        )
        run_concurrently(
            store.spark,
            lambda: report.write(
                silhouette=sampled_silhouettes(clustered, {approach.name: model})
            ),
            lambda: report.write(**summaries),
        )
    return report


def _validate_label_pairs(pairs: DataFrame) -> dict[str, int]:
    """Raise unless vectors and labels match one-to-one; return the total and unknown-class pair counts."""
    n_pairs, n_articles, n_labels, n_unknown = pairs.agg(
        count("*"),
        count_distinct("doc_id"),
        count_distinct("label_id"),
        count_if(~has_known_class()),
    ).first()
    if not n_pairs == n_articles == n_labels:
        raise ValueError(
            f"{n_articles} vectors and {n_labels} labels make {n_pairs} pairs; ids must be unique."
        )
    log.info(
        "%d labelled vectors, of which %d are skipped for an unknown class",
        n_pairs,
        n_unknown,
    )
    return {"n_pairs": n_pairs, "n_unknown_class": n_unknown}


def evaluate_clusters(
    articles: DataFrame,
    attempts: DataFrame,
    labels: DataFrame,
    model: ClusterModel,
    store: Store,
    name: str,
) -> Outputs:
    """Evaluate a clustering model as a classifier on the hand-labelled articles and publish a ``report``.

    Clusters are mapped to the model's ``classes``; if it has none, the best one-to-one mapping is used.
    """
    pairs = checkpoint(_cluster_labelled_articles(articles, attempts, labels, model))
    counts = _validate_label_pairs(pairs)
    model = model if model.classes else _with_best_class_mapping(model, pairs)
    predictions = pairs.filter(has_known_class()).withColumn(
        "prediction", model.category()
    )
    encoded = predictions.withColumns(
        {"label": class_code("target"), "prediction": class_code("prediction")}
    )
    tables = {
        "predictions": predictions,
        "per_class": metrics.classification_report(encoded),
        "confusion": metrics.confusion_matrix(encoded),
    }
    metadata = counts | {"cluster_classes": list(model.classes)}
    return {"report": store.publish(f"reports/{name}_evaluation", tables, metadata)}


def _evaluate_version(
    articles: DataFrame,
    attempts: DataFrame | None,
    labels: DataFrame,
    store: Store,
    name: str,
    number: int,
) -> Outputs:
    return evaluate_clusters(
        articles, attempts, labels, ClusterModel.load(store, name, number), store, name
    )


def run_training_stages(
    articles: DataFrame,
    attempts: DataFrame | None,
    labels: DataFrame,
    run: Run,
    approach: ClusteringConfig = FULL_WIDTH,
    stop_words: DataFrame | None = None,
) -> Outputs:
    """Train, publish, reload and evaluate a clustering; return ``model``, ``dataset`` and the evaluation ``report``."""
    inputs = articles, attempts, labels, run.store
    training_outputs = run.stage(
        f"{approach.name}_training",
        partial(cluster_corpus, *inputs, approach, stop_words),
    )
    evaluate = partial(
        _evaluate_version, *inputs, approach.name, training_outputs["model"].number
    )
    return training_outputs | run.stage(f"{approach.name}_evaluation", evaluate)


def name_clusters(
    articles: DataFrame,
    clusters: DataFrame,
    lexicon: Lexicon,
    namer: naming.ClusterNamer,
    store: Store,
    cluster: str = "cluster",
) -> DataFrame:
    """Return ``doc_id``, the cluster column, ``sampled`` and ``theme`` for every article with text and a cluster.

    The namer is called once per cluster. Its responses are published with their prompts and article previews.
    """
    members = checkpoint(naming.select_members_with_text(articles, clusters, cluster))
    sample = lexicon.with_normalized(
        naming.sample_articles(articles, members, cluster), "doc_id", combined()
    )
    prompts = sample.groupBy(cluster).agg(
        naming.collect_in_sample_order("doc_id").alias("doc_ids"),
        naming.collect_in_sample_order("preview").alias("previews"),
        naming.collect_in_sample_order("normalized").alias("texts"),
        naming.prompt().alias("prompt"),
    )
    responses = prompts.withColumn(
        "theme", naming.call_namer(namer, "prompt", "texts")
    ).drop("texts")
    themes = store.publish("reports/cluster_themes", {"themes": responses}).table(
        "themes"
    )
    with_themes = lookup_join(
        members,
        themes.select(cluster, "doc_ids", "theme"),
        cluster,
        "inner",
        salt_by="doc_id",
    )
    return with_themes.select(
        "doc_id",
        cluster,
        array_contains("doc_ids", col("doc_id")).alias("sampled"),
        "theme",
    )
