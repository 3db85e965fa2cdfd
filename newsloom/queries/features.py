"""Feature engineering queries: TF-IDF weights, embedding scaling and dimensionality reduction."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.categories import CLASSES
from newsloom.functions.text import combined, has_text
from newsloom.functions.vectors import normalize_vector, l2_norm
from newsloom.models.projection import (
    fit_approximate_components,
    explained_ratios,
    fit_components,
    fit_projection,
)
from newsloom.operators import tfidf
from newsloom.operators.labels import is_usable_example
from newsloom.plans.supervised import publish_feature_matrix
from newsloom.queries.corpus import EMBEDDED_ARTICLES_SQL, HOLDOUT_BY_TITLE_SQL
from newsloom.queries.ingest import VECTORS_SQL
from newsloom.queries.inputs import Inputs
from newsloom.session import checkpoint
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.embeddings import get_vector_dim
from newsloom.sources.store import NotPublishedError, Store


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full corpus vocabulary, with alphabetically assigned term ids and inverse document frequencies."""
    return tfidf.fit_vocabulary(Inputs(spark, data_dir).normalized_articles()).table


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's L2-normalized TF-IDF weights using the stored classifier's fixed vocabulary."""
    inputs = Inputs(spark, data_dir)
    features = tfidf.Vectorizer(inputs.read("model_terms")).with_features(
        inputs.normalized_articles(), "doc_id"
    )
    return tfidf.explode_features(features, "doc_id")


def feature_matrix_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit TF-IDF on the corpus, publish the sparse matrix and vocabulary, and return the stored matrix entries."""
    normalized = Inputs(spark, data_dir).normalized_articles()
    documents = checkpoint(normalized.filter(has_text()).select("doc_id", "normalized"))
    vocabulary = tfidf.fit_vocabulary(documents)
    features = tfidf.Vectorizer(vocabulary.table).with_features(
        documents, "doc_id", ["term_id"]
    )
    return publish_feature_matrix(
        features, vocabulary, Store(spark, output_dir), "datasets/features"
    ).table("matrix")


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms of each hand-labelled class, based on mean TF-IDF weight."""
    inputs = Inputs(spark, data_dir)
    examples = inputs.spread("hand_labels").filter(is_usable_example())
    normalized = inputs.lexicon().with_normalized(examples, "label_id", combined())
    documents = checkpoint(normalized.select("label_id", "target", "normalized"))
    features = tfidf.Vectorizer(tfidf.fit_vocabulary(documents).table).with_features(
        documents, "label_id"
    )
    return tfidf.find_distinctive_terms(features, CLASSES)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article embedding's L2 norm and unit vector. Zero vectors are left unchanged."""
    vectors_with_norm = (
        Inputs(spark, data_dir).vectors().withColumn("norm", l2_norm("embedding"))
    )
    return vectors_with_norm.select(
        "doc_id", "norm", normalize_vector("embedding", col("norm")).alias("unit")
    )


UNIT_VECTORS_SQL = f"""
SELECT doc_id, norm, list_transform(embedding, lambda x: if(norm = 0, x, x / norm)) AS unit
FROM (SELECT *, sqrt(list_dot_product(embedding, embedding)) AS norm FROM ({VECTORS_SQL}))
"""


def _project_embeddings(
    spark: SparkSession, data_dir: str, n_components: int | None
) -> DataFrame:
    """Fit a projection on the training rows and apply it to every embedding as ``point``.

    Returns an empty DataFrame if there are too few training rows.
    """
    vectors = Inputs(spark, data_dir).marked_vectors()
    projection = fit_projection(
        vectors.filter("is_training"), get_vector_dim(spark), n_components
    )
    if projection is None:
        return vectors.withColumnRenamed("embedding", "point").filter(lit(False))
    return vectors.withColumn("point", projection.apply("embedding"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every article embedding using the mean and standard deviation of the training vectors only."""
    return _project_embeddings(spark, data_dir, None).select(
        "doc_id", "is_training", col("point").alias("scaled")
    )


STANDARDIZED_VECTORS_SQL = f"""
WITH cells AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM ({HOLDOUT_BY_TITLE_SQL})) AS is_training,
           unnest(embedding) AS x, generate_subscripts(embedding, 1) AS dimension
    FROM ({EMBEDDED_ARTICLES_SQL})),
scaler AS (
    SELECT dimension, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE is_training GROUP BY dimension)
SELECT doc_id, is_training, list((x - mean) / deviation ORDER BY dimension) AS scaled
FROM cells JOIN scaler USING (dimension) GROUP BY doc_id, is_training
"""


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every article embedding onto the first two principal components of the training vectors."""
    point = col("point")
    return _project_embeddings(spark, data_dir, 2).select(
        "doc_id", "is_training", point[0].alias("pc1"), point[1].alias("pc2")
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained and unexplained variance ratios of the training vectors' leading principal components."""
    components = fit_components(
        Inputs(spark, data_dir).training_vectors(), get_vector_dim(spark)
    )
    ratios = (
        components.explained_ratios
        if components and components.explained_ratios.any()
        else np.empty(0)
    )
    rows = (
        {
            "component": component,
            "explained_ratio": ratio,
            "explained": cumulative_ratio,
            "lost": 1 - cumulative_ratio,
        }
        for component, (ratio, cumulative_ratio) in enumerate(
            zip(ratios, np.minimum(ratios.cumsum(), 1.0)), 1
        )
    )
    return create_local_dataframe(
        spark,
        rows,
        "component int, explained_ratio double, explained double, lost double",
    )


def stored_pca_variance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each stored PCA model's explained and unexplained variance ratios on the current training vectors."""
    inputs = Inputs(spark, data_dir, store_dir)
    versions = inputs.clustering_versions("kmeans_pca")
    if not versions:
        raise NotPublishedError("No clustering called 'kmeans_pca' is stored.")
    ratios_per_version = explained_ratios(
        inputs.training_vectors(), [version.model.projection for version in versions]
    )
    rows = (
        {
            "version_id": version.version_id,
            "component": component,
            "is_latest": version is versions[-1],
            "explained_ratio": ratio,
            "explained": cumulative_ratio,
            "lost": 1 - cumulative_ratio,
        }
        for version, ratios in zip(versions, ratios_per_version or [])
        for component, (ratio, cumulative_ratio) in enumerate(
            zip(ratios, ratios.cumsum()), 1
        )
    )
    metrics_ddl = "explained_ratio double, explained double, lost double"
    return create_local_dataframe(
        spark,
        rows,
        f"version_id bigint, component int, is_latest boolean, {metrics_ddl}",
    )


STORED_VARIANCE_SQL = f"""
WITH scaled AS (
    SELECT version_id, components, list_transform(embedding, lambda x, i: (x - means[i]) / scales[i]) AS scaled
    FROM (SELECT embedding FROM ({VECTORS_SQL}) SEMI JOIN ({HOLDOUT_BY_TITLE_SQL}) USING (doc_id)), cluster_models
    WHERE model_name = 'kmeans_pca'),
dimensions AS (
    SELECT version_id, var_pop(scaled[i]) AS spread FROM scaled, range(1, 65) AS places(i) GROUP BY version_id, i),
coordinates AS (
    SELECT version_id, component, var_pop(list_dot_product(components[component], scaled)) AS spread
    FROM scaled, range(1, 3) AS places(component) GROUP BY ALL)
SELECT version_id, component::INT AS component, version_id = max(version_id) OVER () AS is_latest,
       spread / total AS explained_ratio,
       sum(spread / total) OVER (PARTITION BY version_id ORDER BY component) AS explained, 1 - explained AS lost
FROM coordinates JOIN (SELECT version_id, sum(spread) AS total FROM dimensions GROUP BY ALL) USING (version_id)
WHERE total > 0
"""


def approx_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top two principal components. Also works on vectors too high-dimensional for exact PCA."""
    components = fit_approximate_components(
        checkpoint(Inputs(spark, data_dir).training_vectors()), get_vector_dim(spark)
    )
    direction_ratio_pairs = (
        zip(components.directions, components.explained_ratios) if components else ()
    )
    rows = (
        {"component": component, "direction": direction, "explained_ratio": ratio}
        for component, (direction, ratio) in enumerate(direction_ratio_pairs, 1)
    )
    return create_local_dataframe(
        spark, rows, "component int, direction array<double>, explained_ratio double"
    )
