"""Queries that fit, apply and evaluate clustering models on article embeddings, and name the clusters."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from newsloom import files
from newsloom.functions.text import combined, plain_text
from newsloom.models import kmeans
from newsloom.models.clustering import ClusterModel, list_models
from newsloom.models.silhouette import row_silhouettes, sampled_silhouettes
from newsloom.operators import naming, word_cloud
from newsloom.operators.cluster_summary import cluster_centres
from newsloom.operators.joins import join_by_id
from newsloom.operators.naming import ClusterNamer
from newsloom.plans import comparison, unsupervised
from newsloom.queries.corpus import LABELLED_VECTORS_SQL
from newsloom.queries.evaluation import CLASS_NAMES_SQL, REPORT_FROM_PREDICTIONS_SQL
from newsloom.queries.ingest import VECTORS_SQL
from newsloom.queries.inputs import Inputs
from newsloom.session import checkpoint, stage_as_parquet
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.store import Store

_CENTROIDS_SCHEMA = (
    "cluster int, centroid array<double>, n_rows bigint, inertia double, iterations int"
)

# Projected coordinates, cluster and class of each vector for every stored model version.
ASSIGNMENTS_BY_MODEL_SQL = f"""
WITH models AS (SELECT *, version_id = max(version_id) OVER (PARTITION BY model_name) AS is_latest FROM cluster_models),
scaled AS (
    SELECT doc_id, models.*, list_transform(embedding, lambda x, i: (x - means[i]) / scales[i]) AS scaled
    FROM ({VECTORS_SQL}), models),
points AS (
    SELECT *, coalesce(list_transform(components, lambda c: list_dot_product(c, scaled)), scaled) AS point FROM scaled),
distances AS (SELECT *, list_transform(centroids, lambda c: list_distance(c, point)) AS distances FROM points)
SELECT doc_id, version_id, model_name, is_latest, point, list_min(distances) AS distance,
       list_position(distances, distance) - 1 AS cluster,
       if(model_name = 'kmeans', ['Vagas', 'Ciências', 'Eventos', 'Informes'],
          ['Informes', 'Vagas', 'Eventos', 'Ciências'])[cluster + 1] AS category
FROM distances
"""


def _build_centroid_table(spark: SparkSession, fit: kmeans.KMeansFit) -> DataFrame:
    rows = (
        {
            "cluster": cluster,
            "centroid": centroid,
            "n_rows": size,
            "inertia": inertia,
            "iterations": fit.iterations,
        }
        for cluster, (centroid, size, inertia) in enumerate(
            zip(fit.model.centroids, fit.sizes, fit.inertias)
        )
    )
    return create_local_dataframe(spark, rows, _CENTROIDS_SCHEMA)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four centroids to the standardised training vectors, keeping the best of 30 random initializations."""
    training = checkpoint(Inputs(spark, data_dir).training_vectors())
    return _build_centroid_table(
        spark, unsupervised.fit_clustering(training, unsupervised.FULL_WIDTH)
    ).drop("iterations")


def kmeans_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Refit the stored model on the current vectors, preserving cluster ids, and publish it as a new version."""
    inputs = Inputs(spark, data_dir, store_dir)
    store = Store(spark, output_dir)
    stored = inputs.listed_clustering("kmeans", version)
    fit = kmeans.refit_kmeans(checkpoint(inputs.vectors()), stored.model)
    next_version = (
        max([stored.version_id, *ClusterModel.versions(store, stored.name)]) + 1
    )
    settings = asdict(replace(kmeans.FULL_WIDTH, n_starts=1)) | {
        "continues_version": stored.version_id
    }
    replace(fit.model, classes=stored.model.classes).save(
        store, stored.name, next_version, settings=settings
    )
    return _build_centroid_table(spark, fit)


def reduced_kmeans(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Run k-means once to convergence on ``n_clusters`` principal components; also assign held-out articles."""
    flagged_vectors = Inputs(spark, data_dir).marked_vectors()
    model = unsupervised.fit_reduced_clustering(
        flagged_vectors.filter("is_training"), n_clusters
    ).model
    coordinates = model.projection.apply("embedding").alias("coordinates")
    return flagged_vectors.select(
        "doc_id",
        "is_training",
        coordinates,
        model.nearest()["cluster"].alias("cluster"),
    )


def kmeans_assign(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return each vector's cluster, centroid distance and class using the latest stored model."""
    inputs = Inputs(spark, data_dir, store_dir)
    model = inputs.clustering("kmeans", version)
    assignments = model.assign_articles(inputs.attempts())
    return assignments.select(
        "doc_id", "cluster", "distance", model.category().alias("category")
    )


ASSIGNED_CLUSTERS_SQL = f"""
SELECT doc_id, cluster, distance, category FROM ({ASSIGNMENTS_BY_MODEL_SQL}) WHERE is_latest AND model_name = 'kmeans'
"""


def clustered_projection(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return each embedded article with its cluster and 2D coordinates using the latest stored PCA model."""
    inputs = Inputs(spark, data_dir, store_dir)
    embedded = join_by_id(inputs.read("articles"), inputs.vectors(), "doc_id")
    texts = embedded.select("doc_id", plain_text().alias("combined"), "embedding")
    return inputs.clustering("kmeans_pca", version).assign(texts).drop("distance")


def cluster_centres_2d(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return the size and mean coordinates of each cluster in the 2D PCA projection of the corpus."""
    inputs = Inputs(spark, data_dir, store_dir)
    model = inputs.clustering("kmeans_pca", version)
    assignments = join_by_id(
        model.assign_articles(inputs.attempts()),
        inputs.read("articles").select("doc_id"),
        "doc_id",
    )
    return cluster_centres(assignments, model.n_clusters, model.coordinate_names)


CLUSTER_CENTRES_SQL = f"""
SELECT cluster::INT AS cluster, count(doc_id) AS n_rows, avg(point[1]) AS mean_pc1, avg(point[2]) AS mean_pc2
FROM range(4) clusters(cluster)
LEFT JOIN (SELECT * FROM ({ASSIGNMENTS_BY_MODEL_SQL}) SEMI JOIN articles USING (doc_id)
           WHERE is_latest AND model_name = 'kmeans_pca') USING (cluster)
GROUP BY cluster
"""


def model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every saved clustering model by name and version, reload each, and count the vectors per cluster."""
    inputs = Inputs(spark, data_dir)
    versions = list_models(inputs.read("cluster_models"))
    return comparison.publish_and_score(
        inputs.attempts(), versions, Store(spark, output_dir)
    )


CLUSTER_SIZES_SQL = f"""
SELECT version_id, cluster, model_name, is_latest, count(doc_id) AS n_rows
FROM (SELECT version_id, unnest([0, 1, 2, 3]) AS cluster, model_name,
             version_id = max(version_id) OVER (PARTITION BY model_name) AS is_latest FROM cluster_models)
LEFT JOIN (SELECT doc_id, version_id, cluster FROM ({ASSIGNMENTS_BY_MODEL_SQL})) USING (version_id, cluster)
GROUP BY ALL
"""


def label_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-to-one cluster-to-class mapping that best fits the hand labels for each stored model."""
    inputs = Inputs(spark, data_dir)
    articles = inputs.read("articles")
    labels = inputs.read("hand_labels")
    versions = list_models(inputs.read("cluster_models"))
    return comparison.map_versions_to_classes(
        articles, inputs.attempts(), labels, versions
    )


def silhouette(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the mean silhouette score of each model's latest version on a sample of 2,000 vectors."""
    inputs = Inputs(spark, data_dir, store_dir)
    return sampled_silhouettes(inputs.vectors(), inputs.clusterings())


def approx_row_silhouettes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Compute an approximate silhouette score per vector, to find borderline and misassigned articles."""
    inputs = Inputs(spark, data_dir, store_dir)
    return row_silhouettes(inputs.vectors(), inputs.clustering("kmeans", version))


def _cluster_corpus(
    inputs: Inputs, store: Store, approach: unsupervised.ClusteringConfig
) -> DataFrame:
    tables = inputs.spread("articles"), inputs.attempts(), inputs.read("hand_labels")
    outputs = unsupervised.cluster_corpus(
        *tables, store, approach, inputs.read("stop_words")
    )
    return outputs["dataset"].table("articles")


def cluster_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the unlabelled corpus on full-dimensional embeddings and publish the model, report and dataset."""
    return _cluster_corpus(
        Inputs(spark, data_dir), Store(spark, output_dir), unsupervised.FULL_WIDTH
    )


def cluster_corpus_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the unlabelled corpus on two principal components and publish the model, report and dataset."""
    return _cluster_corpus(
        Inputs(spark, data_dir), Store(spark, output_dir), unsupervised.PCA_CLUSTERING
    )


def _evaluate(
    inputs: Inputs, store: Store, model_name: str, version: int | None
) -> DataFrame:
    articles = inputs.read("articles")
    attempts = inputs.attempts()
    labels = inputs.read("hand_labels")
    model = inputs.clustering(model_name, version)
    outputs = unsupervised.evaluate_clusters(
        articles, attempts, labels, model, store, model_name
    )
    return outputs["report"].table("per_class")


def evaluate_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Evaluate the latest stored full-dimensional clustering model as a classifier against the hand labels."""
    return _evaluate(
        Inputs(spark, data_dir, store_dir), Store(spark, output_dir), "kmeans", version
    )


def evaluate_clusters_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Evaluate the latest stored PCA clustering model as a classifier against the hand labels."""
    return _evaluate(
        Inputs(spark, data_dir, store_dir),
        Store(spark, output_dir),
        "kmeans_pca",
        version,
    )


CLUSTERING_REPORTS_SQL = f"""
WITH predictions AS (
    SELECT model_name, 'test' AS split, list_position({CLASS_NAMES_SQL}, target) - 1 AS label,
           list_position({CLASS_NAMES_SQL}, category) - 1 AS prediction
    FROM ({LABELLED_VECTORS_SQL}) JOIN ({ASSIGNMENTS_BY_MODEL_SQL}) USING (doc_id) WHERE is_latest AND label IS NOT NULL)
SELECT * EXCLUDE (split) FROM ({REPORT_FROM_PREDICTIONS_SQL})
"""

FULL_WIDTH_REPORT_SQL = f"SELECT * EXCLUDE (model_name) FROM ({CLUSTERING_REPORTS_SQL}) WHERE model_name = 'kmeans'"

PCA_REPORT_SQL = f"SELECT * EXCLUDE (model_name) FROM ({CLUSTERING_REPORTS_SQL}) WHERE model_name = 'kmeans_pca'"


def _train_and_evaluate(
    inputs: Inputs, store: Store, approach: unsupervised.ClusteringConfig
) -> DataFrame:
    tables = (
        inputs.spread("articles"),
        stage_as_parquet(inputs.attempts(), "vectors"),
        inputs.read("hand_labels"),
    )
    with store.run(approach.name) as run:
        outputs = unsupervised.run_training_stages(
            *tables, run, approach, inputs.read("stop_words")
        )
    return outputs["report"].table("predictions")


def train_and_evaluate_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, publish and reload a full-dimensional model, then predict each hand-labelled article. Resumable."""
    return _train_and_evaluate(
        Inputs(spark, data_dir), Store(spark, output_dir), unsupervised.FULL_WIDTH
    )


def train_and_evaluate_clusters_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, publish and reload a PCA clustering model, then predict each hand-labelled article. Resumable."""
    return _train_and_evaluate(
        Inputs(spark, data_dir), Store(spark, output_dir), unsupervised.PCA_CLUSTERING
    )


def _load_cluster_members(inputs: Inputs) -> DataFrame:
    clusters = inputs.clustering("kmeans").assign_articles(inputs.attempts())
    return naming.select_members_with_text(inputs.read("articles"), clusters)


def _sample_cluster_articles(inputs: Inputs) -> DataFrame:
    return naming.sample_articles(
        inputs.read("articles"), _load_cluster_members(inputs)
    )


def sample_per_cluster(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sample five random articles per cluster, with short previews for manual review."""
    return _sample_cluster_articles(Inputs(spark, data_dir, store_dir)).select(
        "cluster", "draw_no", "doc_id", "preview"
    )


def cluster_previews(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sample five more random articles per cluster, to validate its theme on articles not used to generate it."""
    inputs = Inputs(spark, data_dir, store_dir)
    unsampled_members = naming.exclude_sampled_members(
        checkpoint(_load_cluster_members(inputs))
    )
    sample = naming.sample_articles(
        inputs.read("articles"), unsampled_members, seed=naming.SAMPLE_SEED + 1
    )
    return sample.select("cluster", "draw_no", "doc_id", "preview")


def cluster_prompts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one prompt per cluster asking a chat model for the common theme of its sampled articles."""
    per_cluster = _sample_cluster_articles(Inputs(spark, data_dir, store_dir)).groupBy(
        "cluster"
    )
    return per_cluster.agg(
        count("*").cast("int").alias("n_articles"),
        naming.collect_in_sample_order("doc_id").alias("doc_ids"),
        naming.prompt().alias("prompt"),
    )


def _name_clusters(
    inputs: Inputs,
    store: Store,
    namer: ClusterNamer | None,
    model_name: str,
    clustered: str | None = None,
    cluster_column: str = "cluster",
) -> DataFrame:
    namer = namer or naming.KeywordNamer.from_table(inputs.read("theme_keywords"))
    if clustered:
        clusters = (
            inputs.spark.read.parquet(files.escape_glob(clustered))
            .select("doc_id", cluster_column)
            .dropna()
        )
    else:
        clusters = (
            inputs.clustering(model_name)
            .assign_articles(inputs.attempts())
            .withColumnRenamed("cluster", cluster_column)
        )
    return unsupervised.name_clusters(
        inputs.read("articles"),
        clusters,
        inputs.lexicon(),
        namer,
        store,
        cluster_column,
    )


def name_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namer: ClusterNamer | None = None,
    store_dir: str | None = None,
    clustered: str | None = None,
    cluster_column: str = "cluster",
) -> DataFrame:
    """Assign each article the theme of its cluster using the latest full-dimensional clustering model.

    ``namer`` defaults to matching the editors' keywords. To name other clusters, set ``clustered`` to the path of a
    Parquet table with a ``doc_id`` and a ``cluster_column`` per article.
    """
    inputs = Inputs(spark, data_dir, store_dir)
    store = Store(spark, output_dir)
    return _name_clusters(inputs, store, namer, "kmeans", clustered, cluster_column)


def name_clusters_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namer: ClusterNamer | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Assign each article the theme of its cluster using the latest PCA clustering model.

    See :func:`name_clusters` for the parameters.
    """
    return _name_clusters(
        Inputs(spark, data_dir, store_dir),
        Store(spark, output_dir),
        namer,
        "kmeans_pca",
    )


def cluster_top_terms(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return word cloud terms per cluster, computed over all of its articles, to support manual naming."""
    inputs = Inputs(spark, data_dir, store_dir)
    articles = join_by_id(
        inputs.spread("articles"),
        kmeans_assign(spark, data_dir, store_dir),
        "doc_id",
        "left",
    )
    return word_cloud.top_terms_per_group(
        articles, combined(), inputs.read("stop_words"), "cluster", is_html=True
    )


def categorize_corpus(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict every article's class with each of the three stored models and flag whether they agree."""
    inputs = Inputs(spark, data_dir, store_dir)
    models = inputs.classifier(), inputs.lexicon(), inputs.clusterings()
    return comparison.categorize(inputs.spread("articles"), inputs.attempts(), *models)


def compare_approaches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored classifier and both stored clustering models on the same hand-labelled articles."""
    inputs = Inputs(spark, data_dir, store_dir)
    models = inputs.classifier(), inputs.lexicon(), inputs.clusterings()
    return comparison.compare(
        inputs.spread("articles"),
        inputs.attempts(),
        inputs.read("hand_labels"),
        *models,
    )
