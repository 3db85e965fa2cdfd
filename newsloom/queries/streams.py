"""Streaming queries over the input tables.

Each query processes all available files and returns the resulting table. Subsequent calls with the
same ``output_dir`` process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.queries.clustering import ASSIGNED_CLUSTERS_SQL
from newsloom.queries.corpus import DEDUP_KEEP_FIRST_SQL, UNLABELLED_POOL_SQL
from newsloom.queries.evaluation import VALID_SCORES_SQL
from newsloom.queries.ingest import LAST_USABLE_ATTEMPTS_SQL
from newsloom.queries.inputs import Inputs
from newsloom.sources.crawler import PageFetcher, follow, newest_edits_first
from newsloom.sources.store import Store
from newsloom.streaming import jobs


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str | None = None,
    fetcher: PageFetcher | None = None,
) -> DataFrame:
    """Stream the feed and upsert the latest version of every post into a table.

    Reads the recorded pages by default. If ``endpoint`` or ``fetcher`` is given, reads the live feed and fetches
    only pages with new or edited posts. Recorded and live sources cannot share an ``output_dir``.
    """
    if endpoint or fetcher:
        fetches = follow(spark, fetcher or newest_edits_first(endpoint))
    else:
        fetches = Inputs(spark, data_dir).stream("feed_pages", spread=True)
    job = jobs.stream_latest_posts(fetches, Store(spark, output_dir))
    return job.catch_up().select("post_id", "modified", "fetch_id", "title", "content")


def stream_unlabelled_pool(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the deduplicated pool of unlabelled articles as new articles arrive."""
    inputs = Inputs(spark, data_dir)
    job = jobs.stream_unlabelled_articles(
        inputs.stream("articles"), inputs.read("hand_labels"), Store(spark, output_dir)
    )
    return job.catch_up().select("doc_id", "title", "content", "n_copies")


DEDUPLICATED_UNLABELLED_SQL = f"SELECT * FROM ({DEDUP_KEEP_FIRST_SQL}) SEMI JOIN ({UNLABELLED_POOL_SQL}) USING (doc_id)"


def stream_embed_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate token counts, articles over the token limit and embedding cost by publication date."""
    articles = Inputs(spark, data_dir).stream("articles", spread=True)
    return jobs.stream_embedding_cost_by_day(
        articles, Store(spark, output_dir)
    ).catch_up()


def stream_classify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Classify incoming articles with the stored model, flagging low-confidence and unscorable ones."""
    inputs = Inputs(spark, data_dir, store_dir)
    store = Store(spark, output_dir)
    articles = inputs.stream("articles", spread=True)
    return jobs.stream_classified_articles(
        articles, inputs.classifier(version=version), inputs.lexicon(), store
    ).catch_up()


def stream_cluster_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Assign incoming vectors to the stored clusters, keeping the latest valid attempt for each article."""
    inputs = Inputs(spark, data_dir, store_dir)
    attempts = inputs.stream("article_vectors", spread=True)
    model = inputs.clustering("kmeans", version)
    return jobs.stream_article_clusters(
        attempts, model, Store(spark, output_dir)
    ).catch_up()


LATEST_ASSIGNMENTS_SQL = f"""
SELECT doc_id, attempt, embedded_at, cluster, distance, category
FROM ({LAST_USABLE_ATTEMPTS_SQL}) JOIN ({ASSIGNED_CLUSTERS_SQL}) USING (doc_id)
"""


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's daily accuracy and number of high-confidence predictions as scores are logged."""
    return jobs.daily_accuracy(
        Inputs(spark, data_dir).stream("class_scores"), Store(spark, output_dir)
    ).catch_up()


DAILY_ACCURACY_SQL = f"""
SELECT model_name, split, (scored_at AT TIME ZONE 'UTC')::DATE AS scored_on, count(*) AS n_rows,
       count(*) FILTER (confidence >= 0.8) AS n_confident, count(*) FILTER (label BETWEEN 0 AND 3) AS n_labelled,
       avg((label = prediction)::INT) FILTER (label BETWEEN 0 AND 3) AS accuracy
FROM ({VALID_SCORES_SQL}) GROUP BY ALL
"""
