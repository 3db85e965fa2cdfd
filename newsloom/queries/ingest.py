"""Ingestion and export queries for articles and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.vectors import parse_vector
from newsloom.operators.joins import join_by_id
from newsloom.plans import ingest
from newsloom.queries.inputs import Inputs
from newsloom.sources import feed
from newsloom.sources.crawler import HttpFetcher, PageFetcher, crawl_feed
from newsloom.sources.store import Store

FETCHES_SQL = """
SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
               THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS posts
FROM (SELECT DISTINCT * FROM feed_pages)
"""

USABLE_PAGES_SQL = f"""
SELECT * FROM ({FETCHES_SQL}) WHERE posts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetch_id DESC) = 1
"""


def paged_feed_scan(
    spark: SparkSession,
    data_dir: str,
    endpoint: str | None = None,
    fetcher: PageFetcher | None = None,
) -> DataFrame:
    """Report each feed crawl's expected and actual page counts, and whether it is complete.

    Uses the recorded crawls by default. If ``endpoint`` or ``fetcher`` is given, crawls the live feed instead.
    """
    return feed.get_crawl_status(
        feed.get_crawl_pages(Inputs(spark, data_dir).fetches(endpoint, fetcher))
    )


CRAWL_STATUS_SQL = f"""
WITH pages AS ({USABLE_PAGES_SQL}),
crawls AS (SELECT crawl_id, count(*) FILTER (posts IS NULL) AS failed_fetches FROM ({FETCHES_SQL}) GROUP BY crawl_id)
SELECT crawls.crawl_id, head.total_pages AS expected_pages, head.total_posts AS expected_posts,
       count(page.page_no) AS pages_read, coalesce(sum(len(page.posts)), 0)::BIGINT AS posts_read, failed_fetches,
       head.total_pages IS NOT NULL AND count(page.page_no) = greatest(1, head.total_pages) AS complete
FROM crawls
LEFT JOIN pages head ON head.crawl_id = crawls.crawl_id AND head.page_no = 1
LEFT JOIN pages page ON page.crawl_id = crawls.crawl_id AND head.total_pages IS NOT NULL
                    AND page.page_no BETWEEN 1 AND greatest(1, head.total_pages)
GROUP BY crawls.crawl_id, head.total_pages, head.total_posts, failed_fetches
"""


def feed_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten valid feed responses into one typed row per post, and quarantine invalid responses."""
    return ingest.load_posts(
        Inputs(spark, data_dir).spread("feed_pages"), Store(spark, output_dir)
    )


POSTS_SQL = rf"""
SELECT fetch_id, post_no::INT AS post_no, (post ->> '$.id')::BIGINT AS post_id,
       CASE WHEN regexp_full_match(post ->> '$.modified', '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(post ->> '$.modified', '%Y-%m-%dT%H:%M:%S') END AS modified,
       post ->> '$.title.rendered' AS title, post ->> '$.acf.corpo' AS content
FROM (SELECT fetch_id, unnest(posts) AS post, generate_subscripts(posts, 1) AS post_no FROM ({FETCHES_SQL}))
"""

LATEST_POSTS_SQL = f"""
SELECT post_id, modified, fetch_id, title, content FROM ({POSTS_SQL}) WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY modified DESC NULLS LAST, fetch_id DESC, post_no DESC) = 1
"""


def download_news(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str | None = None,
) -> DataFrame:
    """Write the posts of every complete crawl as a CSV dataset, and return the rows read back from it.

    Uses the recorded pages by default, or crawls the live feed if ``endpoint`` is given. An incomplete live crawl
    raises ``ConnectionError`` and leaves the previous dataset in place.
    """
    inputs = Inputs(spark, data_dir)
    fetches = (
        crawl_feed(spark, HttpFetcher(endpoint), crawl_id=1)
        if endpoint
        else inputs.spread("feed_pages")
    )
    dataset = ingest.download_news(fetches, Store(spark, output_dir))
    if endpoint and not dataset.facts["n_complete_crawls"]:
        raise ConnectionError(
            f"The feed could not be downloaded whole; see {dataset.path('crawls')}."
        )
    return ingest.read_csv(dataset)


DOWNLOADED_NEWS_SQL = f"""
SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, post_no) AS post_no,
       nullif(title, '') AS title, nullif(content, '') AS content, NULL::VARCHAR AS target
FROM ({USABLE_PAGES_SQL}) JOIN ({CRAWL_STATUS_SQL}) USING (crawl_id) JOIN ({POSTS_SQL}) USING (fetch_id)
WHERE complete AND page_no BETWEEN 1 AND greatest(1, expected_pages)
"""


def feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each feed post into a persisted copy of the articles table."""
    inputs = Inputs(spark, data_dir)
    merged = ingest.merge_feed(
        inputs.spread("articles"), inputs.spread("feed_pages"), Store(spark, output_dir)
    )
    return merged.select("doc_id", "title", "content", "action")


MERGED_ARTICLES_SQL = f"""
SELECT coalesce(post_id, doc_id) AS doc_id,
       if(post_id IS NULL, articles.title, post.title) AS title,
       if(post_id IS NULL, articles.content, post.content) AS content,
       CASE WHEN articles.doc_id IS NULL THEN 'inserted'
            WHEN post_id IS NOT NULL AND (post.title IS DISTINCT FROM articles.title
                                          OR post.content IS DISTINCT FROM articles.content) THEN 'updated'
            ELSE 'kept' END AS action
FROM articles FULL JOIN ({LATEST_POSTS_SQL}) post ON post_id = doc_id
"""


def load_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the article and label sheets from the ``sheets`` subdirectory, and quarantine invalid records."""
    return ingest.load_sheets(spark, f"{data_dir}/sheets", Store(spark, output_dir))


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus as CSV, and return the rows read back from the files."""
    articles = (
        Inputs(spark, data_dir)
        .spread("articles")
        .select("doc_id", "title", "content", "target")
    )
    return ingest.read_csv(ingest.export_csv(articles, Store(spark, output_dir)))


EXPORTED_ARTICLES_SQL = """
SELECT doc_id, nullif(title, '') AS title, nullif(content, '') AS content, nullif(target, '') AS target FROM articles
"""


def embedding_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each article's latest valid embedding as a numeric array, and quarantine invalid attempts with a reason."""
    inputs = Inputs(spark, data_dir)
    return ingest.load_vectors(
        inputs.spread("article_vectors"), Store(spark, output_dir), inputs.width
    )


_JSON_NUMBER = r"[ \t\r\n]*-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?[ \t\r\n]*"

LAST_USABLE_ATTEMPTS_SQL = rf"""
SELECT * FROM (
    SELECT doc_id, attempt, embedded_at AT TIME ZONE 'UTC' AS embedded_at, try_cast(embedding AS DOUBLE[]) AS embedding
    FROM article_vectors
    WHERE regexp_full_match(embedding, '[ \t\r\n]*\[{_JSON_NUMBER}(,{_JSON_NUMBER})*\][ \t\r\n]*'))
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY attempt DESC) = 1
"""

VECTORS_SQL = f"SELECT doc_id, attempt, embedding FROM ({LAST_USABLE_ATTEMPTS_SQL})"


def embedding_table_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the embedded articles as CSV with vectors serialized as text, and return the rows read back."""
    inputs = Inputs(spark, data_dir)
    embedded = join_by_id(
        inputs.read("articles").select("doc_id", "title", "content"),
        inputs.vectors(),
        "doc_id",
    )
    exported = ingest.read_csv(
        ingest.export_csv(
            embedded, Store(spark, output_dir), "exports/embedded_articles"
        )
    )
    return exported.withColumn("embedding", parse_vector("embedding"))


EXPORTED_VECTORS_SQL = f"""
SELECT doc_id, title, content, embedding FROM ({EXPORTED_ARTICLES_SQL}) JOIN ({VECTORS_SQL}) USING (doc_id)
"""
