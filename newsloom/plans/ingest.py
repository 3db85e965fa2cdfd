"""Ingestion jobs for articles and embeddings, and article exports. Invalid records are quarantined."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json, when
from pyspark.sql.types import ArrayType, StructType

from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.session import checkpoint, run_concurrently, stage_as_parquet
from newsloom.small_tables import get_broadcast_row_limit
from newsloom.sources import embeddings, feed, sheets
from newsloom.sources.keyed_table import KeyedTable
from newsloom.sources.store import Outputs, Store, Version

log = logging.getLogger(__name__)


def _add_csv(version: Version, df: DataFrame) -> None:
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = df.withColumns({name: to_json(name) for name in array_columns})
    sheets.write_export(serialized_df, version.path("csv"))
    version.facts["csv_schema"] = serialized_df.schema.jsonValue()


def export_csv(df: DataFrame, store: Store, name: str = "exports/articles") -> Version:
    """Publish ``df`` as CSV in the ``csv`` folder of a new version, fully replacing the previous export.

    Vectors and other array columns are serialized as JSON strings.
    """
    with store.draft(name) as version:
        _add_csv(version, df)
    return version


def read_csv(version: Version) -> DataFrame:
    """Read the CSV files of an export using its stored schema."""
    return sheets.read_export(
        version.spark,
        version.path("csv"),
        StructType.fromJson(version.facts["csv_schema"]),
    )


def load_sheets(
    spark: SparkSession,
    folder: str,
    store: Store,
    schema: str = sheets.ARTICLE_CSV_SCHEMA,
) -> DataFrame:
    """Return ``file, record_no`` and the fields of every valid record in a folder of CSV files."""
    records = sheets.scan_csv_files(spark, folder, schema)
    rejected = records.filter(col("reason").isNotNull()).select(
        "file", "record_no", "record", "reason"
    )
    store.publish("quarantine/sheets", {"records": rejected})
    return records.filter(col("reason").isNull()).drop("record", "reason")


def load_vectors(attempts: DataFrame, store: Store, width: int) -> DataFrame:
    """Return the latest valid embedding for each article as ``doc_id, attempt, embedding``."""
    decoded = stage_as_parquet(embeddings.decode_attempts(attempts, width), "vectors")
    store.publish(
        "quarantine/vectors", {"attempts": embeddings.filter_rejected_attempts(decoded)}
    )
    return embeddings.get_latest_attempts(
        embeddings.filter_valid_attempts(decoded).select(
            "doc_id", "attempt", "embedding"
        )
    )


def load_posts(fetches: DataFrame, store: Store) -> DataFrame:
    """Parse the valid fetches into one typed row per post."""
    parsed = stage_as_parquet(
        feed.parse_fetches(fetches.dropDuplicates(["fetch_id"])), "pages"
    )
    store.publish("quarantine/feed", {"fetches": feed.filter_rejected_fetches(parsed)})
    return feed.flatten_posts(parsed)


def _collect_crawl_results(
    fetches: DataFrame,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the posts from complete crawls, the status of every crawl, and crawl counts by outcome."""
    pages = feed.get_crawl_pages(fetches)
    posts_missing = col("expected_posts") - col("posts_read")
    crawls = checkpoint(
        feed.get_crawl_status(pages).withColumn("posts_missing", posts_missing)
    )
    counts_df = crawls.agg(
        count_if("complete").alias("n_complete_crawls"),
        count_if(~col("complete")).alias("n_incomplete_crawls"),
        count_if(col("complete") & (col("posts_missing") != 0)).alias(
            "n_miscounted_crawls"
        ),
    )
    counts = counts_df.first().asDict()
    log.info(
        "%(n_incomplete_crawls)d incomplete crawls are left out; %(n_miscounted_crawls)d miss their total",
        counts,
    )
    return feed.get_downloaded_posts(fetches, pages, crawls), crawls, counts


def download_news(
    fetches: DataFrame, store: Store, name: str = "datasets/news"
) -> Version:
    """Publish the posts from all complete crawls as CSV with a null ``target``, ready for labelling.

    The accompanying ``crawls`` table shows which crawls were excluded as incomplete; its ``posts_missing``
    column is the total reported by the first page minus the posts read. If no crawl is complete, the
    version is published under ``quarantine/`` so that the last valid dataset remains the latest.
    """
    posts, crawls, counts = _collect_crawl_results(fetches)
    export_df = posts.select(
        "crawl_id",
        "post_no",
        "title",
        "content",
        lit(None).cast("string").alias("target"),
    )
    with store.draft(
        name if counts["n_complete_crawls"] else f"quarantine/{name}"
    ) as version:
        run_concurrently(
            store.spark,
            lambda: _add_csv(version, export_df),
            lambda: version.write(crawls=crawls),
        )
        version.facts.update(counts)
    return version


def publish_corpus(
    articles: DataFrame, fetches: DataFrame, store: Store, name: str = "datasets/corpus"
) -> Outputs:
    """Merge the latest post per id from the complete ``crawls`` into ``articles`` and publish the ``dataset``."""
    posts, crawls, counts = _collect_crawl_results(fetches)
    latest_posts = stage_as_parquet(
        feed.get_latest_posts(posts).select(
            col("post_id").alias("doc_id"), "title", "content"
        ),
        "posts",
    )
    unmatched_articles = lookup_join(
        articles, latest_posts.select("doc_id"), "doc_id", "left_anti", salt_by="doc_id"
    )
    merged = unmatched_articles.select(*latest_posts.columns, "target").unionByName(
        latest_posts, allowMissingColumns=True
    )
    return {
        "dataset": store.publish(name, {"articles": merged, "crawls": crawls}, counts)
    }


def _find_changed_articles(
    current_articles: DataFrame, latest_posts: DataFrame
) -> DataFrame:
    """Return new and changed posts, with an ``action`` and the remaining columns of the matching article."""
    text = struct("title", "content")
    matched_articles = lookup_join(
        current_articles,
        latest_posts.select("doc_id"),
        "doc_id",
        "left_semi",
        salt_by="doc_id",
    )
    joined = join_by_id(
        latest_posts,
        matched_articles.withColumn("old_text", text).drop("title", "content"),
        "doc_id",
        "left",
    )
    action = when(col("old_text").isNull(), "inserted").otherwise("updated")
    return (
        joined.filter(~col("old_text").eqNullSafe(text))
        .withColumn("action", action)
        .drop("old_text")
    )


def _load_latest_texts(fetches: DataFrame, store: Store) -> DataFrame:
    """Return ``doc_id, title, content`` for each post's latest version. Invalid fetches and posts are quarantined."""
    parsed = stage_as_parquet(feed.parse_fetches(fetches), "pages")
    posts = feed.flatten_posts(parsed)
    quarantine_tables = {
        "fetches": feed.filter_rejected_fetches(parsed).distinct(),
        "posts_without_id": posts.filter(col("post_id").isNull()).distinct(),
    }
    latest_posts, _ = run_concurrently(
        store.spark,
        lambda: checkpoint(
            feed.get_latest_posts(posts).select(
                col("post_id").alias("doc_id"), "title", "content"
            )
        ),
        lambda: store.publish("quarantine/feed", quarantine_tables),
    )
    return latest_posts


def publish_merged(
    articles: DataFrame, fetches: DataFrame, store: Store, name: str = "datasets/merged"
) -> Outputs:
    """Publish a ``dataset`` equal to the result of a first :func:`merge_feed` run, ignoring existing store contents."""
    changed = _find_changed_articles(articles, _load_latest_texts(fetches, store))
    observation = Observation()
    changed = stage_as_parquet(
        changed.observe(observation, count("*").alias("n_rows")), "changed"
    )
    is_small = observation.get["n_rows"] <= get_broadcast_row_limit(store.spark)
    unchanged = lookup_join(
        articles,
        changed.select("doc_id"),
        "doc_id",
        "left_anti",
        salt_by="doc_id",
        is_small=is_small,
    )
    return {
        "dataset": store.publish(
            name,
            {
                "articles": unchanged.withColumn("action", lit("kept")).unionByName(
                    changed
                )
            },
        )
    }


def merge_feed(
    articles: DataFrame, fetches: DataFrame, store: Store, name: str = "tables/articles"
) -> DataFrame:
    """Upsert the latest version of each post into the stored table, initialized from ``articles`` on the first run.

    Only new and changed rows are written, in a single commit. Returns the full table, with ``action`` set to
    the outcome of this merge for each row: 'inserted', 'updated' or 'kept'.
    """
    table = KeyedTable(store, name, ["doc_id"])

    def create_table_if_missing() -> None:
        if not table.exists():
            table.upsert(
                articles.withColumns({"action": lit("kept"), "merge_no": lit(0)}),
                one_per_key=True,
            )

    latest_posts, _ = run_concurrently(
        store.spark, lambda: _load_latest_texts(fetches, store), create_table_if_missing
    )
    merge_no = store.versions(name)[-1]
    table.upsert(
        _find_changed_articles(table.read(), latest_posts).withColumn(
            "merge_no", lit(merge_no)
        ),
        one_per_key=True,
    )
    current_action = when(col("merge_no") == merge_no, col("action")).otherwise("kept")
    return table.read().withColumn("action", current_action).drop("merge_no")
