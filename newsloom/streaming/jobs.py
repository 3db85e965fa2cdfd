"""Streaming jobs for the feed, articles, embeddings and score log.

No job uses a watermark, so late data is never dropped. Streaming state holds only daily aggregates and
score IDs. Wide rows are deduplicated by the target table instead, so article bodies never enter the
state store and each micro-batch writes only its own rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from newsloom.functions.keys import digest
from newsloom.functions.scores import confidence, argmax_class
from newsloom.functions.text import combined, has_text
from newsloom.models.classifier import CLASSIFY_THRESHOLD, TextClassifier
from newsloom.models.clustering import ClusterModel
from newsloom.operators import score_log, token_profile
from newsloom.operators.joins import lookup_join
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.ordering import smallest_id_precedence
from newsloom.plans.embed import OFFLINE_MODEL, EmbeddingModel
from newsloom.session import cached, checkpoint, run_concurrently
from newsloom.small_tables import fits_broadcast
from newsloom.sources import embeddings, feed
from newsloom.sources.keyed_table import KeyedTable
from newsloom.sources.store import Store
from newsloom.streaming.live_table import LiveTable


def stream_latest_posts(fetches: DataFrame, store: Store) -> LiveTable:
    """Upsert the latest version of each feed post and quarantine invalid fetches."""
    table = KeyedTable(store, "tables/posts", ["post_id"], feed.POST_PRECEDENCE)
    quarantine = KeyedTable(store, "quarantine/streamed_fetches", ["fetch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with cached(feed.parse_fetches(batch_df)) as parsed:
            run_concurrently(
                store.spark,
                lambda: table.upsert(
                    feed.get_latest_posts(feed.flatten_posts(parsed)),
                    batch_id,
                    one_per_key=True,
                ),
                lambda: quarantine.upsert(
                    feed.filter_rejected_fetches(parsed), batch_id
                ),
            )

    return LiveTable(fetches, table, upsert_batch)


def stream_unlabelled_articles(
    articles: DataFrame, labels: DataFrame, store: Store
) -> LiveTable:
    """Deduplicate unlabelled articles by body, keeping the lowest ``doc_id`` and the number of copies."""
    table = KeyedTable(
        store,
        "tables/unlabelled_pool",
        ["body_key"],
        [smallest_id_precedence("doc_id")],
        sums=["n_copies"],
    )
    body_key = digest("content").alias("body_key")
    labelled_keys = checkpoint(labels.select(body_key).distinct())
    can_broadcast = fits_broadcast(labelled_keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        unlabelled = lookup_join(
            batch_df,
            labelled_keys,
            "body_key",
            "left_anti",
            salt_by="doc_id",
            is_small=can_broadcast,
        )
        table.upsert(unlabelled.withColumn("n_copies", lit(1)), batch_id)

    return LiveTable(
        articles.select("doc_id", "title", "content", body_key), table, upsert_batch
    )


def stream_classified_articles(
    articles: DataFrame,
    classifier: TextClassifier,
    lexicon: Lexicon,
    store: Store,
    threshold: float = CLASSIFY_THRESHOLD,
) -> LiveTable:
    """Classify each article and upsert its ``outcome``: 'classified' (with a target), 'unsure' or 'no_text'."""
    table = KeyedTable(store, "tables/classified_articles", ["doc_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        scored = classifier.score(
            lexicon.with_normalized(batch_df, "doc_id", combined()), "doc_id"
        )
        top_probability = when(has_text(), confidence("probability"))
        is_confident = top_probability >= threshold
        results = scored.select(
            "doc_id",
            "published_at",
            when(~has_text(), "no_text")
            .when(is_confident, "classified")
            .otherwise("unsure")
            .alias("outcome"),
            when(is_confident, argmax_class("probability", classifier.classes)).alias(
                "target"
            ),
            top_probability.alias("probability"),
        )
        table.upsert(results, batch_id, one_per_key=True)

    return LiveTable(articles, table, upsert_batch)


def stream_article_clusters(
    attempts: DataFrame, model: ClusterModel, store: Store
) -> LiveTable:
    """Assign each article to a cluster using its latest valid embedding, and quarantine invalid attempts."""
    table = KeyedTable(store, "tables/cluster_assignments", ["doc_id"], ["attempt"])
    quarantine = KeyedTable(store, "quarantine/streamed_vectors", ["doc_id", "attempt"])

    def upsert_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        with cached(
            embeddings.decode_attempts(batch_df, model.projection.width)
        ) as decoded:
            assignments = model.assign_articles(
                embeddings.filter_valid_attempts(decoded)
            ).withColumn("category", model.category())
            run_concurrently(
                store.spark,
                lambda: table.upsert(assignments, batch_id, one_per_key=True),
                lambda: quarantine.upsert(
                    embeddings.filter_rejected_attempts(decoded), batch_id
                ),
            )

    return LiveTable(attempts, table, upsert_batch)


def stream_embedding_cost_by_day(
    articles: DataFrame, store: Store, model: EmbeddingModel = OFFLINE_MODEL
) -> LiveTable:
    """Aggregate article count, token count and estimated embedding cost by publication date."""
    daily_totals = token_profile.estimate_daily_cost(
        model.count_tokens(articles), model.price
    )
    return LiveTable.of_aggregate(
        daily_totals, KeyedTable(store, "tables/daily_embedding_cost", ["published_on"])
    )


def daily_accuracy(scores: DataFrame, store: Store) -> LiveTable:
    """Aggregate accuracy and the number of confident predictions by model, split and day."""
    table = KeyedTable(
        store, "tables/daily_accuracy", ["model_name", "split", "scored_on"]
    )
    return LiveTable.of_aggregate(score_log.daily_accuracy(scores), table)
