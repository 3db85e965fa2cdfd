"""Jobs that embed articles.

Model calls are billed, so every task commits its results incrementally. Each row is stored with a hash of
all its inputs, so a rerun sends only the rows that are missing or have changed.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.bpe import EncodingLoader, byte_bpe_50k
from newsloom.operators import token_profile
from newsloom.operators.embedding import (
    EncodeFunction,
    Encoder,
    HashingEncoder,
    RequestLimits,
    Sender,
    FunctionEncoder,
    encoder_fingerprint,
    with_embeddings,
)
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.session import checkpoint, get_parallelism, stage_as_parquet
from newsloom.sources.commit_log import RUN_COLUMN, CommitLog
from newsloom.sources.store import Store

log = logging.getLogger(__name__)

_ARTICLE_FIELDS = ("title", "content", "target")
_INPUT_HASH_COLUMN = "made_from"
_TEMP_TEXT_COLUMN = "_text"


@dataclass(frozen=True)
class EmbeddingModel:
    """An encoder with its tokenizer, token limit and price per 1,000 tokens.

    ``max_requests`` caps concurrent requests for rate-limited models, and ``requests`` sets per-request limits.
    If the job is interrupted or an executor is lost, each task loses at most ``rows_per_commit`` results.
    """

    encoder: Encoder
    encoding: EncodingLoader = byte_bpe_50k
    token_limit: int = token_profile.TOKEN_LIMIT
    price: float = token_profile.PRICE_PER_THOUSAND_TOKENS
    max_requests: int | None = None
    rows_per_commit: int = 5_000
    requests: RequestLimits = RequestLimits()

    def __post_init__(self):
        if self.rows_per_commit < 1:
            raise ValueError("rows_per_commit must be positive.")

    def count_tokens(self, articles: DataFrame) -> DataFrame:
        """Add ``plain``, ``n_tokens`` and ``fits`` using this model's tokenizer and token limit."""
        return token_profile.with_token_counts(
            articles, self.encoding, self.token_limit
        )

    def embed(self, token_counts: DataFrame) -> DataFrame:
        """Add ``embedding`` and ``error`` to rows with ``plain`` and ``n_tokens``."""
        throttled = (
            token_counts.coalesce(self.max_requests)
            if self.max_requests
            else token_counts
        )
        return with_embeddings(
            throttled, "plain", self.encoder, self.requests, "n_tokens"
        )

    def overridden(
        self, encoder: EncodeFunction | None = None, width: int | None = None, **parts
    ) -> "EmbeddingModel":
        """Return a copy of the model with the non-None overrides applied.

        ``width`` is the required embedding dimension. It defaults to the new encoder's width, or to the current
        encoder's if the new one is a plain function.
        """
        encoder = encoder or self.encoder
        wrapped_encoder = FunctionEncoder(
            encoder, width or getattr(encoder, "width", self.encoder.width)
        )
        return replace(
            self,
            encoder=wrapped_encoder,
            **{name: value for name, value in parts.items() if value is not None},
        )


OFFLINE_MODEL = EmbeddingModel(HashingEncoder())


def _compute_input_hash(model: EmbeddingModel, *columns: str) -> Column:
    """Hash the encoder fingerprint and the columns. Spark's hash skips nulls, so null indicators are hashed too."""
    return xxhash64(
        lit(encoder_fingerprint(model.encoder)), *columns, *map(isnull, columns)
    )


def load_embedded(store: Store, name: str, version: int | None = None) -> DataFrame:
    """Load a dataset published by an embedding job: its commit log up to that run, excluding stale rows."""
    dataset = store.load(f"datasets/{name}", version)
    log_df = CommitLog(store, f"logs/{name}").read(dataset.facts["last_run"])
    if dataset.schemas:
        join_key = struct("doc_id", RUN_COLUMN).alias("_entry")
        log_df = lookup_join(
            log_df.select("*", join_key),
            dataset.table("outdated").select(join_key),
            "_entry",
            "anti",
            salt_by=RUN_COLUMN,
        )
    return log_df.drop("_entry", RUN_COLUMN, _INPUT_HASH_COLUMN)


def _find_missing_and_stale(
    input_df: DataFrame, log_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows with no up-to-date embedding in the commit log, and the keys of stale log rows.

    Only ids and hashes are compared, so the comparison shuffles neither texts nor vectors.
    """
    join_key = ["doc_id", _INPUT_HASH_COLUMN]
    matched = join_by_id(
        log_df.filter("error is null").select(*join_key, RUN_COLUMN),
        input_df.select(*join_key),
        join_key,
        "left_semi",
    )
    reusable = checkpoint(
        matched.groupBy("doc_id").agg(F.max(RUN_COLUMN).alias(RUN_COLUMN))
    )
    missing_ids = checkpoint(
        join_by_id(input_df.select("doc_id"), reusable, "doc_id", "left_anti")
    )
    stale_keys = join_by_id(
        log_df.select("doc_id", RUN_COLUMN),
        reusable,
        ["doc_id", RUN_COLUMN],
        "left_anti",
    )
    return (
        lookup_join(input_df, missing_ids, "doc_id", "left_semi", salt_by="doc_id"),
        stale_keys,
    )


def _is_well_partitioned(scan: DataFrame, n_requests: int) -> bool:
    """Return whether a file scan has enough tasks to use the available cores, but no more tasks than requests."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    n_splits = scan.rdd.getNumPartitions()
    # Parquet splits only at row group boundaries, so all rows of a file may end up in a single split.
    return n_splits <= n_requests and min(n_splits, len(scan.inputFiles())) >= min(
        n_cores, n_requests
    )


def _embed_and_publish(
    input_df: DataFrame,
    text_col: str,
    store: Store,
    model: EmbeddingModel,
    name: str,
    n_texts: int,
) -> DataFrame:
    """Embed ``text_col`` for staged rows without an ``embedding``, then publish all rows with an ``error`` column.

    ``n_texts`` rows have text to embed; the rest already have a vector.
    One Spark job sends all pending rows, with parallelism set by the model's request limit or else by the cluster.
    A retried task must see the same rows in the same order. A plain scan guarantees this; other inputs are sorted.
    """
    commit_log = CommitLog(store, f"logs/{name}")
    tables = {}
    if is_rerun := commit_log.exists():
        input_df, tables["outdated"] = _find_missing_and_stale(
            input_df, commit_log.read()
        )
    precomputed = input_df.filter("embedding is not null").withColumn(
        "error", lit(None).cast("string")
    )
    run = commit_log.begin(precomputed.drop(_TEMP_TEXT_COLUMN))
    pending = input_df.filter(isnotnull(text_col)).drop("embedding")
    if n_requests := math.ceil(
        (pending.count() if is_rerun else n_texts) / model.requests.max_texts
    ):
        n_tasks = min(n_requests, model.max_requests or get_parallelism(store.spark))
        if (
            is_rerun
            or model.max_requests
            or not _is_well_partitioned(pending, n_requests)
        ):
            pending = pending.repartition(n_tasks, "doc_id").sortWithinPartitions(
                "doc_id"
            )
        client_factory = partial(
            Sender, model.encoder, model.requests, text_col, "n_tokens"
        )
        commit_log.append(run, pending, client_factory, model.rows_per_commit)
    return load_embedded(
        store,
        name,
        store.publish(f"datasets/{name}", tables, {"last_run": run.number}).number,
    )


def _publish_cost_report(
    token_counts: DataFrame, model: EmbeddingModel, store: Store, name: str
) -> dict:
    """Publish the cost estimate and length histogram from one pass over the token counts, and return the estimate."""
    # The token limit bounds this table's size, so one task can aggregate it without further shuffles.
    length_counts = checkpoint(
        token_profile.count_by_token_length(token_counts)
    ).coalesce(1)
    n_articles = col("n_articles")
    report_tables = {
        "cost": token_profile.embedding_cost(length_counts, model.price, n_articles),
        "histogram": token_profile.length_histogram(
            length_counts, n_articles=n_articles
        ),
    }
    cost = (
        store.publish(f"reports/{name}", report_tables).table("cost").first().asDict()
    )
    log.info(
        "%(n_kept)d articles hold %(total_tokens)d tokens, or US$ %(cost_usd).2f; "
        "%(n_too_long)d are too long and %(n_without_text)d lack text",
        cost,
    )
    return cost


def embed_corpus(
    articles: DataFrame,
    store: Store,
    model: EmbeddingModel = OFFLINE_MODEL,
    name: str = "embedded_articles",
) -> DataFrame:
    """Embed every article within the token limit, adding ``combined`` plain text, ``n_tokens``, ``embedding`` and ``error``.

    A report with the token histogram, article counts, lengths and cost is published before any text is sent.
    An article is re-embedded only if its last attempt failed, or if it or the encoder has changed since.
    """
    token_counts = model.count_tokens(articles.select("doc_id", *_ARTICLE_FIELDS))
    token_counts = stage_as_parquet(
        token_counts.withColumn(
            _INPUT_HASH_COLUMN, _compute_input_hash(model, *_ARTICLE_FIELDS, "n_tokens")
        ),
        "counted",
    )
    cost = _publish_cost_report(token_counts, model, store, name)
    input_df = (
        token_counts.filter("fits").drop("fits").withColumnRenamed("plain", "combined")
    )
    input_df = input_df.withColumn("embedding", lit(None).cast("array<double>"))
    return _embed_and_publish(input_df, "combined", store, model, name, cost["n_kept"])


def backfill_embeddings(
    articles: DataFrame,
    vectors: DataFrame,
    store: Store,
    model: EmbeddingModel = OFFLINE_MODEL,
    name: str = "article_embeddings",
    reuse_if: Column | bool = True,
) -> DataFrame:
    """Backfill ``vectors``, returning ``doc_id, origin, billed_tokens, embedding`` for each article within the token limit.

    A stored vector always overrides the output of an earlier run. Raises ``ValueError`` if its dimension differs
    from the encoder's. Articles that do not satisfy ``reuse_if`` are treated as having no stored vector.
    A report with the billed tokens and their cost is published before any text is sent.
    """
    is_new = col("embedding").isNull()
    eligible_articles = (
        model.count_tokens(articles).filter("fits").withColumn("_reuse", lit(reuse_if))
    )
    stored_vectors = vectors.select("doc_id", lit(True).alias("_reuse"), "embedding")
    input_df = join_by_id(
        eligible_articles, stored_vectors, ["doc_id", "_reuse"], "left"
    ).select(
        "doc_id",
        when(is_new, "new").otherwise("stored").alias("origin"),
        when(is_new, col("n_tokens")).otherwise(0).alias("n_tokens"),
        when(is_new, col("plain")).alias(_TEMP_TEXT_COLUMN),
        "embedding",
        when(is_new, _compute_input_hash(model, "plain", "n_tokens"))
        .otherwise(xxhash64("embedding"))
        .alias(_INPUT_HASH_COLUMN),
    )
    observation = Observation()
    mismatched_width = F.max(nullif(array_size("embedding"), lit(model.encoder.width)))
    totals = count_if(is_new).alias("n_new"), zeroifnull(F.sum("n_tokens")).alias(
        "billed_tokens"
    )
    input_df = stage_as_parquet(
        input_df.observe(observation, mismatched_width.alias("misfit"), *totals),
        "backfill",
    )
    metrics = observation.get
    if stored_width := metrics.pop("misfit"):
        raise ValueError(
            f"Stored vectors have {stored_width} numbers, but the encoder gives {model.encoder.width}."
        )
    metrics["cost_usd"] = metrics["billed_tokens"] / 1000 * model.price
    log.info(
        "%(n_new)d articles without a stored vector hold %(billed_tokens)d tokens, or US$ %(cost_usd).2f",
        metrics,
    )
    store.publish(f"reports/{name}", facts=metrics)
    backfilled = _embed_and_publish(
        input_df, _TEMP_TEXT_COLUMN, store, model, name, metrics["n_new"]
    )
    return backfilled.select(
        "doc_id", "origin", col("n_tokens").alias("billed_tokens"), "embedding"
    )
