"""Tests for token counting, cost estimation, and embedding jobs."""

import random
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Observation
from pyspark.sql.functions import array_size, col, concat, lit, reverse, when

from newsloom.functions.bpe import byte_bpe_50k, with_token_count
from newsloom.operators import token_profile
from newsloom.operators.embedding import (
    HashingEncoder,
    RequestLimits,
    Sender,
    FunctionEncoder,
    encoder_fingerprint,
    with_embeddings,
)
from newsloom.plans import embed
from newsloom.queries import embedding, streams
from newsloom.queries.inputs import Inputs
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.commit_log import CommitLog
from newsloom.sources.store import Store
from tests.support import (
    NO_PAUSE_LIMITS,
    assert_rows,
    make_counting_model,
    track_rows_read,
    collect_by_key,
    make_indexed_df,
    collect_rows,
    write_tables,
)


def make_token_counts_df(spark, *lengths):
    df = create_local_dataframe(
        spark, ({"n_tokens": length} for length in lengths), "n_tokens bigint"
    )
    return df.withColumn("fits", col("n_tokens") <= token_profile.TOKEN_LIMIT)


def test_token_counts(spark, data_dir, corpus):
    expected = [
        {
            "doc_id": doc_id,
            "plain": corpus.plain.get(doc_id),
            "n_tokens": n,
            "fits": None if n is None else n <= 8191,
        }
        for doc_id, n in corpus.per_article(corpus.n_tokens).items()
    ]
    assert_rows(embedding.count_tokens(spark, data_dir), expected, ["doc_id"])
    assert (
        collect_by_key(
            embedding.token_limit_filter(spark, data_dir), "doc_id", "n_tokens"
        )
        == corpus.fitting
    )


def test_chunked_token_count_matches_full_text_encoding(spark):
    fragments = [
        "a",
        "casa",
        "é",
        "😀",
        "12",
        "'s",
        "'",
        "!",
        "~",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1f",
    ]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)),
        None,
    ]
    df = make_indexed_df(spark, "text string", texts)
    expected = [
        None if text is None else len(byte_bpe_50k().encode_ordinary(text))
        for text in texts
    ]
    assert collect_by_key(
        df.withColumn("n", with_token_count("text").n_tokens), "id", "n"
    ) == dict(enumerate(expected))
    assert df.limit(1).select(with_token_count("text").n_tokens).first()[0] is None


def test_token_limit_is_inclusive_and_special_tokens_count_as_text(spark):
    articles = create_local_dataframe(
        spark,
        [{"title": "", "content": "&lt;|endoftext|>"}],
        "title string, content string",
    )
    n_tokens = token_profile.with_token_counts(articles).first().n_tokens
    assert (
        n_tokens
        > token_profile.with_token_counts(articles.withColumn("content", lit("")))
        .first()
        .n_tokens
        + 1
    )
    assert token_profile.with_token_counts(articles, token_limit=n_tokens).first().fits
    assert (
        not token_profile.with_token_counts(articles, token_limit=n_tokens - 1)
        .first()
        .fits
    )


def test_embedding_cost_and_token_stats(spark, data_dir, corpus):
    token_counts = list(corpus.fitting.values())
    token_stats = {
        "mean_tokens": np.mean(token_counts),
        "max_tokens": max(token_counts),
    }
    expected = {
        "n_without_text": len(corpus.articles) - len(corpus.n_tokens),
        "n_too_long": len(corpus.n_tokens) - len(token_counts),
        "n_kept": len(token_counts),
        "total_tokens": sum(token_counts),
        **token_stats,
        "cost_usd": sum(token_counts) / 1e6 * 0.13,
    }
    assert_rows(embedding.embedding_cost(spark, data_dir), [expected])
    assert_rows(
        embedding.token_stats(spark, data_dir),
        [{"n_articles": len(token_counts), **token_stats}],
    )


def test_token_limit_filter_counts_dropped_rows_in_single_pass(
    spark, data_dir, corpus, store
):
    cost = embedding.embedding_cost(spark, data_dir).first().asDict()
    expected = {
        name: cost[name]
        for name in ("n_without_text", "n_too_long", "n_kept", "total_tokens")
    }
    observation = Observation()
    n_read = spark.sparkContext.accumulator(0)
    articles = Inputs(spark, data_dir).read("articles")
    tracked_df = articles.mapInArrow(
        lambda batches: (n_read.add(len(batch)) or batch for batch in batches),
        articles.schema,
    )
    filtered_rows = collect_rows(
        token_profile.filter_within_token_limit(
            token_profile.with_token_counts(tracked_df), observation
        )
    )
    assert observation.get == expected and expected["n_too_long"] > 0
    assert (len(filtered_rows), n_read.value) == (
        expected["n_kept"],
        len(corpus.articles),
    )
    assert embedding.token_limit_filter(
        spark, data_dir, output_dir=store.root
    ).count() == len(filtered_rows)
    assert store.load("datasets/fitting_articles").facts == expected


def test_streaming_daily_cost(spark, data_dir, corpus):
    doc_ids_by_day = defaultdict(list)
    for doc_id, row in corpus.articles.items():
        doc_ids_by_day[row["published_at"] and row["published_at"].date()].append(
            doc_id
        )
    expected = [
        {
            "published_on": day,
            "n_articles": len(doc_ids),
            "n_too_long": sum(
                corpus.n_tokens.get(doc_id, 0) > 8191 for doc_id in doc_ids
            ),
            "n_kept": sum(doc_id in corpus.fitting for doc_id in doc_ids),
            "total_tokens": (
                total := sum(corpus.fitting.get(doc_id, 0) for doc_id in doc_ids)
            ),
            "cost_usd": total / 1e6 * 0.13,
        }
        for day, doc_ids in doc_ids_by_day.items()
    ]
    assert_rows(streams.stream_embed_cost(spark, data_dir), expected, ["published_on"])


def test_histogram(spark, data_dir, corpus):
    low = min(corpus.fitting.values())
    high = max(corpus.fitting.values())
    counts = Counter(
        min(30 * (n - low) // (high - low), 29) for n in corpus.fitting.values()
    )
    edges = np.linspace(low, high, 31)
    expected = [
        {
            "bin": n,
            "lower_edge": edges[n],
            "upper_edge": edges[n + 1],
            "n_articles": counts[n],
        }
        for n in range(30)
    ]
    assert_rows(embedding.token_histogram(spark, data_dir), expected, ["bin"])


def test_histogram_edges(spark):
    uniform_bins = collect_rows(
        token_profile.length_histogram(
            make_token_counts_df(spark, *range(31), 8192, None)
        )
    )
    assert [row["n_articles"] for row in uniform_bins] == [1] * 29 + [2]
    constant_bins = collect_rows(
        token_profile.length_histogram(make_token_counts_df(spark, 5, 5))
    )
    assert (
        constant_bins[0]["lower_edge"],
        constant_bins[29]["upper_edge"],
        constant_bins[15]["n_articles"],
    ) == (4.5, 5.5, 2)


def test_approx_quantiles_are_within_rank_error(spark, data_dir, corpus):
    lengths = sorted(corpus.n_tokens.values())
    rows = collect_rows(embedding.approx_token_quantiles(spark, data_dir))
    assert [(row["pct"], row["n_articles"]) for row in rows] == [
        (p, len(lengths)) for p in (1, 25, 50, 75, 90, 95, 99)
    ]
    for row in rows:
        ranks = range(
            bisect_left(lengths, row["n_tokens"]) + 1,
            bisect_right(lengths, row["n_tokens"]) + 1,
        )
        assert (
            min(abs(rank - len(lengths) * row["pct"] / 100) for rank in ranks)
            <= 0.001 * len(lengths) + 1
        )


def test_embed_corpus(spark, data_dir, corpus, store):
    result = collect_by_key(
        embedding.embed_corpus(spark, data_dir, store.root), "doc_id"
    )
    inputs = [corpus.plain[doc_id].replace("\n", " ") for doc_id in result]
    vectors = np.array([row.pop("embedding") for row in result.values()])
    assert result == {
        doc_id: {
            name: corpus.articles[doc_id][name]
            for name in ("doc_id", "title", "content", "target")
        }
        | {"combined": corpus.plain[doc_id], "n_tokens": n_tokens, "error": None}
        for doc_id, n_tokens in corpus.fitting.items()
    }
    assert np.array_equal(
        vectors, np.vstack([HashingEncoder()([text]) for text in inputs])
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert len(np.unique(vectors, axis=0)) == len(set(inputs))
    assert store.load("reports/embedded_articles").table("cost").first().n_kept == len(
        result
    )


def test_token_counts_are_read_once_for_report_and_once_for_embedding(
    spark, awkward_dir, store, monkeypatch
):
    articles = Inputs(spark, awkward_dir).read("articles")
    n_read = track_rows_read(spark, monkeypatch, "-counted-")
    embed.embed_corpus(articles, store)
    assert n_read.value == 2 * articles.count()


@pytest.mark.parametrize(
    ("is_one_file", "max_requests"), [(False, None), (False, 2), (True, None)]
)
def test_shuffles_only_to_increase_or_cap_parallelism(
    spark, store, monkeypatch, capsys, is_one_file, max_requests
):
    n_cores = spark.sparkContext.defaultParallelism
    original_append = CommitLog.append

    def explain_and_append(commit_log, run, df, *args):
        df.explain()
        original_append(commit_log, run, df, *args)

    monkeypatch.setattr(CommitLog, "append", explain_and_append)
    n_files = 1 if is_one_file else n_cores
    ids = spark.range(0, 4 * n_cores, 1, n_files)
    articles = ids.selectExpr(
        "id AS doc_id", "string(id) AS title", "'' AS content", "'' AS target"
    )
    model = replace(
        embed.OFFLINE_MODEL,
        max_requests=max_requests,
        requests=RequestLimits(max_texts=2),
    )
    assert sorted(
        collect_by_key(embed.embed_corpus(articles, store, model), "doc_id")
    ) == list(range(4 * n_cores))
    assert ("Exchange" in capsys.readouterr().out) == (
        n_files < n_cores or max_requests is not None
    )


def test_embed_corpus_handles_null_ids_duplicate_ids_and_missing_text(
    spark, tmp_path, store
):
    contents = [
        (None, "a"),
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (2, None),
        (3, ""),
        (4, "a " * 60),
        (5, "a " * 70),
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "articles": [
                {"doc_id": n, "title": "", "content": text} for n, text in contents
            ]
        },
    )
    model = replace(embed.OFFLINE_MODEL, token_limit=50)
    rows = collect_rows(embedding.embed_corpus(spark, input_dir, store.root, model))
    assert Counter((row["doc_id"], row["content"]) for row in rows) == Counter(
        [*contents[:4], (3, "")]
    )
    assert all(
        row["embedding"] == HashingEncoder()([row["combined"]])[0].tolist()
        for row in rows
    )

    report = store.load("reports/embedded_articles")
    lengths = [row["n_tokens"] for row in rows]
    counts = {
        "n_without_text": 1,
        "n_too_long": 2,
        "n_kept": 5,
        "total_tokens": sum(lengths),
    }
    stats = {
        "mean_tokens": sum(lengths) / 5,
        "max_tokens": max(lengths),
        "cost_usd": sum(lengths) / 1000 * model.price,
    }
    assert_rows(report.table("cost"), [counts | stats], tolerance=0)
    assert collect_by_key(report.table("histogram"), "bin", "n_articles") == dict(
        enumerate(np.histogram(lengths, 30)[0])
    )


def test_embed_documents_returns_full_width_vectors(spark, data_dir, corpus):
    widths = embedding.embed_documents(spark, data_dir).select(
        "doc_id", array_size("embedding").alias("width")
    )
    expected = {
        doc_id: None if "<|endoftext|>" in corpus.plain[doc_id] else 3072
        for doc_id in corpus.fitting
    }
    assert collect_by_key(widths, "doc_id", "width") == expected


def test_offline_encoder_rejects_end_of_text_token(spark, tmp_path):
    contents = ["fine", "a &lt;|endoftext|> b", "&lt;|ENDOFTEXT|>"]
    articles = [
        {"doc_id": doc_id, "title": "", "content": content}
        for doc_id, content in enumerate(contents)
    ]
    input_dir = write_tables(tmp_path, {"articles": articles})
    rows = collect_rows(
        embedding.embed_documents(spark, input_dir, width=8).orderBy("doc_id")
    )
    assert [(len(row["embedding"] or []), bool(row["error"])) for row in rows] == [
        (8, False),
        (0, True),
        (8, False),
    ]


def test_backfill_computes_only_missing_embeddings(spark, data_dir, corpus, store):
    def make_expected_row(doc_id, n_tokens):
        if doc_id in corpus.vectors:
            return {
                "doc_id": doc_id,
                "origin": "stored",
                "billed_tokens": 0,
                "embedding": corpus.vectors[doc_id],
            }
        vector = HashingEncoder()([corpus.plain[doc_id].replace("\n", " ")])[0].tolist()
        return {
            "doc_id": doc_id,
            "origin": "new",
            "billed_tokens": n_tokens,
            "embedding": vector,
        }

    model, n_embedded = make_counting_model(spark)
    expected = [make_expected_row(*item) for item in corpus.fitting.items()]
    for _ in range(2):
        assert_rows(
            embedding.embedding_backfill(spark, data_dir, store.root, model),
            expected,
            ["doc_id"],
            tolerance=0,
        )
        assert n_embedded.value == len(corpus.fitting.keys() - corpus.vectors.keys())


def test_encoder_failures_are_isolated_per_row(spark):
    def encoder(texts):
        if "raises" in texts:
            raise TimeoutError("no answer")
        return [
            {"short": [1.0], "nan": [float("nan"), 0.0]}.get(
                text, [len(text), text.count(" ")]
            )
            for text in texts
        ]

    encoder.width = 2
    texts = ["a\nb", "raises", "fine", "short", "nan", "also fine"]
    df = create_local_dataframe(
        spark, ({"text": text} for text in texts), "text string"
    ).coalesce(1)
    result = collect_by_key(
        with_embeddings(df, "text", encoder, replace(NO_PAUSE_LIMITS, max_texts=4)),
        "text",
    )
    assert [result[text]["embedding"] for text in texts] == [
        [3, 1],
        None,
        [4, 0],
        None,
        None,
        [9, 1],
    ]
    assert [text for text in texts if result[text]["error"]] == [
        "raises",
        "short",
        "nan",
    ]
    assert result["raises"]["error"] == "TimeoutError: no answer"


@pytest.mark.parametrize(
    ("outage_seconds", "most_calls", "n_failed"), [(0.1, 8, 0), (1000, 10, 512)]
)
def test_backoff_limits_calls_during_outage(
    spark, outage_seconds, most_calls, n_failed
):
    n_calls = spark.sparkContext.accumulator(0)
    call_times = []

    def encoder(texts):
        n_calls.add(1)
        call_times.append(time.monotonic())
        if call_times[-1] - call_times[0] < outage_seconds:
            raise RuntimeError("rate limit")
        return [[1.0]] * len(texts)

    encoder.width = 1
    df = make_indexed_df(spark, "text string", map(str, range(512))).coalesce(1)
    rows = collect_rows(
        with_embeddings(df, "text", encoder, RequestLimits(pause_seconds=0.02))
    )
    assert sum(row["embedding"] is None for row in rows) == n_failed
    assert n_calls.value <= most_calls


@pytest.mark.parametrize("error", [ValueError, TimeoutError])
def test_only_rejected_rows_fail_despite_transient_timeouts(error):
    rng = random.Random(0)

    def flaky_encoder(texts):
        if rng.random() < 0.1:
            raise TimeoutError("no answer")
        if "bad" in texts:
            raise error("refused")
        return [[len(text)] for text in texts]

    client = Sender(FunctionEncoder(flaky_encoder, 1), NO_PAUSE_LIMITS)
    for bad_index in range(200):
        texts = ["fine"] * bad_index + ["bad"] + ["also fine"] * (255 - bad_index)
        vectors, errors = client.encode(texts)
        assert [text for text, failed in zip(texts, errors) if failed] == ["bad"]
        assert vectors.ravel().tolist() == [
            len(text) * (text != "bad") for text in texts
        ]


def test_client_limits_calls_on_persistent_failure_and_recovers_after_successful_probe():
    batch_sizes, widths = [], [3]

    def encoder(texts):
        batch_sizes.append(len(texts))
        return np.ones((len(texts), widths[-1]))

    client = Sender(FunctionEncoder(encoder, 2), NO_PAUSE_LIMITS)
    texts = ["text"] * 256
    assert all(all(client.encode(texts)[1]) for _ in range(3))
    widths.append(2)
    assert not any(client.encode(texts)[1])
    assert batch_sizes == [256, 1, 1, 1, 1, 256]


def test_accepts_plain_function_as_encoder_and_enforces_width(spark, awkward_dir):
    def collect_widths_and_errors(**options):
        rows = collect_rows(embedding.embed_documents(spark, awkward_dir, **options))
        return {(len(row["embedding"] or []), row["error"]) for row in rows}

    assert collect_widths_and_errors(
        encoder=lambda texts: np.ones((len(texts), 3072))
    ) == {(3072, None)}
    assert collect_widths_and_errors(encoder=HashingEncoder(64), width=3072) == {
        (0, "ValueError: expected 3072 finite numbers per text")
    }
    embedded_df = embedding.embed_corpus(
        spark, awkward_dir, encoder=lambda texts: [[0.6, 0.8]] * len(texts), width=2
    )
    assert {tuple(row["embedding"]) for row in collect_rows(embedded_df)} == {
        (0.6, 0.8)
    }


def test_requests_respect_text_and_token_limits(spark):
    def encoder(texts):
        return [[len(texts), sum(map(int, texts))]] * len(texts)

    encoder.width = 2
    df = make_indexed_df(spark, "n int", [1, 1, 1, 1, 60, 39, 2, 150, 5]).withColumn(
        "text", col("n").cast("string")
    )
    embedded_df = with_embeddings(
        df.coalesce(1), "text", encoder, RequestLimits(max_texts=3, max_tokens=100), "n"
    )
    assert [row["embedding"] for row in collect_rows(embedded_df)] == [[3, 3]] * 3 + [
        [3, 100]
    ] * 3 + [[1, 2], [1, 150], [1, 5]]


def test_unnamed_encoders_are_fingerprinted_by_attributes():
    class HostedEncoder:
        def __init__(self, model):
            self.model = model
            self.width = 8
            self.connection = object()

    assert (
        encoder_fingerprint(HostedEncoder("small"))
        == encoder_fingerprint(HostedEncoder("small"))
        != encoder_fingerprint(HostedEncoder("large"))
    )


def test_changing_encoder_replaces_stored_vectors(spark, awkward_dir, store):
    def constant_encoder(texts):
        return np.full((len(texts), 64), 0.125)

    constant_encoder.width = 64
    embedding.embed_corpus(spark, awkward_dir, store.root)
    for encoder in (constant_encoder, HashingEncoder(128)):
        rows = collect_rows(
            embedding.embed_corpus(spark, awkward_dir, store.root, encoder=encoder)
        )
        expected = encoder([row["combined"].replace("\n", " ") for row in rows])
        assert np.array_equal([row["embedding"] for row in rows], expected)


def test_backfill_uses_updated_vectors_and_rejects_width_mismatch(
    spark, awkward_dir, store
):
    inputs = Inputs(spark, awkward_dir)
    articles = inputs.read("articles")
    vectors = inputs.vectors()
    embed.backfill_embeddings(articles, vectors.filter("doc_id % 3 != 0"), store)
    updated_vectors = vectors.filter("doc_id % 3 != 1").withColumn(
        "embedding", reverse("embedding")
    )
    incremental_df, fresh_df = (
        embed.backfill_embeddings(articles, updated_vectors, target)
        for target in (store, Store(spark))
    )
    assert collect_by_key(incremental_df, "doc_id") == collect_by_key(
        fresh_df, "doc_id"
    )
    with pytest.raises(ValueError, match="128 numbers"):
        embed.backfill_embeddings(
            articles,
            vectors.withColumn("embedding", concat("embedding", "embedding")),
            store,
        )


@pytest.mark.parametrize(
    "query", [embedding.embed_corpus, embedding.embedding_backfill]
)
def test_rerun_retries_only_failed_rows(spark, awkward_dir, store, query):
    flaky_model, _ = make_counting_model(spark, fails_on="Boletim")
    first_run = collect_by_key(
        query(spark, awkward_dir, store.root, flaky_model), "doc_id", "embedding"
    )
    model, n_embedded = make_counting_model(spark)
    second_run = collect_by_key(
        query(spark, awkward_dir, store.root, model), "doc_id", "embedding"
    )
    assert 0 < n_embedded.value == list(first_run.values()).count(None)
    assert second_run == collect_by_key(
        query(spark, awkward_dir), "doc_id", "embedding"
    )


def test_interrupted_job_resumes_from_completed_commits(spark, awkward_dir, store):
    requests = []

    def exit_on_third_request(texts):
        requests.append(texts)
        if len(requests) == 3:
            raise SystemExit("stopped")
        return HashingEncoder()(texts)

    exit_on_third_request.name = HashingEncoder().name
    with pytest.raises(PythonException, match="stopped"):
        embedding.embed_corpus(
            spark,
            awkward_dir,
            store.root,
            encoder=exit_on_third_request,
            rows_per_commit=45,
        )
    assert store.versions("datasets/embedded_articles") == []
    model, n_embedded = make_counting_model(spark, rows_per_commit=45, max_requests=2)
    resumed = collect_by_key(
        embedding.embed_corpus(spark, awkward_dir, store.root, model), "doc_id"
    )
    assert 0 < n_embedded.value == len(resumed) - 2 * 45
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(store.root).rglob("commit-*")
        )
        == 45
    )
    assert resumed == collect_by_key(
        embedding.embed_corpus(spark, awkward_dir), "doc_id"
    )
    assert resumed == collect_by_key(
        embed.load_embedded(store, "embedded_articles"), "doc_id"
    )


def test_overriding_encoder_preserves_rows_per_commit():
    model = replace(embed.OFFLINE_MODEL, rows_per_commit=1_000_000)
    assert model.overridden(HashingEncoder(8)).rows_per_commit == 1_000_000


def test_append_runs_in_one_job_and_commit_size_stays_constant(spark, store):
    commit_log = CommitLog(store, "log")
    df = spark.range(0, 2000, 1, 4)
    n_processed = spark.sparkContext.accumulator(0)

    def get_file_sizes():
        return {
            path: path.stat().st_size
            for path in Path(store.root).rglob("*")
            if path.is_file()
        }

    def process_batch(batch):
        n_processed.add(len(batch))
        return [batch]

    run = commit_log.begin(df.limit(0))
    initial_files = get_file_sizes()
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "appending")
    commit_log.append(run, df, lambda: process_batch, rows_per_commit=10)
    sc.setLocalProperty("spark.jobGroup.id", None)
    commit_sizes = [
        size for _, size in get_file_sizes().items() - initial_files.items()
    ]
    assert len(commit_sizes) == 200 and max(commit_sizes) < min(commit_sizes) + 20

    max(get_file_sizes().keys() - initial_files.keys()).unlink()
    commit_log.append(run, df, lambda: process_batch, rows_per_commit=10)
    assert n_processed.value == 2000 + 10
    assert sorted(collect_by_key(commit_log.read(), "id")) == list(range(2000))
    assert len(sc.statusTracker().getJobIdsForGroup("appending")) == 1


def test_rerun_reembeds_edited_articles_and_drops_deleted_articles(
    spark, awkward_dir, store
):
    articles = Inputs(spark, awkward_dir).read("articles")
    before = collect_by_key(embed.embed_corpus(articles, store), "doc_id", "embedding")
    edited_df = articles.withColumn(
        "title", when(col("doc_id") == 3, "Novo").otherwise(col("title"))
    )
    model, n_embedded = make_counting_model(spark)
    after = collect_by_key(
        embed.embed_corpus(edited_df.filter(col("doc_id") != 4), store, model),
        "doc_id",
        "embedding",
    )
    assert n_embedded.value == 1
    assert {
        doc_id for doc_id, vector in before.items() if after.get(doc_id) != vector
    } == {3, 4}
