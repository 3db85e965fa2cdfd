"""Tests for ingesting the feed, CSV files, and stored vectors. Error pages and malformed CSV files are synthetic."""

import csv
import io
import json
import random
import urllib.error
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, size

from newsloom.plans import ingest as jobs
from newsloom.queries import ingest
from newsloom.queries.inputs import Inputs
from newsloom.small_tables import create_local_dataframe
from newsloom.sources import crawler, feed, sheets
from newsloom.sources.crawler import Response
from newsloom.sources.keyed_table import KeyedTable
from tests.awkward_tables import make_post
from tests.support import collect_by_key, collect_rows, settings

CELL_FRAGMENTS = [*'aé😀,"\\\n\r \t#\x00\ufeff\uffff', '""', '\\"', "\r\n", "NA"]


def random_cell(rng):
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(5)))


def random_csv(rng):
    """Return random CSV text and the records it contains."""

    def format_cell(cell, is_only_cell):
        needs_quotes = any(char in cell for char in ',"\r\n') or (
            is_only_cell and not cell
        )
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else cell
        )

    field_counts = rng.choices([1, 2, 3, 3, 3, 4], k=rng.randrange(40))
    records = [[random_cell(rng) for _ in range(n_fields)] for n_fields in field_counts]
    header = ["title", "content", "target"]
    lines = [
        ",".join(format_cell(cell, len(row) == 1) for cell in row)
        for row in [header, *records]
    ]
    line_endings = [
        *rng.choices(["\n", "\r\n", "\n\n", "\r\n\r\n"], k=len(lines) - 1),
        rng.choice(["", "\n", "\r\n"]),
    ]
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + "".join(map("".join, zip(lines, line_endings))),
        records,
    )


@pytest.fixture(
    params=[sheets.MAX_WHOLE_FILE_BYTES, 0], ids=["whole files", "split files"]
)
def scan(request, spark, tmp_path):
    """Return a helper that writes and scans CSV files, keying the records by (file name, record number)."""

    def write_and_scan(csv_by_name, schema=sheets.ARTICLE_CSV_SCHEMA):
        for name, text in csv_by_name.items():
            (tmp_path / name).write_bytes(text.encode())
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "150",
                "spark.sql.files.openCostInBytes": "0",
            },
        ):
            rows = collect_rows(
                sheets.scan_csv_files(spark, str(tmp_path), schema, request.param).drop(
                    "record"
                )
            )
        records_by_key = {
            (Path(row.pop("file")).name, row.pop("record_no")): list(row.values())
            for row in rows
        }
        assert len(records_by_key) == len(rows)
        return records_by_key

    return write_and_scan


def test_scan_parses_random_csv_files_exactly(scan):
    rng = random.Random(0)
    csv_files = {f"{i}.csv": random_csv(rng) for i in range(25)}
    expected = {
        (name, record_no): [cell or None for cell in [*cells, "", ""][:3]]
        + ["too many fields" if cells[3:] else None]
        for name, (_, records) in csv_files.items()
        for record_no, cells in enumerate(records, 1)
    }
    assert scan({name: text for name, (text, _) in csv_files.items()}) == expected


def test_scan_validates_headers_and_types(scan):
    csv_by_name = {
        "good.csv": "id,name\n1,a\nx,b",
        "swapped.csv": "name,id\n2,3\n",
        "empty.csv": "",
        "bare.csv": "id,name",
    }
    assert scan(csv_by_name, "id int, name string") == {
        ("good.csv", 1): [1, "a", None],
        ("good.csv", 2): [None, "b", "value of the wrong type"],
        ("swapped.csv", 1): [None, "id", "unexpected header"],
        ("swapped.csv", 2): [2, "3", "unexpected header"],
    }


def test_rejected_records_are_quarantined_and_long_cells_preserved(
    spark, tmp_path, store
):
    long_cell = 'a,"b"\n' * 200_000
    input_dir = tmp_path / "sheets [new]"
    input_dir.mkdir()
    (input_dir / "one.csv").write_text(
        'title,content,target\n1,2,3,4\nt,"' + long_cell.replace('"', '""') + '"\n'
    )
    (valid_row,) = collect_rows(jobs.load_sheets(spark, str(input_dir), store))
    (rejected_row,) = collect_rows(store.load("quarantine/sheets").table("records"))
    assert (valid_row["record_no"], valid_row["content"] == long_cell) == (2, True)
    assert (
        Path(rejected_row["file"]).name,
        rejected_row["record_no"],
        rejected_row["record"],
    ) == ("one.csv", 1, "1,2,3,4")


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, store):
    rng = random.Random(1)
    rows = [
        {"id": str(i), "a": random_cell(rng) or None, "b": random_cell(rng)}
        for i in range(3000)
    ]
    exported = jobs.export_csv(
        create_local_dataframe(spark, rows, "a string, id string, b string"), store
    )
    expected = {
        row["id"]: {name: cell or None for name, cell in row.items()} for row in rows
    }
    assert collect_by_key(jobs.read_csv(exported), "id") == expected

    texts = [
        path.read_bytes().decode() for path in Path(exported.path("csv")).glob("*.csv")
    ]
    records = [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert {
        record["id"]: {name: cell or None for name, cell in record.items()}
        for record in records
    } == expected


def test_csv_export_replaces_previous_export(spark, store):
    jobs.export_csv(spark.range(10), store, "numbers")
    jobs.export_csv(spark.range(2), store, "numbers")
    assert sorted(collect_by_key(jobs.read_csv(store.load("numbers")), "id")) == [0, 1]


def test_loaded_vectors_match_strict_json_parser(spark, data_dir, corpus):
    assert (
        collect_by_key(
            ingest.embedding_table_load(spark, data_dir), "doc_id", "embedding"
        )
        == corpus.vectors
    )


def test_invalid_vectors_are_quarantined_with_reason(spark, store):
    reason_by_text = {
        "[0.1, -2e-05]": None,
        None: "failed attempt",
        "[1,": "not a JSON array of numbers",
    }
    reason_by_text |= {"[1]": "wrong width", "[1, -1e999]": "number out of range"}
    rows = (
        {"doc_id": doc_id, "attempt": 1, "embedding": text}
        for doc_id, text in enumerate(reason_by_text)
    )
    valid_df = jobs.load_vectors(
        create_local_dataframe(
            spark, rows, "doc_id bigint, attempt int, embedding string"
        ),
        store,
        width=2,
    )
    assert collect_by_key(valid_df, "doc_id", "embedding") == {0: [0.1, -2e-05]}
    quarantined = collect_by_key(
        store.load("quarantine/vectors").table("attempts"), "embedding", "reason"
    )
    assert quarantined == {
        text: reason for text, reason in reason_by_text.items() if reason
    }


def test_failed_fetches_are_quarantined_with_reason(spark, awkward_dir, store):
    ingest.feed_flatten(spark, awkward_dir, store.root)
    reasons = Counter(
        collect_by_key(
            store.load("quarantine/feed").table("fetches"), "fetch_id", "reason"
        ).values()
    )
    assert reasons == {
        "not a JSON array": 5,
        "no response": 1,
        "HTTP status 500": 1,
        "HTTP status 404": 1,
    }


def test_download_reports_crawl_status_and_is_idempotent(spark, awkward_dir, store):
    counts = [
        ingest.download_news(spark, awkward_dir, store.root).count() for _ in range(2)
    ]
    latest = store.load("datasets/news")
    crawls = collect_by_key(latest.table("crawls"), "crawl_id")
    assert counts == [10, 10]
    assert {
        crawl_id: row["posts_missing"]
        for crawl_id, row in crawls.items()
        if row["complete"]
    } == {1: 0, 3: 0, 8: 2}
    assert (
        latest.facts["n_incomplete_crawls"],
        latest.facts["n_miscounted_crawls"],
    ) == (5, 1)


def test_feed_merge_is_idempotent(spark, awkward_dir, store):
    first_run, second_run = (
        collect_by_key(ingest.feed_merge(spark, awkward_dir, store.root), "doc_id")
        for _ in range(2)
    )
    assert {row["action"] for row in first_run.values()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert second_run == {
        doc_id: row | {"action": "kept"} for doc_id, row in first_run.items()
    }
    assert store.load("quarantine/feed").table("posts_without_id").count() == 2


def test_feed_merge_preserves_other_columns_on_update(spark, awkward_dir, store):
    articles = Inputs(spark, awkward_dir).read("articles")
    ingest.feed_merge(spark, awkward_dir, store.root)
    merged_row = collect_by_key(
        KeyedTable(store, "tables/articles", ["doc_id"]).read(), "doc_id"
    )[1]
    assert (merged_row["title"], merged_row["published_at"]) == (
        "edited",
        collect_by_key(articles, "doc_id", "published_at")[1],
    )


def make_fake_feed(n_posts, timeouts_by_page):
    """Return a stub fetcher where each page times out ``timeouts_by_page[page_no]`` times before succeeding."""
    timeouts_by_page = Counter(timeouts_by_page)

    def fetch(page_no):
        timeouts_by_page[page_no] -= 1
        if timeouts_by_page[page_no] >= 0:
            return Response()
        return Response(
            200,
            -(-n_posts // 100),
            n_posts,
            json.dumps(posts[100 * (page_no - 1) : 100 * page_no]),
        )

    posts = [
        make_post(post_id, title=str(post_id)) for post_id in range(1, n_posts + 1)
    ]
    return fetch


def test_live_crawl_retries_and_is_atomic(spark, store):
    fetchers = {
        1: make_fake_feed(250, {1: 1, 2: 2}),
        2: make_fake_feed(250, {2: 3}),
        3: make_fake_feed(250, {1: 3}),
    }
    crawls = [
        crawler.crawl_feed(spark, fetch, crawl_id, pause_seconds=0)
        for crawl_id, fetch in fetchers.items()
    ]
    download = jobs.download_news(crawls[0].union(crawls[1]).union(crawls[2]), store)
    assert collect_by_key(download.table("crawls"), "crawl_id", "pages_read") == {
        1: 3,
        2: 2,
        3: 0,
    }
    assert collect_by_key(jobs.read_csv(download), "post_no", "title") == {
        post_no: str(post_no) for post_no in range(1, 251)
    }
    assert jobs.read_csv(download).filter(col("crawl_id") != 1).isEmpty()


def test_truncated_response_is_retried(spark):
    bodies = ["[]", '{"code": "busy"}', '[{"id": 1']
    (fetched,) = collect_rows(
        crawler.crawl_feed(
            spark, lambda _: Response(200, 1, 0, bodies.pop()), 1, pause_seconds=0
        )
    )
    assert fetched["body"] == "[]"


def test_failed_live_download_preserves_previous_dataset(
    spark, empty_dir, store, monkeypatch
):
    monkeypatch.setattr(
        ingest,
        "HttpFetcher",
        {"up": make_fake_feed(3, {}), "down": make_fake_feed(3, {1: 9})}.get,
    )
    ingest.download_news(spark, empty_dir, store.root, endpoint="up")
    with pytest.raises(ConnectionError, match="quarantine"):
        ingest.download_news(spark, empty_dir, store.root, endpoint="down")
    assert jobs.read_csv(store.load("datasets/news")).count() == 3


def test_parses_page_exceeding_variant_size_limit(spark):
    post_json = concat(
        lit('{"id": 7, "other": "'), repeat(lit("x"), col("id").cast("int")), lit('"},')
    )
    page_df = spark.range(1_000_000, 1_000_001, 1, 1).withColumn(
        "http_status", lit(200)
    )
    parsed_df = feed.parse_fetches(
        page_df.withColumn("body", concat(lit("["), repeat(post_json, 136), lit("{}]")))
    )
    assert parsed_df.select(size("posts")).first()[0] == 137


def test_http_fetcher_reads_totals_from_headers(monkeypatch):
    class FakeHttpResponse(io.BytesIO):
        status = 200
        headers = {"X-WP-TotalPages": "3", "X-WP-Total": "many"}

    def fake_urlopen(url, timeout):
        if url.endswith("page=2"):
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        if url.endswith("page=3"):
            raise TimeoutError(timeout)
        return FakeHttpResponse(url.encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    fetch = crawler.HttpFetcher("https://portal.example/posts?lang=pt")
    assert fetch(1) == Response(
        200, 3, None, "https://portal.example/posts?lang=pt&per_page=100&page=1"
    )
    assert (fetch(2), fetch(3)) == (Response(503), Response())
