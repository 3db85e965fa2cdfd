"""Tests for the feed data source, using a stub portal that serves synthetic posts from a file."""

import json
from datetime import datetime, timedelta
from itertools import chain
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.queries import ingest, streams
from newsloom.sources.crawler import FeedSource, Response, register_feed_source
from tests.support import collect_by_key, collect_rows


def make_post(post_id, minute, title="first"):
    modified = (datetime(2024, 1, 1) + timedelta(minutes=minute)).isoformat()
    return {
        "id": post_id,
        "modified": modified,
        "title": {"rendered": title},
        "acf": {"corpo": "<p>text</p>"},
    }


class Portal:
    """Stub feed API that serves five posts per page, most recently modified first, and logs page requests."""

    def __init__(self, folder):
        self.posts = {}
        self.state = folder / "feed.json"
        self.requests = folder / "requests.txt"
        state_path = self.state
        request_log_path = self.requests

        def fetch(page_no):
            posts, failing_page = json.loads(state_path.read_text())
            with request_log_path.open("a") as log:
                log.write(f"{page_no}\n")
            body = json.dumps(posts[5 * page_no - 5 : 5 * page_no])
            return (
                Response(503)
                if page_no == failing_page
                else Response(200, -(-len(posts) // 5), len(posts), body)
            )

        self.fetch = fetch

    def publish(self, posts, failing_page=None):
        self.posts |= {post["id"]: post for post in posts}
        newest_first = sorted(
            self.posts.values(),
            key=lambda post: (post["modified"], post["id"]),
            reverse=True,
        )
        self.state.write_text(json.dumps([newest_first, failing_page]))
        self.requests.write_text("")

    def pages_asked(self):
        return sorted(map(int, self.requests.read_text().split()))

    def titles(self):
        return {
            post_id: post["title"]["rendered"] for post_id, post in self.posts.items()
        }


@pytest.fixture
def portal(tmp_path):
    portal = Portal(tmp_path)
    portal.publish(make_post(post_id, post_id // 3) for post_id in range(303))
    return portal


def test_batch_read_partitions_by_page_range_and_fetches_each_page_once(
    spark, empty_dir, portal
):
    pages = (
        spark.read.format(register_feed_source(spark, portal.fetch))
        .option("max_connections", 3)
        .load()
    )
    partition_by_page = collect_by_key(
        pages.selectExpr("page_no", "spark_partition_id() as task"), "page_no", "task"
    )
    assert [partition_by_page[page_no] for page_no in portal.pages_asked()] == [
        0
    ] * 20 + [1] * 20 + [2] * 21
    (status,) = collect_rows(
        ingest.paged_feed_scan(spark, empty_dir, fetcher=portal.fetch)
    )
    assert (status["posts_read"], status["complete"]) == (303, True)


def test_stream_fetches_only_changed_pages_and_resumes_after_outage(
    spark, empty_dir, store, portal
):
    def run_stream():
        return collect_by_key(
            streams.stream_feed_upsert(
                spark, empty_dir, store.root, fetcher=portal.fetch
            ),
            "post_id",
            "title",
        )

    assert run_stream() == portal.titles()
    portal.publish(
        [
            make_post(1000, 100, "within the same second"),
            *(make_post(n, 200 + n, "edited") for n in range(12)),
        ],
        3,
    )
    with pytest.raises(StreamingQueryException, match="Page 3"):
        run_stream()
    portal.publish([make_post(5, 300, "edited again"), make_post(1001, 301)])
    assert run_stream() == portal.titles()
    assert max(portal.pages_asked()) == 4


def test_concurrent_inserts_do_not_skip_posts_shifted_to_later_pages(portal):
    source = FeedSource({"max_connections": "3"})
    source.fetch = portal.fetch
    reader = source.streamReader(None)
    seen_ids = set()
    for step, partition in enumerate(
        reversed(reader.partitions(reader.initialOffset(), reader.latestOffset()))
    ):
        seen_ids |= {
            post["id"] for row in reader.read(partition) for post in json.loads(row[-1])
        }
        portal.publish(make_post(2000 + 20 * step + i, 500 + step) for i in range(12))
    assert seen_ids >= set(range(303))


def read_single_batch(fetch):
    source = FeedSource({"max_connections": "3"})
    source.fetch = fetch
    reader = source.streamReader(None)
    return chain.from_iterable(
        map(
            reader.read,
            reader.partitions(reader.initialOffset(), reader.latestOffset()),
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_concurrent_deletes_do_not_skip_posts_shifted_to_earlier_pages(portal, seed):
    rng, seen_ids = Random(seed), set()
    for step, row in enumerate(read_single_batch(portal.fetch)):
        seen_ids |= {post["id"] for post in json.loads(row[-1])}
        for post_id in rng.sample(
            sorted(portal.posts), rng.choice([0] * 8 + [1, 2, 13])
        ):
            del portal.posts[post_id]
        portal.publish([make_post(2000 + step, 500 + step)] * (rng.random() < 0.3))
    assert seen_ids >= portal.posts.keys() & range(303)


def test_batch_fails_when_page_always_reports_lower_total(portal):
    def fetch(page_no):
        return portal.fetch(page_no)._replace(total_posts=303 - (page_no == 7))

    with pytest.raises(ConnectionError, match="shrinking before page 7"):
        list(read_single_batch(fetch))
