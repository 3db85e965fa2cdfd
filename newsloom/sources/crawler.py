"""A Spark data source for the live feed. Executors fetch the pages, in either batch or streaming mode."""

import hashlib
import json
import math
import time
import urllib.error
import urllib.request
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from http.client import HTTPException
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from newsloom.session import checkpoint, ship_package
from newsloom.sources.tables import TABLES

# Requested page size, and the response headers that report the total page and post counts.
POSTS_PER_PAGE = 100
TOTAL_PAGES_HEADER = "X-WP-TotalPages"
TOTAL_POSTS_HEADER = "X-WP-Total"
# Query string that sorts posts by modification time, newest first.
ORDER_BY_MODIFIED_DESC = "orderby=modified&order=desc"

_PAGES_PER_TASK = 20


class Response(NamedTuple):
    """The result of one HTTP request. All fields are None if no response was received."""

    http_status: int | None = None
    total_pages: int | None = None
    total_posts: int | None = None
    body: str | None = None

    @property
    def is_usable(self) -> bool:
        """Whether the status is 200 and the body is a valid JSON array.

        Even with status 200, the body can be truncated or contain an error message.
        """
        try:
            return self.http_status == 200 and isinstance(
                json.loads(self.body or ""), list
            )
        except (ValueError, RecursionError):
            return False

    def edit_times(self) -> list[str]:
        """Return the ``modified`` timestamps present in a valid page. The strings sort chronologically."""
        timestamps = [
            post.get("modified")
            for post in json.loads(self.body)
            if isinstance(post, dict)
        ]
        return [
            modified
            for modified in timestamps
            if isinstance(modified, str) and modified
        ]


PageFetcher = Callable[[int], Response]


def _append_query_string(url: str, query: str) -> str:
    return f"{url}{'&' if '?' in url else '?'}{query}"


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches a single page of the feed at ``endpoint``."""

    endpoint: str
    timeout_seconds: float = 60.0

    def __call__(self, page_no: int) -> Response:
        url = _append_query_string(
            self.endpoint, f"per_page={POSTS_PER_PAGE}&page={page_no}"
        )
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                totals = [
                    response.headers.get(name, "")
                    for name in (TOTAL_PAGES_HEADER, TOTAL_POSTS_HEADER)
                ]
                body = response.read().decode("utf-8-sig", "replace")
                return Response(
                    response.status,
                    *[int(total) if total.isdecimal() else None for total in totals],
                    body,
                )
        except urllib.error.HTTPError as error:
            return Response(error.code)
        except (OSError, HTTPException):
            return Response()


def newest_edits_first(endpoint: str) -> HttpFetcher:
    """Return a fetcher that requests posts by descending modification time, as required for streaming."""
    return HttpFetcher(_append_query_string(endpoint, ORDER_BY_MODIFIED_DESC))


@dataclass(frozen=True)
class _FeedClient:
    """Wraps a page fetcher with a concurrency limit and a retry policy."""

    fetch: PageFetcher
    max_connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def tries(self, page_no: int) -> list[Response]:
        """Fetch a page, retrying with exponential backoff, and return all responses up to the first valid one."""
        responses = [self.fetch(page_no)]
        while len(responses) < self.attempts and not responses[-1].is_usable:
            time.sleep(self.pause_seconds * 2 ** (len(responses) - 1))
            responses.append(self.fetch(page_no))
        return responses

    def insist(self, page_no: int) -> list[Response]:
        """Like :meth:`tries`, but raise ``ConnectionError`` if every attempt fails."""
        if not (responses := self.tries(page_no))[-1].is_usable:
            raise ConnectionError(
                f"Page {page_no} of the feed stayed unusable (status {responses[-1].http_status})."
            )
        return responses

    def ranges(self, n_pages: int) -> list[range]:
        """Split the first ``n_pages`` pages into contiguous ranges, one per task."""
        n_tasks = min(self.max_connections, math.ceil(n_pages / _PAGES_PER_TASK))
        return [
            range(*bounds)
            for bounds in pairwise(
                1 + n_pages * task // n_tasks for task in range(n_tasks + 1)
            )
        ]


@dataclass
class _CrawlReader(DataSourceReader):
    """Batch reader that fetches all pages, using the page count reported by the first page.

    A page that fails every attempt is recorded as a failed fetch, leaving the crawl incomplete.
    """

    portal: _FeedClient
    crawl_id: int

    def partitions(self) -> list[InputPartition]:
        first_page = self.portal.tries(1)[-1]
        page_ranges = self.portal.ranges(max(first_page.total_pages or 0, 1))
        return [
            InputPartition((pages, first_page if 1 in pages else None))
            for pages in page_ranges
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        pages, first_page = partition.value
        for page_no in pages:
            response = first_page if page_no == 1 else self.portal.tries(page_no)[-1]
            yield self.crawl_id * 2**31 + page_no, self.crawl_id, page_no, datetime.now(
                UTC
            ), *response


@dataclass
class _PageRangePartition(InputPartition):
    """The range of ``pages`` assigned to one streaming task.

    ``stop`` is the modification time at which the task may stop reading. ``total_posts`` is the post count
    reported by the first page of the range when the micro-batch was planned.
    """

    pages: range
    stop: str
    total_posts: int | None
    page_size: int
    crawl_id: int


@dataclass
class _ChangeStreamReader(DataSourceStreamReader):
    """Stream reader for pages with posts modified since an offset. The feed must list the latest edits first.

    An offset is the latest modification time plus a hash of the first page, which detects further edits within the
    same second. Each edit shifts older posts toward later pages, so a task reads forward and continues past its own
    range until it reaches the posts where the next task started. Deletions shift posts toward earlier pages, by at
    most the decrease in the reported total, so the task rewinds by that many posts. If a page fails every attempt, or
    keeps triggering a rewind with the same total, the micro-batch fails and the offset does not advance.
    """

    portal: _FeedClient

    def initialOffset(self) -> dict:
        return {"modified": "", "first_page": ""}

    def latestOffset(self) -> dict:
        first_page = self.portal.insist(1)[-1]
        digest = hashlib.sha256(first_page.body.encode(errors="replace")).hexdigest()
        return {
            "modified": max(first_page.edit_times(), default=""),
            "first_page": digest,
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        get_page = cache(lambda page_no: self.portal.insist(page_no)[-1])
        since = start["modified"]

        def covers_all_changes(page_no: int) -> bool:
            return (
                page_no >= (get_page(1).total_pages or 0)
                or bool(since)
                and _reaches(get_page(page_no), since)
            )

        upper_bound = next(
            2**exponent for exponent in count() if covers_all_changes(2**exponent)
        )
        page_ranges = self.portal.ranges(
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=covers_all_changes,
            )
        )
        stop_times = [
            max(get_page(pages[0]).edit_times(), default=since)
            for pages in page_ranges[1:]
        ]
        page_size = len(json.loads(get_page(1).body)) or 1
        crawl_id = time.time_ns()
        return [
            _PageRangePartition(
                pages, stop_time, get_page(pages[0]).total_posts, page_size, crawl_id
            )
            for pages, stop_time in zip(page_ranges, [*stop_times, since])
        ]

    def read(self, partition: _PageRangePartition) -> Iterator[tuple]:
        page_no = partition.pages[0]
        last_page = partition.pages[-1]
        total = partition.total_posts
        rewind_counts = Counter()
        while True:
            for response in self.portal.insist(page_no):
                yield time.time_ns(), partition.crawl_id, page_no, datetime.now(
                    UTC
                ), *response
            prev_total, total = total, response.total_posts
            if page_no > 1 and prev_total and total and total < prev_total:
                rewind_counts[page_no, total] += 1
                if rewind_counts[page_no, total] > self.portal.attempts:
                    raise ConnectionError(
                        f"The feed keeps shrinking before page {page_no}."
                    )
                page_no = max(
                    page_no - math.ceil((prev_total - total) / partition.page_size), 1
                )
            elif page_no >= (response.total_pages or last_page) or (
                page_no >= last_page and _reaches(response, partition.stop)
            ):
                return
            else:
                page_no += 1


def _reaches(response: Response, cutoff: str) -> bool:
    """Return whether the last modification time on the page is earlier than ``cutoff``."""
    return any(modified < cutoff for modified in response.edit_times()[-1:])


class FeedSource(DataSource):
    """The ``news_feed`` data source, with the ``feed_pages`` schema and one partition per page range.

    Options: ``endpoint``, ``max_connections``, ``attempts``, ``pause_seconds`` and, for batch reads, ``crawl_id``.
    """

    fetch: PageFetcher | None = None

    @classmethod
    def name(cls) -> str:
        return "news_feed"

    def schema(self) -> str:
        return TABLES["feed_pages"].schema

    def _portal(self, fetcher_factory: Callable[[str], PageFetcher]) -> _FeedClient:
        option_types = {"max_connections": int, "attempts": int, "pause_seconds": float}
        client_options = {
            name: convert(self.options[name])
            for name, convert in option_types.items()
            if name in self.options
        }
        return _FeedClient(
            self.fetch or fetcher_factory(self.options["endpoint"]), **client_options
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _CrawlReader(
            self._portal(HttpFetcher), int(self.options.get("crawl_id", 1))
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ChangeStreamReader(self._portal(newest_edits_first))


def register_feed_source(
    spark: SparkSession, fetcher: PageFetcher | None = None
) -> str:
    """Register the data source and return its format name.

    A custom ``fetcher`` replaces the ``endpoint`` option and is registered under a unique format name.
    """
    format_name = (
        f"{FeedSource.name()}_{uuid.uuid4().hex}" if fetcher else FeedSource.name()
    )

    class CustomFeedSource(FeedSource):
        fetch = staticmethod(fetcher)

        @classmethod
        def name(cls) -> str:
            return format_name

    ship_package(spark)
    spark.dataSource.register(CustomFeedSource if fetcher else FeedSource)
    return format_name


def crawl_feed(
    spark: SparkSession, fetcher: PageFetcher, crawl_id: int, **options: float
) -> DataFrame:
    """Download the feed as a DataFrame of fetches, checkpointed so that downstream actions never repeat requests."""
    return checkpoint(
        spark.read.format(register_feed_source(spark, fetcher))
        .options(crawl_id=crawl_id, **options)
        .load()
    )


def follow(spark: SparkSession, fetcher: PageFetcher, **options: float) -> DataFrame:
    """Return a streaming DataFrame of fetches: the full feed first, then pages with new or modified posts."""
    return (
        spark.readStream.format(register_feed_source(spark, fetcher))
        .options(**options)
        .load()
    )
