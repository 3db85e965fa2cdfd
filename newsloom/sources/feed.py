"""Parse responses from the portal's paginated feed into posts and per-crawl status.

A *fetch* is one request for one page; a *crawl* is one download of the entire feed. The functions operate on
a DataFrame of fetches, so they handle both stored responses and live output from :mod:`crawler`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count_if,
    floor,
    from_json,
    get,
    greatest,
    json_array_length,
    lit,
    max_by,
    octet_length,
    posexplode,
    transform,
    try_variant_get,
    when,
)

from newsloom.operators.columns import with_expensive_column
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.operators.ordering import max_row_per_key, with_running_totals
from newsloom.session import checkpoint

# Post fields to parse; all others are ignored.
POST_SCHEMA = "struct<id: bigint, modified: string, title: struct<rendered: string>, acf: struct<corpo: string>>"
# Sort columns that determine the latest version of a post, in priority order.
POST_PRECEDENCE = ("modified", "fetch_id", "post_no")

_MODIFIED_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
_END_SENTINEL = "newsloom: end of body"
_PAGES_PER_RANGE = 4096
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's size limit for a single variant value.
_MAX_POST_BYTES = 128 << 20


def _whole_json(body: Column) -> Column:
    """Parse ``[body, [sentinel]]`` with one variant per post, so the variant size limit does not apply to the page.

    Spark's parser stops after the first JSON value and would accept a page followed by an error
    message. The sentinel is the second element only if the body is exactly one JSON value.
    """
    return from_json(
        concat(lit("["), body, lit(f',["{_END_SENTINEL}"]]')),
        "array<array<variant>>",
        _STRICT_JSON_OPTIONS,
    )


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Add the parsed ``posts`` and a rejection ``reason``, which is null for a JSON array with status 200.

    The raw ``body`` is retained only for rejected fetches.
    """
    status = col("http_status")
    body = col("body")
    is_unparsed = col("posts").isNull()
    parsed_df = with_expensive_column(
        fetches, "_json", when(status == 200, _whole_json(body))
    )
    has_sentinel = (
        try_variant_get(get(get("_json", 1), 0), "$", "string") == _END_SENTINEL
    )
    is_oversized_array = (octet_length(body) > _MAX_POST_BYTES) & json_array_length(
        body
    ).isNotNull()
    reason = (
        when(status.isNull(), "no response")
        .when(status != 200, concat(lit("HTTP status "), status.cast("string")))
        .when(
            is_unparsed & is_oversized_array, f"a post of over {_MAX_POST_BYTES} bytes"
        )
        .when(is_unparsed, "not a JSON array")
    )
    posts = when(
        has_sentinel,
        transform(
            get("_json", 0), lambda post: try_variant_get(post, "$", POST_SCHEMA)
        ),
    )
    validated_df = with_expensive_column(parsed_df, "posts", posts).withColumn(
        "reason", reason
    )
    return validated_df.withColumn("body", when(is_unparsed, body)).drop("_json")


def filter_rejected_fetches(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected fetches as originally recorded, with the rejection ``reason``."""
    return parsed_df.filter(col("reason").isNotNull()).drop("posts")


def flatten_posts(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per post: ``fetch_id, post_no, post_id, modified, title, content`` plus ``extra_cols``."""
    modified = col("post.modified")
    modified_utc = concat(modified, lit("Z")).try_cast("timestamp")
    return parsed_df.select(
        "fetch_id", *extra_cols, posexplode("posts").alias("position", "post")
    ).select(
        "fetch_id",
        (col("position") + 1).alias("post_no"),
        col("post.id").alias("post_id"),
        when(modified.rlike(_MODIFIED_PATTERN), modified_utc).alias("modified"),
        col("post.title.rendered").alias("title"),
        col("post.acf.corpo").alias("content"),
        *extra_cols,
    )


def get_latest_posts(posts_df: DataFrame) -> DataFrame:
    """Return the latest version of each post, dropping rows with a null ``post_id``."""
    return max_row_per_key(
        posts_df.filter(col("post_id").isNotNull()), ["post_id"], POST_PRECEDENCE
    )


def get_crawl_pages(fetches: DataFrame) -> DataFrame:
    """Return one metadata row per crawl and page, with its latest valid fetch and the totals reported by page 1.

    ``is_read`` is true for pages that are within the expected range and have a valid fetch.
    """
    fetch_results_df = parse_fetches(fetches).select(
        "crawl_id",
        "page_no",
        "fetch_id",
        "total_pages",
        "total_posts",
        array_size("posts").alias("n_posts"),
    )
    valid_fetch_id = when(col("n_posts").isNotNull(), col("fetch_id"))
    pages = checkpoint(
        fetch_results_df.distinct()
        .groupBy("crawl_id", "page_no")
        .agg(
            *[
                max_by(name, valid_fetch_id).alias(name)
                for name in ("fetch_id", "total_pages", "total_posts", "n_posts")
            ],
            count_if(valid_fetch_id.isNull()).alias("failed_fetches"),
        )
    )
    expected_totals_df = pages.filter(col("page_no") == 1).select(
        "crawl_id",
        col("total_pages").alias("expected_pages"),
        col("total_posts").alias("expected_posts"),
    )
    is_read = col("fetch_id").isNotNull() & col("page_no").between(
        1, _expected_page_count()
    )
    joined_df = lookup_join(
        pages.drop("total_pages", "total_posts"),
        expected_totals_df,
        "crawl_id",
        "left",
        salt_by="page_no",
    )
    return joined_df.withColumn("is_read", is_read)


def _expected_page_count() -> Column:
    """Return the expected page count, or 0 if none was reported. An empty feed reports 0 pages but still has page 1."""
    expected = col("expected_pages")
    return when(expected.isNull(), 0).otherwise(greatest(expected, lit(1)))


def get_crawl_status(pages: DataFrame) -> DataFrame:
    """Aggregate :func:`get_crawl_pages` output per crawl, with expected and actual counts and a ``complete`` flag."""
    totals_df = pages.groupBy("crawl_id", "expected_pages", "expected_posts").agg(
        count_if("is_read").alias("pages_read"),
        F.sum(when(col("is_read"), col("n_posts")).otherwise(0)).alias("posts_read"),
        F.sum("failed_fetches").alias("failed_fetches"),
    )
    return totals_df.withColumn(
        "complete",
        col("expected_pages").isNotNull()
        & (col("pages_read") == _expected_page_count()),
    )


def get_downloaded_posts(
    fetches: DataFrame, pages: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Apply :func:`flatten_posts` to complete crawls, keeping ``crawl_id`` and numbering posts from 1 per crawl."""
    complete_crawls_df = status_df.filter("complete").select("crawl_id")
    read_pages_df = lookup_join(
        pages.filter("is_read"),
        complete_crawls_df,
        "crawl_id",
        "left_semi",
        salt_by="page_no",
    )
    page_offsets_df = with_running_totals(
        read_pages_df.withColumn("stretch", floor(col("page_no") / _PAGES_PER_RANGE)),
        by=["crawl_id"],
        stretch="stretch",
        order=["page_no"],
        amounts={"posts_through": col("n_posts")},
    ).select(
        "fetch_id",
        "crawl_id",
        (col("posts_through") - col("n_posts")).alias("posts_before"),
    )
    bodies_df = fetches.select("fetch_id", "http_status", "body").dropDuplicates(
        ["fetch_id"]
    )
    posts_df = flatten_posts(
        parse_fetches(join_by_id(bodies_df, page_offsets_df, "fetch_id")),
        "crawl_id",
        "posts_before",
    )
    return posts_df.withColumn("post_no", col("posts_before") + col("post_no")).drop(
        "posts_before"
    )
