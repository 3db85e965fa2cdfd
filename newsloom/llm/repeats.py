"""Remove long byte substrings that also occur in an earlier document, using matching statistics on run-length indexes.

Each pass routes every window to its source, the first document with the same anchor (``routing``), builds a
run-length index of the source's relevant passages, and streams the windows through it (``run_index``). A window
is marked as a duplicate only by a full-length matching statistic, never by a hash alone. A window missing from
its source may still occur in another document, where it also went unmatched, so the next pass routes the
unmatched windows against each other by their full content. That resolves all of them unless hashes collide, in
which case another pass runs.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsloom.llm.arrays import (
    FlatTexts,
    segment_ids,
    chunk_ranges,
    find_runs,
    find_true_spans,
)
from newsloom.llm.documents import select_id_and_text, deduplicate_by_id
from newsloom.llm.routing import Anchoring, route_passages
from newsloom.llm.run_index import RunIndex
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.session import get_parallelism, ship_package, stage_as_parquet

MIN_LENGTH = 50

_WINDOWS_PER_PIECE = 1 << 15
_SHARD_BYTES = 4 << 20
_INDEX_BYTES = 1 << 19
_MATCH_RESULTS_SCHEMA = "doc_id bigint, start bigint, n_windows bigint, data binary"


def _split_into_pieces(texts: DataFrame, window_length: int) -> DataFrame:
    """Split texts into bounded-size pieces that overlap so that every window lies in exactly one piece."""
    last_start = octet_length("data").cast("bigint") - window_length
    starts = explode(
        when(last_start >= 0, sequence(lit(0), last_start, lit(_WINDOWS_PER_PIECE)))
    )
    data = substring(
        "data", col("start").cast("int") + 1, _WINDOWS_PER_PIECE + window_length - 1
    )
    return texts.select("doc_id", "data", starts.alias("start")).select(
        "doc_id", "start", data.alias("data")
    )


def _match_against_sources(
    passages: pa.Table, source_ids: np.ndarray, window_length: int
) -> pa.Table:
    """Return runs of windows found in an earlier source (``data`` is null), and runs not found in their source."""
    is_source = passages["is_source"].to_numpy()
    index = RunIndex.build(
        FlatTexts(passages["data"].filter(is_source)),
        source_ids[is_source],
        window_length,
    )
    queries = passages.filter(~is_source)
    patterns = FlatTexts(queries["data"])
    is_matched = (
        index.matching_statistics(patterns, source_ids[~is_source]) >= window_length
    )
    mask_run_lengths = np.column_stack(
        (patterns.sizes - window_length + 1, np.full(len(queries), window_length))
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(queries)), mask_run_lengths)
    is_after_source = np.repeat(
        queries["doc_id"].to_numpy() > queries["source_doc"].to_numpy(),
        patterns.sizes + 1,
    )

    def build_results(mask: np.ndarray, with_data: bool) -> pa.Table:
        starts, ends = find_true_spans(mask)
        rows = segment_ids(patterns.count_at(starts))
        return pa.table(
            {
                "doc_id": queries["doc_id"].take(rows),
                "start": queries["start"].to_numpy()[rows]
                + starts
                - patterns.offsets[rows],
                "n_windows": ends - starts,
                "data": (
                    patterns.cut(starts, ends + window_length - 1)
                    if with_data
                    else pa.nulls(len(rows), pa.binary())
                ),
            }
        )

    return pa.concat_tables(
        [
            build_results(is_matched & is_after_source, False),
            build_results(is_window_start & ~is_matched, True),
        ]
    )


def _match_shard(passages: pa.Table, window_length: int) -> pa.Table:
    passages = passages.sort_by(
        [("source_doc", "ascending"), ("source_chunk", "ascending")]
    )
    starts, sizes = find_runs(
        passages["source_doc"].to_numpy(), passages["source_chunk"].to_numpy()
    )
    source_bytes = np.add.reduceat(
        passages["size"].to_numpy() * passages["is_source"].to_numpy(), starts
    )
    return pa.concat_tables(
        _match_against_sources(
            passages.slice(starts[first], sizes[first:last].sum()),
            segment_ids(sizes[first:last]),
            window_length,
        )
        for first, last in chunk_ranges(source_bytes, _INDEX_BYTES)
    )


def _match_passages(
    passages: DataFrame, window_length: int, shard_bytes: int
) -> DataFrame:
    """Co-locate passages with their sources and match them. Hot sources are replicated across shards to limit skew."""

    def match(shard: pa.Table) -> pa.Table:
        return _match_shard(shard, window_length)

    n_bytes = passages.agg(F.sum("size")).first()[0] or 0
    n_shards = max(
        get_parallelism(passages.sparkSession), math.ceil(n_bytes / shard_bytes)
    )
    avg_shard_bytes = max(1, n_bytes // n_shards)
    keyed_df = passages.withColumn("source", xxhash64("source_doc", "source_chunk"))
    query_bytes = F.sum(when(~col("is_source"), col("size")))
    hot_sources = (
        keyed_df.groupBy("source")
        .agg(ceil(2 * query_bytes / avg_shard_bytes).alias("n_copies"))
        .filter("n_copies > 1")
    )

    n_copies = least(coalesce("n_copies", lit(1)), lit(n_shards))
    query_salt = array(pmod(xxhash64("doc_id", "start"), n_copies))
    salts = when(col("is_source"), sequence(lit(0), n_copies - 1)).otherwise(query_salt)
    salted_df = lookup_join(
        keyed_df, hot_sources, "source", "left", salt_by="doc_id"
    ).withColumn("copy", explode(salts))
    shard_id = (pmod("source", n_shards) + col("copy")) % n_shards
    shards = salted_df.select(*passages.columns, shard_id.alias("shard")).groupBy(
        "shard"
    )
    return shards.applyInArrow(match, _MATCH_RESULTS_SCHEMA)


def _find_duplicate_windows(
    texts: DataFrame, window_length: int, shard_bytes: int
) -> DataFrame:
    """Return disjoint runs of windows (doc_id, start, n_windows) that also occur in a document with a smaller id."""
    pieces = _split_into_pieces(texts, window_length)
    anchoring = Anchoring.sparse(window_length)
    n_windows = texts.agg(
        F.sum(greatest(octet_length("data") - window_length + 1, lit(0)))
    ).first()[0]
    matched_dfs = [
        texts.sparkSession.createDataFrame([], _MATCH_RESULTS_SCHEMA).limit(0)
    ]
    while n_windows:
        passages = stage_as_parquet(
            route_passages(pieces, n_windows, anchoring), "passages"
        )
        results_df = stage_as_parquet(
            _match_passages(passages, window_length, shard_bytes), "matches"
        )
        matched_dfs.append(results_df.filter(col("data").isNull()))
        unmatched_df = results_df.filter(col("data").isNotNull())
        pieces = unmatched_df.drop("n_windows")
        n_windows = unmatched_df.agg(F.sum("n_windows")).first()[0]
        anchoring = Anchoring(window_length, seed=anchoring.seed + 1)
    return reduce(DataFrame.union, matched_dfs).drop("data")


def remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Return ``data`` without the given byte spans, which must be sorted and disjoint."""

    def concat_gaps(value: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(
                value, start.cast("int") + 1, (end - start).cast("int")
            ).cast("string")

        gaps = zip_with(
            array_prepend(ends, 0),
            array_append(starts, octet_length(value)),
            slice_bytes,
        )
        return array_join(gaps, "").cast("binary")

    # Spark copies a binary column on every access, here once per span. Binding it to a lambda argument avoids the copies.
    return transform(array(data), concat_gaps)[0]


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal removed ``spans`` (start,
    exclusive end) and the ``kept`` bytes, which may begin or end mid-character. Substrings are matched against the
    original input and never cross document boundaries. Repeats within a single document do not count. Each task
    indexes and streams about ``shard_bytes`` at a time; this does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    ship_package(docs.sparkSession)
    texts = deduplicate_by_id(select_id_and_text(docs)).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    span = struct(
        "start", (col("start") + col("n_windows") + min_length - 1).alias("end")
    )
    spans_df = (
        _find_duplicate_windows(texts, min_length, shard_bytes)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("m"))
    )

    # Spans sorted by start are also sorted by end, so merging overlaps only needs to compare adjacent spans.
    starts = F.filter(
        "m", lambda span, i: coalesce(span["start"] > get("m", i - 1)["end"], lit(True))
    )["start"]
    ends = F.filter(
        "m", lambda span, i: coalesce(span["end"] < get("m", i + 1)["start"], lit(True))
    )["end"]
    merged_spans_df = spans_df.select(
        "doc_id", starts.alias("starts"), ends.alias("ends")
    )
    starts, ends = (coalesce(name, array()) for name in ("starts", "ends"))
    return join_by_id(texts, merged_spans_df, "doc_id", "left").select(
        "doc_id",
        octet_length("data").cast("bigint").alias("n_bytes"),
        zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        ).alias("spans"),
        remove_spans(col("data"), starts, ends).alias("kept"),
    )
