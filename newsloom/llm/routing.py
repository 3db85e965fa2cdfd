"""Route each passage to the one earlier source it may duplicate, so that no index has to hold the whole corpus.

A *window* is a substring of the minimum duplicate length. Its *anchor* is a part of the window selected by
content alone, so equal windows have equal anchors. The *source* of an anchor is the first document containing
it. Pieces of text are hash-partitioned into bounded-size chunks, and each chunk emits its distinct anchors only.
Chunks are grouped into bounded-size regions that deduplicate their anchors again, so even a hot anchor that occurs
in every chunk cannot overload a task.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from newsloom.llm.arrays import (
    GOLDEN_GAMMA,
    FlatTexts,
    list_array,
    sizes_to_offsets,
    segment_ids,
    chunk_ranges,
    ranges,
    find_runs,
    mix64,
)
from newsloom.session import get_parallelism

_ANCHORS_PER_CHUNK = 1 << 18
_CHUNKS_PER_BUCKET = 4
_CHUNKS_PER_REGION = 1 << 17
_SEED_BYTES = 7
_SCAN_BYTES = 1 << 16
_WINDOWS_PER_PATTERN = 512

_ANCHOR_LISTS_SCHEMA = "bucket int, chunk int, tags array<{}>, docs array<bigint>"
_LOOKUP_RESULTS_SCHEMA = (
    "chunk int, bucket int, places array<int>, docs array<bigint>, chunks array<int>"
)
_PASSAGES_SCHEMA = "source_doc bigint, source_chunk int, is_source boolean, doc_id bigint, start bigint, size int, data binary"


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Anchoring:
    """An anchor selection scheme for windows of ``length`` bytes.

    An anchor has ``slack`` candidate positions in its window. The selected position is the mod-minimizer of Groot
    Koerkamp and Pibiri (2024), which adjacent windows usually share. With a slack of 1 the anchor is the whole window.
    """

    length: int
    slack: int = 1
    seed: int = 0

    @classmethod
    def sparse(cls, length: int) -> "Anchoring":
        """Return the scheme with the lowest anchor density: one anchor per 15 bytes for 50-byte windows."""
        return cls(length, max(1, (length - _SEED_BYTES + 1) // 2))

    def stretches(self, texts: FlatTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first window, window count and anchor hash of each run of consecutive windows sharing an anchor."""
        batches = []
        for first, last in chunk_ranges(texts.sizes, _SCAN_BYTES):
            anchor_positions = windows = ranges(
                texts.offsets[first:last], texts.sizes[first:last] - self.length + 1
            )
            if self.slack > 1:
                begin = texts.offsets[first]
                end = texts.offsets[last]
                ranks = (
                    texts.eights[begin:end] << 8
                ) * GOLDEN_GAMMA >> 32 << 32 | np.arange(begin, end, dtype=np.uint64)
                min_positions = _sliding_minimum(
                    ranks, self.length - _SEED_BYTES + 1
                ).astype(np.uint32)[windows - begin]
                anchor_positions = (
                    windows + (min_positions - windows.astype(np.uint32)) % self.slack
                )
            starts, sizes = find_runs(anchor_positions)
            batches.append(
                (windows[starts], sizes, self._hash(texts, anchor_positions[starts]))
            )
        return tuple(map(np.concatenate, zip(*batches)))

    def _hash(self, texts: FlatTexts, positions: np.ndarray) -> np.ndarray:
        anchor_length = self.length - self.slack + 1
        hashes = mix64(np.full(1, self.seed))
        for offset in range(0, anchor_length, 8):
            hashes = mix64(
                hashes
                + (
                    texts.eights[positions + offset]
                    << 8 * max(offset + 8 - anchor_length, 0)
                )
            )
        return hashes


class _Chunk:
    """The pieces of one chunk and their distinct anchors, ordered deterministically regardless of input row order."""

    def __init__(self, pieces: pa.Table, anchoring: Anchoring, n_buckets: int):
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        self.number = pieces["chunk"][0].as_py()
        self.length = anchoring.length
        self.texts = FlatTexts(pieces["data"])
        self.piece_starts = pieces["start"].to_numpy()
        self.windows, self.n_windows, hashes = anchoring.stretches(self.texts)
        self.pieces = segment_ids(self.texts.count_at(self.windows))
        self.docs = pieces["doc_id"].to_numpy()[self.pieces]

        # Within a bucket, sparse anchors are identified by a 32-bit tag. A collision only misroutes, which matching detects.
        is_sparse = anchoring.slack > 1
        keys = hashes % np.uint64(n_buckets << 32) if is_sparse else hashes
        self.by_anchor = np.argsort(keys)
        starts, self.n_uses = find_runs(keys[self.by_anchor])
        first, last = (
            ufunc.reduceat(self.by_anchor, starts) for ufunc in (np.minimum, np.maximum)
        )
        self.first_docs, self.is_shared = (
            self.docs[first],
            self.docs[first] != self.docs[last],
        )
        self.tags = keys[first].astype(np.int32 if is_sparse else np.int64)
        buckets = (keys[first] >> 32).astype(np.int64) % n_buckets
        self.listed = np.argsort(buckets << 32 | first)
        self.buckets = buckets[self.listed]

    def anchor_lists(self) -> pa.Table:
        """Return one row per bucket with this chunk's anchors and the first of its documents containing each."""
        starts, sizes = find_runs(self.buckets)
        return pa.table(
            {
                "bucket": self.buckets[starts].astype(np.int32),
                "chunk": np.full(len(starts), self.number, np.int32),
                "tags": list_array(self.tags[self.listed], sizes),
                "docs": list_array(self.first_docs[self.listed], sizes),
            }
        )

    def passages(self, answers: pa.Table) -> pa.Table:
        """Extract the text around shared anchors, split wherever the source changes."""
        list_starts = np.searchsorted(self.buckets, answers["bucket"].to_numpy())
        n_resolved = pc.list_value_length(answers["places"]).to_numpy()
        resolved_ids = self.listed[
            np.repeat(list_starts, n_resolved) + _flatten_column(answers, "places")
        ]
        source_docs = self.first_docs.copy()
        is_shared = self.is_shared.copy()
        source_chunks = np.full(len(source_docs), self.number, np.int32)
        source_docs[resolved_ids], source_chunks[resolved_ids] = _flatten_column(
            answers, "docs"
        ), _flatten_column(answers, "chunks")
        is_shared[resolved_ids] = True

        anchor_ids = np.empty(len(self.windows), np.int64)
        anchor_ids[self.by_anchor] = segment_ids(self.n_uses)
        shared_runs = np.flatnonzero(is_shared[anchor_ids])
        source_docs = source_docs[anchor_ids[shared_runs]]
        source_chunks = source_chunks[anchor_ids[shared_runs]]
        is_source = (source_docs == self.docs[shared_runs]) & (
            source_chunks == self.number
        )
        starts, sizes = find_runs(
            shared_runs - np.arange(len(shared_runs)),
            self.pieces[shared_runs],
            source_docs,
            source_chunks,
        )
        offset_in_passage = self.windows[shared_runs] - np.repeat(
            self.windows[shared_runs[starts]], sizes
        )
        starts, sizes = find_runs(
            segment_ids(sizes),
            np.where(is_source, 0, offset_in_passage // _WINDOWS_PER_PATTERN),
        )

        first = shared_runs[starts]
        last = shared_runs[starts + sizes - 1]
        begins = self.windows[first]
        ends = self.windows[last] + self.n_windows[last] + self.length - 1
        piece_ids = self.pieces[first]
        return pa.table(
            {
                "source_doc": source_docs[starts],
                "source_chunk": source_chunks[starts],
                "is_source": is_source[starts],
                "doc_id": self.docs[first],
                "start": self.piece_starts[piece_ids]
                + begins
                - self.texts.offsets[piece_ids],
                "size": (ends - begins).astype(np.int32),
                "data": self.texts.cut(begins, ends),
            }
        )


class _Uses(NamedTuple):
    """Anchor occurrences in one bucket: anchor ``tags[i]`` occurs in document ``docs[i]``, in chunk ``chunks[i]``."""

    tags: np.ndarray
    docs: np.ndarray
    chunks: np.ndarray

    @classmethod
    def in_chunks(cls, lists: pa.Table) -> "_Uses":
        chunks = np.repeat(
            lists["chunk"].to_numpy(), pc.list_value_length(lists["tags"]).to_numpy()
        )
        return cls(
            _flatten_column(lists, "tags"), _flatten_column(lists, "docs"), chunks
        )


def _resolve_anchors(lists: pa.Table, occurrences: _Uses) -> pa.Table:
    """Return each list's anchors that occur more than once, with the first occurrence of each.

    ``occurrences`` must start with the entries of ``lists``, in the same order.
    """
    tags, docs, chunks = occurrences
    sizes = pc.list_value_length(lists["tags"]).to_numpy()
    rows = segment_ids(sizes)
    order = np.argsort(tags)
    _, tag_counts = find_runs(tags[order])
    shared_idx = order[np.repeat(tag_counts > 1, tag_counts)]
    shared_idx = shared_idx[
        np.lexsort((chunks[shared_idx], docs[shared_idx], tags[shared_idx]))
    ]
    starts, tag_counts = find_runs(tags[shared_idx])
    list_order = np.argsort(shared_idx)[: np.count_nonzero(shared_idx < len(rows))]
    shared_idx, source_idx = (
        shared_idx[list_order],
        np.repeat(shared_idx[starts], tag_counts)[list_order],
    )
    starts, n_resolved = find_runs(rows[shared_idx])
    result = lists.select(["chunk", "bucket"]).take(rows[shared_idx[starts]])
    positions = (shared_idx - sizes_to_offsets(sizes)[rows[shared_idx]]).astype(
        np.int32
    )
    for name, values in (
        ("places", positions),
        ("docs", docs[source_idx]),
        ("chunks", chunks[source_idx]),
    ):
        result = result.append_column(name, list_array(values, n_resolved))
    return result


def _resolve_chunk_anchors(lists: pa.Table) -> pa.Table:
    return _resolve_anchors(lists, _Uses.in_chunks(lists))


def _merge_region_anchors(lists: pa.Table) -> pa.Table:
    """Merge a region's lists into one chunk-style list holding the first occurrence of each anchor, sorted by tag."""
    occurrences = _Uses.in_chunks(lists)
    order = np.lexsort(occurrences[::-1])
    first_idx = order[find_runs(occurrences.tags[order])[0]]
    list_columns = {
        name: list_array(values[first_idx], [len(first_idx)])
        for name, values in occurrences._asdict().items()
    }
    return pa.table(
        {"bucket": lists["bucket"][:1], "chunk": lists["region"][:1], **list_columns}
    )


def _resolve_region_anchors(lists: pa.Table) -> pa.Table:
    return _resolve_anchors(
        lists, _Uses(*(_flatten_column(lists, name) for name in _Uses._fields))
    )


def _resolve_anchors_within_region(lists: pa.Table, answers: pa.Table) -> pa.Table:
    local = _Uses.in_chunks(lists)
    cross_region = (
        np.unique(local.tags)[_flatten_column(answers, "places")],
        _flatten_column(answers, "docs"),
        _flatten_column(answers, "chunks"),
    )
    return _resolve_anchors(
        lists, _Uses(*map(np.concatenate, zip(local, cross_region)))
    )


def _find_sources(lists: DataFrame, n_regions: int) -> DataFrame:
    """For each bucket and chunk, find the anchors that also occur in other chunks, along with their sources."""
    if n_regions == 1:
        return lists.groupBy("bucket").applyInArrow(
            _resolve_chunk_anchors, _LOOKUP_RESULTS_SCHEMA
        )
    regions = lists.withColumn("region", col("chunk") % n_regions).groupBy(
        "bucket", "region"
    )
    region_lists = regions.applyInArrow(
        _merge_region_anchors, f"{lists.schema.toDDL()}, chunks array<int>"
    )
    lookup_results = region_lists.groupBy("bucket").applyInArrow(
        _resolve_region_anchors, _LOOKUP_RESULTS_SCHEMA
    )
    return regions.cogroup(lookup_results.groupBy("bucket", "chunk")).applyInArrow(
        _resolve_anchors_within_region, _LOOKUP_RESULTS_SCHEMA
    )


def route_passages(
    pieces: DataFrame,
    n_windows: int,
    anchoring: Anchoring,
    chunks_per_region: int = _CHUNKS_PER_REGION,
) -> DataFrame:
    """Return the passages of ``pieces`` (doc_id, start, data) whose anchors also occur elsewhere, each with its source.

    A source is the part of a document within one chunk (``source_doc``, ``source_chunk``), so even a very large
    document is indexed in bounded parts. ``is_source`` flags the source's own passages. Each window belongs to at
    most one passage, and a window outside all passages occurs in no other document.
    """
    n_anchors = math.ceil(3 * n_windows / (2 * anchoring.slack + 1))
    n_tasks = get_parallelism(pieces.sparkSession)
    n_chunks = max(n_tasks, math.ceil(n_anchors / _ANCHORS_PER_CHUNK))
    n_buckets = max(n_tasks, n_chunks // _CHUNKS_PER_BUCKET)

    def list_anchors(chunk_pieces: pa.Table) -> pa.Table:
        return _Chunk(chunk_pieces, anchoring, n_buckets).anchor_lists()

    def extract_passages(chunk_pieces: pa.Table, answers: pa.Table) -> pa.Table:
        return _Chunk(chunk_pieces, anchoring, n_buckets).passages(answers)

    chunks = pieces.withColumn(
        "chunk", pmod(xxhash64("doc_id", "start"), n_chunks).cast("int")
    ).groupBy("chunk")
    anchor_lists = chunks.applyInArrow(
        list_anchors,
        _ANCHOR_LISTS_SCHEMA.format("int" if anchoring.slack > 1 else "bigint"),
    )
    lookup_results = _find_sources(
        anchor_lists, math.ceil(n_chunks / chunks_per_region)
    )
    return chunks.cogroup(lookup_results.groupBy("chunk")).applyInArrow(
        extract_passages, _PASSAGES_SCHEMA
    )
