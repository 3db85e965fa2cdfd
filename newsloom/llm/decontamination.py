"""Detect benchmark contamination in training documents: retrieve candidates with BM25, then verify by word overlap.

Words are lowercased and stripped of punctuation before comparison. Every passage of every document is a query
against an index of the benchmark items, so the corpus is scanned in place and never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType

from newsloom.llm.arrays import (
    FlatTexts,
    find_sorted,
    ngram_hashes,
    sizes_to_offsets,
    segment_ids,
    chunk_ranges,
    ranges,
    find_runs,
    mix64,
    slice_batches,
    find_true_spans,
)
from newsloom.llm.bm25 import (
    ENTRY_BYTES,
    POSTING_BYTES,
    TERM_BYTES,
    Bm25Index,
    CollectionStats,
    count_postings,
)
from newsloom.llm.documents import select_id_and_text, text_or_empty
from newsloom.operators.joins import join_by_id
from newsloom.operators.ordering import (
    RANGE_ID_COLUMN,
    with_running_totals,
    with_range_ids,
)
from newsloom.session import checkpoint, ship_package, stage_as_parquet
from newsloom.small_tables import BROADCAST_BYTES, collect_bounded

INDEX_BYTES = BROADCAST_BYTES

# Memory needed for verification per word, entry and item, in addition to the BM25 index.
_WORD_BYTES = 8
_ENTRY_BYTES = 9
_ITEM_BYTES = 33
_VERIFY_BATCH_WORDS = 1 << 18
_TERM_COUNTS_SCHEMA = (
    "share bigint, n_entries bigint, n_words bigint, term bigint, n_holders bigint"
)
_OVERLAPS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak detection.

    Passages have ``2 * stride`` words and start every ``stride`` words. Questions and answers are indexed as
    entries of at most ``stride`` words, so a quoted entry always fits within one passage. An item is retrieved if a
    passage reaches the fraction ``min_score`` of an entry's BM25 score against its own text. A short quote from a
    long entry scores lower, so items are also indexed as excerpts, sized so that any ``quoted_words`` consecutive
    words contain one. An excerpt must reach its full score to retrieve its item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of ``gram`` words that also
    occur in the document. A retrieved item has leaked if both overlaps reach ``both_overlap``, if one reaches
    ``single_overlap`` in a part with at least ``telling_words`` words (too long to match by chance), or if the
    document quotes any ``quoted_words`` consecutive words of the item.
    """

    stride: int = 64
    min_score: float = 0.5
    gram: int = 3
    both_overlap: float = 0.6
    single_overlap: float = 0.8
    telling_words: int = 8
    quoted_words: int = 13

    def __post_init__(self):
        if not 1 <= self.gram <= self.quoted_words <= 2 * self.stride:
            raise ValueError(
                "gram must be from 1 to quoted_words, and quoted_words must fit in a passage."
            )

    @property
    def excerpt_words(self) -> int:
        """The number of words in an excerpt."""
        return (self.quoted_words + 1) // 2


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return their concatenated word hashes and the word count of each text."""
    flat = FlatTexts(pc.utf8_lower(texts))
    in_word = (
        flat.between("a", "z") | flat.between("0", "9") | flat.between("\x80", "\xff")
    )
    # UTF-8 prefix and bytes per character of the Latin-1, general and CJK punctuation blocks.
    for prefix, char_bytes in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
        char_starts = np.flatnonzero(flat.data == prefix[0])
        char_starts = char_starts[
            flat.data[char_starts + len(prefix) - 1] == prefix[-1]
        ]
        in_word[char_starts[:, None] + np.arange(char_bytes)] = False
    starts, ends = find_true_spans(in_word)
    return flat.hashes(starts, ends), flat.count_at(starts)


def _max_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the maximum value for each."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.maximum.reduceat(values[order], starts)


class _IndexEntries:
    """Benchmark items split into index entries.

    ``words`` concatenates all entries; ``sizes``, ``items`` and ``is_excerpt`` have one value per entry.
    ``item_words`` holds each item's question followed by its answer, and ``lengths`` has both word counts per item.
    """

    def __init__(self, items: pa.Table, rules: LeakRules):
        texts = pa.chunked_array(
            items["question"].chunks + items["answer"].chunks, pa.string()
        )
        self.item_words, lengths = _words(
            texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
        )
        self.lengths = lengths.reshape(-1, 2)
        n_words = self.lengths.sum(axis=1)
        other_len = self.lengths[:, ::-1].ravel()
        self.item_starts = sizes_to_offsets(n_words)[:-1]
        # A short question or answer alone is not evidence of a leak, so index only the other part if it is longer.
        is_indexed = ((lengths >= rules.telling_words) | (lengths >= other_len)) & (
            lengths + other_len >= rules.gram
        )
        n_entries = np.where(is_indexed, -(-lengths // rules.stride), 0)
        parts = segment_ids(n_entries)
        indices = ranges(np.zeros_like(n_entries), n_entries)

        width = rules.excerpt_words
        n_excerpts = np.where(n_words >= rules.quoted_words, n_words // width, 0)
        excerpt_hashes = self.item_words[ranges(self.item_starts, n_excerpts * width)]
        self.words = np.concatenate(
            (self.item_words[np.repeat(is_indexed, lengths)], excerpt_hashes)
        )
        self.sizes = np.concatenate(
            (
                (lengths[parts] + indices) // n_entries[parts],
                np.full(n_excerpts.sum(), width),
            )
        )
        self.items = np.concatenate((parts // 2, segment_ids(n_excerpts)))
        self.is_excerpt = np.arange(len(self.items)) >= len(parts)


class _NgramLookup:
    """Word n-gram membership lookup for the texts of a batch selected by ``text_indices``."""

    def __init__(
        self, words: np.ndarray, n_words: np.ndarray, text_indices: np.ndarray
    ):
        self._wanted = text_indices
        self._n_words = n_words[text_indices]
        self._by_length = {}
        self._words = words[
            ranges(sizes_to_offsets(n_words)[text_indices], self._n_words)
        ]

    @staticmethod
    def _keys(
        words: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        texts: np.ndarray,
        n: int,
    ) -> tuple:
        n_ngrams = np.maximum(sizes - n + 1, 0)
        positions = ranges(starts, n_ngrams)
        return positions, ngram_hashes(words, n)[positions] + np.repeat(
            mix64(texts), n_ngrams
        )

    def shared(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        texts: np.ndarray,
        n: int,
    ) -> np.ndarray:
        """Return the start positions in ``words`` of the n-grams of each span ``i`` that occur in text ``texts[i]``."""
        if n not in self._by_length:
            _, text_keys = self._keys(
                self._words,
                sizes_to_offsets(self._n_words)[:-1],
                self._n_words,
                self._wanted,
                n,
            )
            self._by_length[n] = np.sort(text_keys)
        positions, keys = self._keys(words, starts, sizes, texts, n)
        order = np.argsort(keys)
        return positions[order[find_sorted(self._by_length[n], keys[order])[0]]]


class _ItemIndex:
    """A search index over benchmark items. For a shard, ``global_stats`` gives the full benchmark's statistics."""

    def __init__(
        self,
        items: pa.Table,
        rules: LeakRules,
        global_stats: CollectionStats | None = None,
    ):
        self.rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        entries = _IndexEntries(items, rules)
        self.item_words = entries.item_words
        self.item_starts = entries.item_starts
        self.lengths = entries.lengths
        self.item_of_entry = entries.items
        self.is_excerpt = entries.is_excerpt
        thresholds = np.where(entries.is_excerpt, 1, rules.min_score)
        self.index = (
            Bm25Index.build(entries.words, entries.sizes, thresholds, global_stats)
            if len(entries.sizes)
            else None
        )

    def _retrieve(
        self, words: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate (text, item) pairs with their best passage score. Excerpt hits score 0."""
        stride = self.rules.stride
        n_items = len(self.item_ids)
        n_passages = np.maximum(-(-n_words // stride) - 1, 1)
        positions, terms = find_sorted(self.index.terms, words)
        texts = segment_ids(n_words)[positions]
        steps = (positions - sizes_to_offsets(n_words)[texts]) // stride
        base = sizes_to_offsets(n_passages)[texts]
        passages = np.concatenate(
            (
                base + np.maximum(steps - 1, 0),
                base + np.minimum(steps, n_passages[texts] - 1),
            )
        )
        text_of_passage = segment_ids(n_passages)
        best_scores = [(np.empty(0, np.int64), np.empty(0))]
        for hits in self.index.search(passages, np.tile(terms, 2)):
            pair_keys = (
                text_of_passage[hits.queries] * n_items
                + self.item_of_entry[hits.entries]
            )
            best_scores.append(
                _max_by_key(
                    pair_keys, np.where(self.is_excerpt[hits.entries], 0, hits.scores)
                )
            )
        pair_keys, scores = _max_by_key(*map(np.concatenate, zip(*best_scores)))
        return *np.divmod(pair_keys, n_items), scores

    def _verify(
        self, lookup: _NgramLookup, texts: np.ndarray, items: np.ndarray
    ) -> list[pa.Array]:
        """Return the question overlap, answer overlap and leak flag for each (text, item) pair."""
        rules, lengths = self.rules, self.lengths[items]
        sizes = lengths.ravel()
        n_words = lengths.sum(axis=1)
        words = self.item_words[ranges(self.item_starts[items], n_words)]
        starts = sizes_to_offsets(sizes)[:-1]
        gram_sizes = np.minimum(sizes, rules.gram)
        is_covered = np.zeros(len(words), bool)
        for n in np.unique(gram_sizes[gram_sizes > 0]):
            parts = np.flatnonzero(gram_sizes == n)
            match_starts = lookup.shared(
                words, starts[parts], sizes[parts], texts[parts // 2], n
            )
            is_covered[match_starts[:, None] + np.arange(n)] = True
        n_covered = np.bincount(
            segment_ids(sizes)[is_covered], minlength=len(sizes)
        ).reshape(-1, 2)
        ratios = n_covered / np.maximum(lengths, 1)
        is_missing = lengths == 0

        leaked = ((ratios >= rules.both_overlap) | is_missing).all(axis=1)
        leaked |= (
            (lengths >= rules.telling_words) & (ratios >= rules.single_overlap)
        ).any(axis=1)
        undecided = np.flatnonzero(n_covered.any(axis=1) & ~leaked)
        quotes = lookup.shared(
            words,
            starts[2 * undecided],
            n_words[undecided],
            texts[undecided],
            rules.quoted_words,
        )
        leaked[segment_ids(n_words)[quotes]] = True
        return [
            *(
                pa.array(ratio, mask=missing)
                for ratio, missing in zip(ratios.T, is_missing.T)
            ),
            pa.array(leaked),
        ]

    def overlaps(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Retrieve and verify candidates for a batch of documents, yielding the results in chunks of bounded size."""
        words, n_words = _words(docs["text"])
        texts, items, scores = self._retrieve(words, n_words)
        lookup = _NgramLookup(words, n_words, np.unique(texts))
        for chunk in starmap(
            slice, chunk_ranges(self.lengths[items].sum(axis=1), _VERIFY_BATCH_WORDS)
        ):
            ids = docs["doc_id"].take(texts[chunk]), self.item_ids.take(items[chunk])
            score = pa.array(scores[chunk], mask=scores[chunk] == 0)
            yield pa.record_batch(
                [*ids, score, *self._verify(lookup, texts[chunk], items[chunk])],
                _OVERLAPS_SCHEMA,
            )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The question ends at the last question mark. If there is none, the question is the first half of the words.
    """
    items = benchmark.select("item_id", text_or_empty())
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    tail = substring_index("text", "?", -1)
    half = ceil(size(words) / 2).cast("int")
    has_question = col("text").contains("?")
    question = when(has_question, left("text", length("text") - length(tail)))
    return items.select(
        "item_id",
        question.otherwise(array_join(F.slice(words, 1, half), " ")).alias("question"),
        when(has_question, tail)
        .otherwise(array_join(F.slice(words, half + 1, half), " "))
        .alias("answer"),
    )


@arrow_udf(LongType())
def _n_words(texts: pa.Array) -> pa.Array:
    counts = [
        _words(batch["text"])[1]
        for batch in slice_batches([pa.record_batch({"text": texts})], "text")
    ]
    return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))


def _estimate_index_bytes(rules: LeakRules) -> Column:
    """Return an upper bound on an item's index size: each word may add a term, an entry and an excerpt posting."""
    per_entry = ENTRY_BYTES + _ENTRY_BYTES
    per_word = (
        _WORD_BYTES
        + TERM_BYTES
        + 2 * POSTING_BYTES
        + per_entry / rules.stride
        + per_entry / rules.excerpt_words
    )
    return (
        ceil(_n_words(concat_ws(" ", "question", "answer")) * per_word)
        + _ITEM_BYTES
        + 2 * per_entry
    )


def _assign_shards(
    items: DataFrame, rules: LeakRules, index_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return the items with their shard id in the ``share`` column, and the sorted shard ids.

    A shard exceeds ``index_bytes`` by at most the size of its last item.
    """
    sized = checkpoint(items.withColumn("n_bytes", _estimate_index_bytes(rules)))
    n_bytes = sized.agg(F.sum("n_bytes")).first()[0] or 0
    if n_bytes <= index_bytes:
        return sized.select(*items.columns, lit(0).alias("share")), [0]
    cumulative = with_running_totals(
        with_range_ids(sized, items.columns),
        [],
        RANGE_ID_COLUMN,
        items.columns,
        {"end": col("n_bytes")},
    )
    sharded = checkpoint(
        cumulative.select(
            *items.columns, expr(f"(end - n_bytes) div {index_bytes}").alias("share")
        )
    )
    shard_ids = collect_bounded(
        sharded.select("share").distinct(), n_bytes // index_bytes + 1, "shares"
    )
    return sharded, sorted(shard_ids["share"].to_pylist())


def _benchmark_statistics(
    items: DataFrame, shard_ids: Sequence[int], rules: LeakRules
) -> Iterator[CollectionStats]:
    """Yield the benchmark-wide collection statistics for each shard, restricted to the terms in that shard."""

    def count_terms(shard: pa.Table) -> pa.Table:
        entries = _IndexEntries(shard, rules)
        stats, *_ = count_postings(entries.words, entries.sizes)
        totals = {
            "share": shard["share"][0].as_py(),
            "n_entries": stats.n_entries,
            "n_words": stats.n_words,
        }
        totals = {
            name: np.full(len(stats.terms), value) for name, value in totals.items()
        }
        return pa.table(
            {**totals, "term": stats.terms.view(np.int64), "n_holders": stats.n_holders}
        )

    counts = items.groupBy("share").applyInArrow(count_terms, _TERM_COUNTS_SCHEMA)
    counts = stage_as_parquet(
        counts.withColumn(
            "n_holders", F.sum("n_holders").over(Window.partitionBy("term"))
        ),
        "terms",
    )
    totals = (
        counts.select("share", "n_entries", "n_words")
        .distinct()
        .agg(F.sum("n_entries"), F.sum("n_words"))
        .first()
    )
    for shard_id in shard_ids:
        shard_counts = (
            counts.where(col("share") == shard_id).select("term", "n_holders").toArrow()
        )
        terms = shard_counts["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        yield CollectionStats(
            *totals, terms[order], shard_counts["n_holders"].to_numpy()[order]
        )


def _search_index(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    """Search one index and materialize the hits, so its broadcast can be destroyed before the next one is sent."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(broadcast_index.value.overlaps, slice_batches(batches, "text"))
        )

    try:
        return stage_as_parquet(
            texts.mapInArrow(search, from_arrow_schema(_OVERLAPS_SCHEMA)), "overlaps"
        )
    finally:
        broadcast_index.destroy()


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and retrieved item, with both ids, ``score``, both overlaps and ``leaked``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Items are sharded by estimated size into indexes
    that exceed ``index_bytes`` by at most one item. Each index is broadcast, searched in its own pass and released
    before the next. Term weights are computed over all items, so sharding does not affect the result. ``score`` is
    the score of the item's best entry, or null if the item was retrieved only by an excerpt.

    Null texts are treated as empty, and long texts are not truncated. A missing question or answer has a null
    overlap, and the other part determines the result. Items with fewer than ``rules.gram`` words never match.
    Duplicate items count once. Documents are searched row by row, so null and duplicate ids pass through. Empty
    input returns no rows. Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(
        col("item_id").cast("bigint"),
        text_or_empty("question"),
        text_or_empty("answer"),
    )
    items, shard_ids = _assign_shards(items.distinct(), rules, index_bytes)
    statistics = (
        _benchmark_statistics(items, shard_ids, rules) if len(shard_ids) > 1 else [None]
    )
    overlaps = spark.createDataFrame(_OVERLAPS_SCHEMA.empty_table())
    for shard_id, global_stats in zip(shard_ids, statistics):
        shard = items.where(col("share") == shard_id).toArrow()
        index = _ItemIndex(
            shard.sort_by([(name, "ascending") for name in items.columns]),
            rules,
            global_stats,
        )
        if index.index is not None:
            overlaps = overlaps.union(_search_index(select_id_and_text(docs), index))
    return overlaps


def flag_documents(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_leaked`` and the metrics of the top-scoring leak, if any, per distinct ``doc_id``.

    Ties on score and overlaps are broken by the largest ``item_id``. Null ids are dropped.
    """
    top_hit = F.max(
        struct("score", "question_overlap", "answer_overlap", "item_id")
    ).alias("hit")
    n_items = count_distinct(struct("item_id")).alias("n")
    per_document = overlaps.where("leaked").groupBy("doc_id").agg(n_items, top_hit)
    n_leaked = coalesce("n", lit(0))
    return join_by_id(
        docs.select("doc_id").dropna().distinct(), per_document, "doc_id", "left"
    ).select(
        "doc_id",
        (n_leaked > 0).alias("contaminated"),
        n_leaked.alias("n_leaked"),
        *[
            f"hit.{name}"
            for name in ("item_id", "score", "question_overlap", "answer_overlap")
        ],
    )
