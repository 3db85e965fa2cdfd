"""Mix sources to target weights in fixed-size token blocks. Tokens are whitespace-delimited words here.

Each source's documents are shuffled with a seed, concatenated and split into blocks. ``schedule`` samples a block for
every output slot, and the slots are joined to the blocks on the block index. Until that join, a block is only a list
of word spans; text is extracted afterwards, for the sampled spans only.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, LongType, StringType

from newsloom.functions.keys import shuffle_key
from newsloom.llm.arrays import (
    FlatTexts,
    list_array,
    sizes_to_offsets,
    segment_ids,
    slice_batches,
    find_true_spans,
)
from newsloom.llm.documents import deduplicate_by_id, text_or_empty
from newsloom.llm.schedule import Schedule, capped_shares
from newsloom.operators.joins import join_by_id
from newsloom.operators.ordering import with_running_totals
from newsloom.session import get_parallelism, ship_package, stage_as_parquet
from newsloom.small_tables import collect_bounded

MAX_SOURCES = 100_000
SOURCE_WEIGHTS = (5, 2, 1)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_POSITION_COLUMNS = ("shard", "slot", "offset")

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def rotating_weights(sources: list[str | None]) -> list[float]:
    """Return the default weights, cycling through 5, 2 and 1."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42


@arrow_udf(LongType())
def _count_words(texts: pa.Array) -> pa.Array:
    counts = [np.empty(0, np.int64)]
    for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
        flat = FlatTexts(batch["text"])
        word_mask = flat.in_words()
        counts.append(flat.count(word_mask & ~np.roll(word_mask, 1)))
    return pa.array(np.concatenate(counts))


@arrow_udf(ArrayType(StringType()))
def _slice_word_spans(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Extract the text of each word span. A text's leading and trailing whitespace stays with its first and last word."""
    for batch in slice_batches(
        (
            pa.record_batch(list(columns), ["text", "firsts", "counts"])
            for columns in batches
        ),
        "text",
    ):
        flat = FlatTexts(batch["text"])
        n_spans = batch["firsts"].value_lengths().to_numpy()
        starts, ends = find_true_spans(flat.in_words())
        word_offsets = sizes_to_offsets(flat.count_at(starts))
        starts[word_offsets[:-1]], ends[word_offsets[1:] - 1] = (
            flat.offsets[:-1],
            flat.offsets[1:] - 1,
        )
        first_word = (
            word_offsets[segment_ids(n_spans)] + batch["firsts"].flatten().to_numpy()
        )
        last_word = first_word + batch["counts"].flatten().to_numpy() - 1
        yield list_array(
            flat.cut(starts[first_word], ends[last_word]).cast(pa.string()), n_spans
        )


@dataclass(frozen=True)
class Mix:
    """A sampled mix. Each row of ``pieces`` maps ``n_words`` words of ``doc_id``, starting at ``first_word``, to an
    ``offset`` in the block assigned to ``slot`` of ``shard``. ``epoch`` is the pass over the source it was sampled in.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self, blocks: DataFrame) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its word count in ``blocks`` (``taken``)."""
        piece_counts = blocks.select(inline("pieces")).select(
            "doc_id", _count_words("text").alias("n_words")
        )
        doc_counts = piece_counts.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        joined = join_by_id(self.sizes, doc_counts, "doc_id", "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def _with_texts(self, spans: DataFrame) -> DataFrame:
        """Return one row per ``span``, with its ``text`` and its document's other columns in the ``row`` struct."""
        docs = self.docs.select(
            "doc_id", struct("*").dropFields("text").alias("row"), text_or_empty()
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            collect_list(struct(*spans.columns)).alias("span")
        )
        texts = _slice_word_spans("text", "span.first_word", "span.n_words").alias(
            "text"
        )
        sliced = join_by_id(docs, spans_by_doc, "doc_id").select("row", "span", texts)
        return sliced.select("row", inline(arrays_zip("span", "text")))

    def blocks(self) -> DataFrame:
        """Return the training sequences: ``shard``, ``slot``, ``source``, ``tokens`` and ``pieces`` (doc_id, text)."""
        piece = struct("span.offset", "row.doc_id", "text")
        slots = self._with_texts(self.pieces).select(
            "span.shard", "span.slot", "row.source", piece.alias("piece")
        )
        grouped = slots.repartition("shard", "slot").groupBy("shard", "slot", "source")
        packed = grouped.agg(sort_array(collect_list("piece")).alias("pieces"))
        return packed.withColumn(
            "tokens",
            regexp_extract_all(array_join("pieces.text", " "), lit(WORD_PATTERN), 0),
        )

    def documents(self, as_drawn: bool = False) -> DataFrame:
        """Return the mix in the input schema, with one row per epoch and contiguous span sampled from a document.

        A document sampled in full keeps its exact text. ``n_chars`` is recomputed if present.
        ``as_drawn`` sorts the rows by the output position of their first word.
        """
        doc_window = Window.partitionBy("doc_id").orderBy("epoch", "first_word")
        # Gaps and islands: contiguous pieces have the same number of skipped words before them.
        skipped = col("first_word") + col("n_words") - F.sum("n_words").over(doc_window)
        islands = self.pieces.withColumn("skipped", skipped).groupBy(
            "doc_id", "epoch", "skipped"
        )
        position_aggs = [
            min_by(name, "first_word").alias(name) for name in _POSITION_COLUMNS
        ]
        spans = islands.agg(
            F.min("first_word").alias("first_word"),
            F.sum("n_words").alias("n_words"),
            *position_aggs,
        )
        overrides = {"text": col("text"), "n_chars": length("text").cast("bigint")}
        columns = [
            overrides.get(name, col("row")[name]).alias(name)
            for name in self.docs.columns
        ]
        rows = self._with_texts(spans)
        return (
            rows.orderBy(*[f"span.{name}" for name in _POSITION_COLUMNS])
            if as_drawn
            else rows
        ).select(*columns)


def _build_source_table(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> pa.Table:
    """Return each source's index, size and target, sorted by source name in code point order with null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = collect_bounded(totals, MAX_SOURCES, "sources").sort_by("source")
    names = sources["source"].to_pylist()
    n_words = sources["source_size"].to_numpy()
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if (
        len(source_weights) != len(names)
        or not (np.isfinite(source_weights) & (source_weights >= 0)).all()
    ):
        raise ValueError("Every source needs one finite weight that is not negative.")
    targets = capped_shares(
        settings.scale * n_words.sum(), source_weights, settings.max_epochs * n_words
    )
    return sources.append_column("source_no", [np.arange(len(names))]).append_column(
        "target", [targets]
    )


def _pack_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each document's word span in each block. Running totals are bucketed to avoid skew from large sources."""
    block_size = settings.block_words
    sort_key = shuffle_key("doc_id", settings.seed)
    bucket = shiftright(
        sort_key, 64 - (8 * get_parallelism(sizes.sparkSession)).bit_length()
    )
    non_empty = sizes.filter("size > 0").select(
        "doc_id", "source_no", "size", bucket.alias("stretch")
    )
    cumulative = with_running_totals(
        non_empty, ["source_no"], "stretch", [sort_key], {"end": col("size")}
    )
    exploded = cumulative.withColumn(
        "block",
        explode(
            expr(f"sequence((end - size) div {block_size}, (end - 1) div {block_size})")
        ),
    )
    doc_start = col("end") - col("size")
    block_start = col("block") * block_size
    span_start = greatest(doc_start, block_start)
    return exploded.select(
        "source_no",
        "block",
        "doc_id",
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("first_word"),
        (least("end", block_start + block_size) - span_start).alias("n_words"),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a mix of ``docs`` (doc_id, text, source) in which every source has exactly its target word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that takes all sources,
    in code point order with null last, and returns their weights. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. More than ``MAX_SOURCES`` sources
    raise an error. Sampling depends only on the rows and settings, not on row order or partitioning.

    A null source is treated as a regular source. Null and empty texts have no words and are never sampled; long texts
    span multiple blocks. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input yields an empty mix.
    Extra columns do not affect sampling, regardless of their names, and ``Mix.documents`` passes them through.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = deduplicate_by_id(docs)
    sizes = stage_as_parquet(
        docs.select("doc_id", "source", _count_words(text_or_empty()).alias("size")),
        "sizes",
    )
    sources = _build_source_table(sizes, weights, settings)
    source_lookup = broadcast(
        spark.createDataFrame(sources).withColumnRenamed("source", "name")
    )
    sizes = sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )

    quotas = np.rint(sources["target"].to_numpy()).astype(np.int64)
    n_words = sources["source_size"].to_numpy()
    slots = Schedule(
        n_words, quotas, settings.block_words, settings.shard_blocks, settings.seed
    ).slots(spark)
    sampled = (
        _pack_blocks(sizes, settings)
        .join(slots.hint("merge"), ["source_no", "block"])
        .filter("offset < room")
    )
    capped_n_words = least("n_words", col("room") - col("offset")).alias("n_words")
    return Mix(
        docs,
        sizes,
        sampled.select(
            "shard", "slot", "offset", "epoch", "doc_id", "first_word", capped_n_words
        ),
    )
