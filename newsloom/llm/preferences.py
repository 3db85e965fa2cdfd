"""Format conversation pairs for preference training, using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import (
    RANGE_ID_COLUMN,
    with_running_totals,
    with_range_ids,
)
from newsloom.session import checkpoint

TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")
_TEXT_COLUMNS = ("prompt", *_SIDES)
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening + role + separator + text + closing + spacing``.

    Defaults to ChatML. The loss mask covers the text and ``closing`` of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    spacing: str = "\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.separator))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = lit(self.closing + self.spacing)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn["text"], suffix)
            ),
            "",
        )

    def size(self, turns: Column) -> Column:
        """Return the length of the :meth:`render` output in code points."""
        overhead = len(self.opening + self.separator + self.closing + self.spacing)
        sizes = transform(
            turns, lambda turn: length(turn["role"]) + length(turn["text"]) + overhead
        )
        return aggregate(sizes, lit(0).cast("bigint"), lambda total, size: total + size)

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the :meth:`render` output as half-open spans of code point offsets."""

        def accumulate_spans(state: Column, turn: Column) -> Column:
            start = state["at"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.closing)
            appended = array_append(
                state["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                state["spans"]
            )
            return struct((end + len(self.spacing)).alias("at"), spans.alias("spans"))

        initial = struct(lit(0), array()).cast(
            "struct<at: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, accumulate_spans, lambda state: state["spans"])


def _normalize_turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        lit(side).alias("side"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _with_turn_chunks(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Add the chunk index ``stretch``, which increments every ``turns_per_row`` turns of each side.

    Most conversations fit in one chunk. Only longer ones are ranked, in parallel across range partitions.
    """
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_ids = checkpoint(
        turn_counts.filter(col("count") > turns_per_row).select("conv_id").distinct()
    )
    if not long_ids.count():
        return turns.withColumn("stretch", lit(0))
    short, long = (
        lookup_join(turns, long_ids, "conv_id", how, salt_by="turn")
        for how in ("left_anti", "left_semi")
    )
    partitioned = with_range_ids(long.distinct(), ["conv_id", "side", *_TURN_ORDER])
    ranked = with_running_totals(
        partitioned,
        ["conv_id", "side"],
        RANGE_ID_COLUMN,
        _TURN_ORDER,
        {"place": lit(1)},
    )
    chunk_index = floor((col("place") - 1) / turns_per_row).alias("stretch")
    return short.withColumn("stretch", lit(0)).unionByName(
        ranked.select(*turns.columns, chunk_index)
    )


def _sorted_turns(side: str) -> Column:
    """Collect one side's distinct turns in order, then drop the turn numbers so only role and text are compared."""
    side_turns = sort_array(
        collect_set(when(col("side") == side, struct(*_TURN_ORDER)))
    )
    return transform(
        side_turns, lambda turn: turn.dropFields("is_unnumbered", "turn")
    ).alias(side)


def _has_both_masks() -> Column:
    return (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each pair's longest common prefix of turns as ``prompt``, and the rest of each side as its completion.

    Both inputs have the join key ``conv_id``, plus ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``part``, ``n_prompt_turns``, ``prompt``, the completions ``chosen`` and ``rejected``, their loss spans
    ``chosen_mask`` and ``rejected_mask``, and ``trainable``, which is true if both masks are non-empty.

    Row size is bounded at ``turns_per_row`` turns per side. A longer pair is split into ``n_parts`` rows, whose texts
    start at ``prompt_offset``, ``chosen_offset`` and ``rejected_offset`` within the full texts. These partial rows
    are never ``trainable`` on their own; use :func:`merge_parts` to reassemble them.

    Identical rows are deduplicated, and ties on turn number are broken by role and text. A null turn sorts last, a
    null role becomes ``unknown`` and a null text becomes empty. Rows with a null ``conv_id`` are dropped. A side that
    is missing or has no turns after the prompt gets an empty completion. Empty inputs produce no rows. Long texts
    are not truncated. Extra columns are ignored, regardless of their names.
    """
    turns = _with_turn_chunks(
        _normalize_turns(chosen, "chosen").union(
            _normalize_turns(rejected, "rejected")
        ),
        turns_per_row,
    )
    chunks = turns.groupBy("conv_id", "stretch").agg(*map(_sorted_turns, _SIDES))
    turn_matches = array_append(
        zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    chunks = chunks.withColumn(
        "n_equal", array_position(turn_matches, False).cast("int") - 1
    )

    # Window over one narrow summary row per chunk, so a conversation's full text never lands in a single partition.
    pair_window = Window.partitionBy("conv_id")
    preceding = pair_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_stats = chunks.select(
        "conv_id",
        "stretch",
        col("n_equal").alias("n_prompt_turns"),
        (col("chosen") != col("rejected")).alias("differs"),
        template.size(F.slice("chosen", 1, col("n_equal"))).alias("prompt"),
        *[template.size(col(side)).alias(side) for side in _SIDES],
    )
    has_diverged = F.max("differs").over(preceding)
    prompt_cols = {
        name: when(has_diverged, 0).otherwise(col(name))
        for name in ("n_prompt_turns", "prompt")
    }
    sizes = {"prompt": col("prompt")} | {
        side: col(side) - col("prompt") for side in _SIDES
    }
    part_cols = {
        "part": count("*").over(preceding).cast("int"),
        "n_parts": count("*").over(pair_window).cast("int"),
    }
    part_cols |= {
        f"{name}_offset": zeroifnull(F.sum(size).over(preceding))
        for name, size in sizes.items()
    }
    part_metadata = (
        chunk_stats.withColumns(prompt_cols)
        .withColumns(part_cols)
        .drop("differs", *_TEXT_COLUMNS)
    )

    n_prompt_turns = col("n_prompt_turns")
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in _SIDES
    }
    parts = chunks.join(part_metadata.hint("merge"), ["conv_id", "stretch"]).select(
        "conv_id",
        *part_cols,
        n_prompt_turns,
        template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
        *[
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ],
        *[
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )
    return parts.withColumn("trainable", (col("n_parts") == 1) & _has_both_masks())


def merge_parts(parts: DataFrame) -> DataFrame:
    """Merge the output of :func:`format_preferences` into one row per pair, with complete texts and masks.

    Row size is unbounded here, so filter on ``n_parts`` first if a pair could be too long for a row or for the model.
    """

    def shift_mask(side: str) -> Column:
        def shift_span(span: Column) -> Column:
            return struct(
                *[
                    (span[bound] + col(f"{side}_offset")).alias(bound)
                    for bound in ("start", "end")
                ]
            )

        return transform(f"{side}_mask", shift_span).alias(f"{side}_mask")

    sorted_parts = sort_array(
        collect_list(struct("part", *_TEXT_COLUMNS, *map(shift_mask, _SIDES)))
    ).alias("parts")
    pairs = parts.groupBy("conv_id").agg(
        F.sum("n_prompt_turns").alias("n_prompt_turns"), sorted_parts
    )
    texts = {name: array_join(f"parts.{name}", "") for name in _TEXT_COLUMNS}
    masks = {f"{side}_mask": flatten(f"parts.{side}_mask") for side in _SIDES}
    return (
        pairs.withColumns(texts | masks)
        .drop("parts")
        .withColumn("trainable", _has_both_masks())
    )
