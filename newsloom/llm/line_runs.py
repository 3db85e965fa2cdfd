"""Deduplicate runs of lines by winnowing (Schleimer et al., 2003), using only DataFrame functions.

The minimum of each window of ``min_run`` line hashes is a fingerprint, so identical runs of that length are
guaranteed to share one. Each occurrence is joined only to the first occurrence of its fingerprint, and the match is
extended in both directions. Extensions reach the next fingerprint, so they chain into complete runs. A window that
does not match the first occurrence can only duplicate another unmatched window; those few are compared directly.

A line can be a whole paragraph, so fewer lines also count as a run if they contain many words or an entire text.
Winnowing gives no guarantee for these short windows, so they are compared by their own hashes. The texts are read
once to hash their lines and again to remove the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsloom.llm.bloom import bloom_prefilter
from newsloom.llm.documents import deduplicate_by_id
from newsloom.operators.joins import join_by_id, salted_join
from newsloom.session import stage_as_parquet

MIN_RUN = 3
# Up to this many words, a few lines within a text (e.g. headings or greetings) may repeat without being duplicates.
MAX_PHRASE_WORDS = 50

_WHITE_SPACE = " \t\r\f\v"


def _with_lines(texts: DataFrame) -> DataFrame:
    """Add ``lines`` (all lines of the text) and ``filled`` (the indices of the non-blank lines)."""
    indices = transform(
        "lines", lambda line, i: when(btrim(line, lit(_WHITE_SPACE)) != "", i)
    )
    return texts.withColumn("lines", split("text", "\n")).withColumn(
        "filled", array_compact(indices)
    )


def _with_line_stats(texts: DataFrame, max_phrase_words: int) -> DataFrame:
    """Return the ``hashes`` and ``n_words`` of each document's trimmed, non-blank lines."""

    def compute_stats(line: Column) -> Column:
        # One word over the limit is enough to classify the line, so the rest is not split.
        words = split(line, f"[{_WHITE_SPACE}]+", max_phrase_words + 1)
        return struct(xxhash64(line).alias("hashes"), size(words).alias("n_words"))

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    lines = transform(array_remove(trimmed, ""), compute_stats)
    return texts.select("doc_id", lines.alias("lines")).select(
        "doc_id", "lines.hashes", "lines.n_words"
    )


def _rightmost_min_index(window: Column) -> Column:
    """Return the zero-based index of the rightmost minimum hash in a window."""
    return size(window) - array_position(reverse(window), array_min(window)).cast("int")


def _winnow_fingerprints(lines: DataFrame, min_run: int) -> DataFrame:
    """Return each fingerprint's position and hash, with the hashes ``before`` and ``after`` it, nearest first."""

    def select_position(start: Column) -> Column:
        return start + _rightmost_min_index(F.slice("hashes", start + 1, min_run))

    def build_fingerprint(position: Column) -> Column:
        n_before = least(position, lit(min_run - 1))
        return struct(
            position.alias("place"),
            get("hashes", position).alias("fingerprint"),
            reverse(F.slice("hashes", position - n_before + 1, n_before)).alias(
                "before"
            ),
            F.slice("hashes", position + 2, min_run - 1).alias("after"),
        )

    max_start = size("hashes") - min_run
    positions = array_distinct(
        transform(when(max_start >= 0, sequence(lit(0), max_start)), select_position)
    )
    return lines.select("doc_id", inline(transform(positions, build_fingerprint)))


def _find_duplicate_occurrences(df: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Return every occurrence of a key after the first, joined to that ``first`` row. Hot keys are salted."""
    first = F.min(struct("doc_id", "place", *extra_cols)).alias("first")
    first_rows = (
        df.groupBy(key).agg(first, F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    joined = salted_join(
        df.withColumn("row", F.hash("doc_id", "place")),
        first_rows,
        key,
        "inner",
        salt_by="row",
    )
    return joined.filter("doc_id != first.doc_id or place != first.place")


def _match_extension_length(side: str) -> Column:
    """Count the consecutive lines on one side of a fingerprint that match those at its first occurrence."""
    matches = zip_with(
        side, f"first.{side}", lambda left, right: left.eqNullSafe(right)
    )
    return array_position(array_append(matches, False), False).cast("int") - 1


def _find_repeated_windows(lines: DataFrame, min_run: int) -> DataFrame:
    """Return (doc_id, place) for every window of ``min_run`` lines that also starts at an earlier position."""
    fingerprints = stage_as_parquet(
        _winnow_fingerprints(lines, min_run), "fingerprints"
    )
    matches = _find_duplicate_occurrences(
        fingerprints, "fingerprint", "before", "after"
    ).select(
        "doc_id",
        "place",
        size("before").alias("n_before"),
        concat(reverse("before"), array("fingerprint"), "after").alias("context"),
        _match_extension_length("before").alias("back"),
        _match_extension_length("after").alias("forth"),
    )
    # Enumerate the windows that selected this fingerprint; ``lead`` is its offset within the window.
    lead, window = col("lead"), col("window")
    windows = (
        matches.withColumn("lead", explode(sequence(lit(0), "n_before")))
        .withColumn("window", F.slice("context", col("n_before") - lead + 1, min_run))
        .filter((size(window) == min_run) & (_rightmost_min_index(window) == lead))
    )
    is_matched = (lead <= col("back")) & (min_run - 1 - lead <= col("forth"))
    unmatched = when(~is_matched, xxhash64(window)).alias("unmatched")
    windows = stage_as_parquet(
        windows.select("doc_id", (col("place") - lead).alias("place"), unmatched),
        "windows",
    )
    hash_matches = _find_duplicate_occurrences(
        windows.filter("unmatched is not null"), "unmatched"
    )
    return (
        windows.filter("unmatched is null")
        .select("doc_id", "place")
        .union(hash_matches.select("doc_id", "place"))
    )


def _short_windows(lines: DataFrame, min_run: int, max_phrase_words: int) -> DataFrame:
    """Return the position, length, hash and ``is_run`` flag of candidate windows shorter than ``min_run`` lines.

    A window that is not a run is needed only as the first occurrence of a later document's entire text. A multi-line
    window is redundant if each of its lines is already a run on its own.
    """
    n_lines = size("hashes")

    def build_window(position: Column, length: Column) -> Column:
        word_counts = F.slice("n_words", position + 1, length)
        is_long = (
            aggregate(word_counts, lit(0), lambda total, count: total + count)
            > max_phrase_words
        )
        window = struct(
            position.alias("place"),
            length.alias("length"),
            xxhash64(F.slice("hashes", position + 1, length)).alias("window"),
            (is_long | (length == n_lines)).alias("is_run"),
        )
        return when(
            (length == 1) | (array_min(word_counts) <= max_phrase_words), window
        )

    def windows_at(_: Column, position: Column) -> Column:
        lengths = sequence(lit(1), least(lit(min_run - 1), n_lines - position))
        return transform(lengths, lambda length: build_window(position, length))

    windows = lines.select(
        "doc_id", inline(flatten(transform("hashes", windows_at)))
    ).dropna(subset="place")
    short_doc_hashes = lines.filter(n_lines.between(1, min_run - 1)).select(
        xxhash64("hashes").alias("window")
    )
    return bloom_prefilter(windows, short_doc_hashes, "window", unless=col("is_run"))


def _find_repeated_runs(
    texts: DataFrame, min_run: int, max_phrase_words: int
) -> DataFrame:
    """Return (doc_id, place, length) for runs of up to ``min_run`` lines that together cover all repeated runs."""
    lines = stage_as_parquet(_with_line_stats(texts, max_phrase_words), "lines")
    full_runs = _find_repeated_windows(lines, min_run).withColumn(
        "length", lit(min_run)
    )
    if min_run == 1:
        return full_runs
    windows = stage_as_parquet(
        _short_windows(lines, min_run, max_phrase_words), "short-windows"
    )
    short_runs = (
        _find_duplicate_occurrences(windows, "window")
        .filter("is_run")
        .select("doc_id", "place", "length")
    )
    return full_runs.union(stage_as_parquet(short_runs, "short-runs"))


def delete_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN, max_phrase_words: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Delete every run of lines that also starts earlier in the corpus.

    A run has at least ``min_run`` lines, more than ``max_phrase_words`` words, or all lines of its document.
    Occurrences are ordered by ``doc_id`` and then by line position, and runs are detected on the original input.
    Lines are trimmed and compared by 64-bit hash. Blank lines are preserved and neither count towards nor break a
    run. Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines`` (non-blank input lines),
    ``n_removed``, and ``removed_lines`` (zero-based line numbers).

    A null text stays null and has no lines, and long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    if min_run < 1 or max_phrase_words < 0:
        raise ValueError("min_run must be at least 1, and max_phrase_words at least 0.")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    covered = flatten(collect_list(sequence("place", col("place") + col("length") - 1)))
    positions = sort_array(array_distinct(covered)).alias("places")
    duplicates = (
        _find_repeated_runs(texts, min_run, max_phrase_words)
        .groupBy("doc_id")
        .agg(positions)
    )

    removed_indices = transform(
        coalesce("places", array()), lambda position: get("filled", position)
    )
    marked = _with_lines(join_by_id(texts, duplicates, "doc_id", "left")).withColumn(
        "removed_lines", removed_indices
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed_lines")
    deduplicated_text = array_join(
        transform(kept_indices, lambda i: get("lines", i)), "\n"
    )
    return marked.select(
        "doc_id",
        when(col("places").isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size("filled"), lit(0)).cast("bigint").alias("n_lines"),
        size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )
