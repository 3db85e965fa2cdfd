"""Group spelling variants by mapping each word to its preferred form, a much more frequent word at edit distance 1.

The vocabulary is never collected on one node. It is sorted by letter-count vector and range-partitioned into many
small tries (see ``count_trie``), and each word is routed only to the tries with a leaf within its search budget.
"""

import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType

from newsloom.llm.arrays import ranges, find_runs, slice_batches
from newsloom.llm.count_trie import CountTrie, EncodedWords, reachable_vectors
from newsloom.llm.documents import select_id_and_text
from newsloom.operators.joins import join_by_id, salted_join
from newsloom.operators.ordering import (
    RANGE_ID_COLUMN,
    with_row_numbers,
    with_running_totals,
    with_range_ids,
)
from newsloom.session import checkpoint, get_parallelism, ship_package, stage_as_parquet
from newsloom.small_tables import collect_bounded

LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"
MIN_LETTERS = 5
MIN_COUNT = 3
MIN_FORM_FREQUENCY_RATIO = 2
LETTERS_PER_TRIE = 1 << 19

# Each trie's min and max vector is broadcast, so the trie count is capped. Past the cap, tries get larger instead.
_MAX_TRIES = 1 << 20
_ROUTED_SCHEMA = "trie int, is_guest boolean, word_id bigint, word string"


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but only equivalent for ASCII words."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(word) == octet_length(word), lower(word)).otherwise(translated)


def extract_word_occurrences(
    docs: DataFrame,
    letter_pattern: str = LETTER_PATTERN,
    min_letters: int = MIN_LETTERS,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters, with A-Z lowercased.

    Rows with null or duplicate ids are included, and long texts are not truncated. Null and empty texts produce no
    words. Other columns are ignored, regardless of name.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_letters},}}"), 0)
    occurrences = select_id_and_text(docs).select(
        "doc_id", explode(matches).alias("word")
    )
    return occurrences.withColumn("word", _lower_ascii(col("word")))


def count_words(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_letters`` and ``min_count``, with its occurrence count ``n``."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A separate filter on the length would be pushed below the aggregate and run on every occurrence.
    return counts.filter(
        when(col("n") >= min_count, length("word") >= min_letters).eqNullSafe(True)
    )


@arrow_udf(LongType())
def _vectorize_words(words: pa.Array) -> pa.Array:
    vectors = [
        EncodedWords(batch["word"]).vectors()
        for batch in slice_batches([pa.record_batch({"word": words})], "word")
    ]
    return pa.array(np.concatenate([np.empty(0, np.int64), *vectors]))


def _assign_home_tries(words: DataFrame, trie_letters: int) -> DataFrame:
    """Add each word's ``vector`` and assigned trie id (``home``). A leaf with many words may span several tries."""
    sort_keys = ["vector", "word_id"]
    word_size = length("word") + 1
    with_ranges = with_range_ids(
        checkpoint(
            words.select("word_id", "word", _vectorize_words("word").alias("vector"))
        ),
        sort_keys,
    )
    with_totals = with_running_totals(
        with_ranges, [], RANGE_ID_COLUMN, sort_keys, {"letters": word_size}
    )
    trie_size = greatest(lit(trie_letters), ceil(col("letters_total") / _MAX_TRIES))
    return checkpoint(
        with_totals.select(
            *sort_keys,
            "word",
            floor((col("letters") - word_size) / trie_size).alias("home"),
        )
    )


def _route_to_tries(
    words: pa.RecordBatch,
    trie_ids: np.ndarray,
    min_vectors: np.ndarray,
    max_vectors: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per word and trie whose vector range contains a leaf reachable from that word."""
    route_keys = []
    for rows, vectors in reachable_vectors(words["vector"].to_numpy()):
        first_trie = np.searchsorted(max_vectors, vectors)
        n_tries = np.searchsorted(min_vectors, vectors, side="right") - first_trie
        route_keys.append(
            np.repeat(rows, n_tries) * len(trie_ids) + ranges(first_trie, n_tries)
        )
    rows, trie_indices = np.divmod(np.unique(np.concatenate(route_keys)), len(trie_ids))
    routing_columns = {
        "trie": trie_indices.astype(np.int32),
        "is_guest": trie_ids[trie_indices] != words["home"].to_numpy()[rows],
    }
    return pa.record_batch(
        routing_columns | {name: words[name].take(rows) for name in ("word_id", "word")}
    )


def _search_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each trie from its assigned words, which sort first, then probe it with those and the ``is_guest`` rows."""
    chunks = (
        batch.slice(start, size)
        for batch in slice_batches(batches, "word")
        for start, size in zip(
            *find_runs(
                batch["trie"].to_numpy(),
                batch["is_guest"].to_numpy(zero_copy_only=False),
            )
        )
    )
    for (_, is_probe_only), probe_chunks in groupby(
        chunks, lambda chunk: (chunk["trie"][0].as_py(), chunk["is_guest"][0].as_py())
    ):
        if not is_probe_only:
            build_table = pa.Table.from_batches(probe_chunks)
            build_words = EncodedWords(build_table["word"])
            probe_chunks = build_table.to_batches()
            trie = CountTrie(build_words)
            vectors = build_words.vectors()
            word_ids = build_table["word_id"].to_numpy()
        for chunk in probe_chunks:
            probe_words = EncodedWords(chunk["word"])
            if pairs := list(trie.near_words(probe_words)):
                probe_rows, match_rows = np.hstack(pairs)
                probe_ids = chunk["word_id"].to_numpy()[probe_rows]
                match_ids = word_ids[match_rows]
                # Pairs with equal vectors match in both directions, so deduplicate them. Other pairs match only once.
                keep_mask = (probe_ids > match_ids) | (
                    probe_words.vectors()[probe_rows] != vectors[match_rows]
                )
                yield pa.record_batch(
                    {"word_id": probe_ids[keep_mask], "other_id": match_ids[keep_mask]}
                )


def find_one_edit_pairs(
    words: DataFrame, trie_letters: int = LETTERS_PER_TRIE
) -> DataFrame:
    """Return ``word_id`` and ``other_id`` once for each pair of words one insertion, deletion or substitution apart.

    ``word_id`` and ``word`` must each be unique in ``words``. A task holds about ``trie_letters`` letters at a time.
    """
    spark = words.sparkSession
    ship_package(spark)
    assigned = _assign_home_tries(words, trie_letters)
    trie_bounds = collect_bounded(
        assigned.groupBy("home").agg(F.min("vector"), F.max("vector")),
        _MAX_TRIES,
        "tries",
    )
    broadcast_bounds = spark.sparkContext.broadcast(
        [column.to_numpy() for column in trie_bounds.sort_by("home").columns]
    )
    routed = assigned.mapInArrow(
        lambda batches: (
            _route_to_tries(batch, *broadcast_bounds.value)
            for batch in slice_batches(batches, "word")
        ),
        _ROUTED_SCHEMA,
    )
    n_partitions = max(min(len(trie_bounds), 4 * get_parallelism(spark)), 1)
    partitioned = routed.repartitionById(n_partitions, "trie").sortWithinPartitions(
        "trie", "is_guest"
    )
    return partitioned.mapInArrow(_search_tries, "word_id bigint, other_id bigint")


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each word's ``root_id`` and ``root`` by pointer jumping, doubling the distance on each iteration."""
    while True:
        next_pointers = pointers.toDF("root_id", "next_id", "next")
        joined = stage_as_parquet(
            salted_join(pointers, next_pointers, "root_id", "left", salt_by="word_id"),
            "roots",
        )
        if joined.filter("next_id is not null").isEmpty():
            return pointers
        pointers = joined.selectExpr(
            "word_id",
            "coalesce(next_id, root_id) as root_id",
            "coalesce(next, root) as root",
        )


def group_variants(
    counts: DataFrame,
    form_ratio: float = MIN_FORM_FREQUENCY_RATIO,
    trie_letters: int = LETTERS_PER_TRIE,
) -> DataFrame:
    """Return each ``word`` and its count ``n`` with its ``form``, ``form_n``, ``root`` and neighbor count ``n_near``.

    A word's form is its most frequent neighbor at edit distance 1, with ties going to the word that sorts first,
    provided that neighbor is at least ``form_ratio`` times as frequent; otherwise it is null. Its root is the end of
    its chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed, and null words and those without a positive total are dropped. Words may be
    empty or of any length. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    if form_ratio <= 1:
        raise ValueError(
            "form_ratio must be above 1, or two words could be each other's form."
        )
    totals = counts.groupBy(make_valid_utf8("word").alias("word")).agg(
        F.sum("n").cast("bigint").alias("n")
    )
    vocabulary = stage_as_parquet(totals.filter("word is not null and n > 0"), "words")
    # Assign ids in this order so that a word's best neighbor is the one with the smallest id.
    words, _ = with_row_numbers(vocabulary, [desc("n"), "word"], "word_id")

    symmetric_pairs = find_one_edit_pairs(words, trie_letters).selectExpr(
        "stack(2, word_id, other_id, other_id, word_id) as (id, to)"
    )
    neighbor_stats = (
        symmetric_pairs.groupBy("id")
        .agg(count("*"), F.min("to"))
        .toDF("word_id", "n_near", "form_id")
    )
    best_neighbors = join_by_id(
        neighbor_stats, words.toDF("form", "form_n", "form_id"), "form_id"
    )
    meets_ratio = col("form_n") >= form_ratio * col("n")
    form_columns = {
        name: when(meets_ratio, col(name)) for name in ("form", "form_n", "form_id")
    }
    with_forms = stage_as_parquet(
        join_by_id(words, best_neighbors, "word_id", "left").withColumns(form_columns),
        "forms",
    )

    roots = _resolve_roots(
        with_forms.filter("form is not null").selectExpr(
            "word_id", "form_id as root_id", "form as root"
        )
    )
    return join_by_id(with_forms, roots, "word_id", "left").select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        "form_n",
    )
