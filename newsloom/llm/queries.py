"""Predefined jobs over a directory of corpus tables. Each job is a function of ``(spark, data_dir)``.

A ``*_SQL`` constant next to a query is the DuckDB reference for its result, or for the part that needs no model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from newsloom.llm.decontamination import (
    LeakRules,
    find_overlaps,
    flag_documents,
    split_items,
)
from newsloom.llm.documents import CorpusTables
from newsloom.llm.line_runs import MAX_PHRASE_WORDS, MIN_RUN, delete_repeated_runs
from newsloom.llm.main_text import (
    KEEP_ALL,
    MAX_SEQUENCES,
    extract_main_text,
    fit_extractor,
    load_extractor,
    save_extractor,
)
from newsloom.llm.mixing import Weights, mix_sources, rotating_weights
from newsloom.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    tokenize_and_split,
    assign_sequences,
)
from newsloom.llm.page_layouts import generate_synthetic_pages
from newsloom.llm.preferences import ChatTemplate, format_preferences
from newsloom.llm.prefix_trie import NODE_STAT_COLUMNS, build_trie
from newsloom.llm.quality import (
    MAX_EXAMPLES,
    document_statistics,
    score_documents,
    fit_and_score_quality,
    load_quality_model,
)
from newsloom.llm.repeats import MIN_LENGTH, remove_duplicate_substrings
from newsloom.llm.secret_scan import (
    PLACEHOLDER,
    SHAPE_RULES,
    redact_secrets,
    scan_secrets,
)
from newsloom.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from newsloom.llm.spelling import (
    MIN_COUNT,
    MIN_LETTERS,
    count_words,
    group_variants,
    extract_word_occurrences,
)
from newsloom.llm.token_files import read_token_files, write_token_files
from newsloom.session import make_scratch_path
from newsloom.sources.store import Store


def benchmark_leaks(
    spark: SparkSession, data_dir: str, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag whether each document contains a benchmark item, with the metrics of its strongest match."""
    tables = CorpusTables(spark, data_dir)
    overlaps = find_overlaps(
        tables.spread("documents"), split_items(tables.read("benchmark")), rules
    )
    return flag_documents(tables.read("documents"), overlaps)


BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS gram
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM grams WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lines LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = MAX_EXAMPLES,
    threshold: float = 0.5,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the tree-based quality model.

    The model is loaded from ``store_dir`` if set. Otherwise it is trained on ``labels`` and published to ``output_dir``.
    """
    tables = CorpusTables(spark, data_dir)
    docs = tables.spread("documents")
    if store_dir:
        scored_df = score_documents(
            document_statistics(docs),
            load_quality_model(Store(spark, store_dir), version),
            threshold,
        )
    else:
        store = Store(spark, output_dir) if output_dir else None
        scored_df = fit_and_score_quality(
            docs, tables.read("labels"), threshold, max_examples, store
        )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "score")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's location, length and checksum."""
    tokens_dir = (
        f"{output_dir}/tokens" if output_dir else make_scratch_path(spark, "tokens")
    )
    write_token_files(
        CorpusTables(spark, data_dir).read("documents"), tokens_dir, tokenizer_path
    )
    return read_token_files(spark, tokens_dir, with_ids=False)


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of those matched by ``SHAPE_RULES``.

    The span of an assignment runs from its keyword to the end of its value.
    """
    shape_kinds = [rule.kind for rule in SHAPE_RULES]

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(
        CorpusTables(spark, data_dir).spread("documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in shape_kinds
        ],
        sha2(_format_spans(filter_spans_by_kind(*shape_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def without_secrets(
    spark: SparkSession, data_dir: str, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Return the documents with each secret reported by ``secret_spans`` replaced by a placeholder."""
    return redact_secrets(
        CorpusTables(spark, data_dir).spread("documents"), placeholder=placeholder
    )


def repeated_strings(
    spark: SparkSession,
    data_dir: str,
    min_length: int = MIN_LENGTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Remove long substrings found in earlier documents, and return removal counts and a digest of the remaining bytes.

    If ``output_dir`` is set, the remaining bytes and the removed spans are published there.
    """
    deduped_df = remove_duplicate_substrings(
        CorpusTables(spark, data_dir).read("documents"), min_length
    )
    if output_dir:
        deduped_df = (
            Store(spark, output_dir)
            .publish("datasets/without_repeats", {"documents": deduped_df})
            .table("documents")
        )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        aggregate(
            "spans",
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def preference_pairs(
    spark: SparkSession, data_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Pair ``conversations`` with ``rejected_conversations`` by id, as one prompt and two masked completions."""
    tables = CorpusTables(spark, data_dir)
    return format_preferences(
        tables.read("conversations"), tables.read("rejected_conversations"), template
    )


WITHOUT_REPEATED_RUNS_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), ahead AS (
    SELECT doc_id, number, list(core) OVER next AS cores, list(number) OVER next AS numbers,
           count(*) OVER (PARTITION BY doc_id) AS n_filled
    FROM lines WHERE core <> ''
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, n_filled, cores[1:n] AS run, numbers[1:n] AS numbers
    FROM ahead, range(1, 4) AS lengths(n) WHERE n <= len(cores)
), later AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS is_removed FROM later
    WHERE len(run) IN (3, n_filled) OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) > 50
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') END AS text,
       count(*) FILTER (core <> '') AS n_lines, count(is_removed) AS n_removed
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""


def repeated_lines(
    spark: SparkSession,
    data_dir: str,
    min_run: int = MIN_RUN,
    max_phrase_words: int = MAX_PHRASE_WORDS,
) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    docs = CorpusTables(spark, data_dir).spread("documents")
    return delete_repeated_runs(docs, min_run, max_phrase_words).drop("removed_lines")


def main_texts(
    spark: SparkSession,
    data_dir: str,
    max_sequences: int = MAX_SEQUENCES,
    output_dir: str | None = None,
    store_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Extract the article text of each page, dropping menus, ads, comments and markup.

    The model is loaded from ``store_dir`` if set. Otherwise it is trained on ``labelled_pages``, or on synthetic
    pages if that table is missing, and published to ``output_dir`` unless there was no usable training data.
    """
    tables = CorpusTables(spark, data_dir)
    if store_dir:
        model = load_extractor(Store(spark, store_dir), version)
    else:
        training_df = (
            tables.spread("labelled_pages")
            if tables.has("labelled_pages")
            else generate_synthetic_pages(spark)
        )
        model = fit_extractor(training_df, max_sequences)
        if output_dir and model is not KEEP_ALL:
            save_extractor(model, Store(spark, output_dir))
    return extract_main_text(tables.spread("pages"), model)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Weights = rotating_weights,
) -> DataFrame:
    """Mix the sources by weight, and count the words that each document contributes to the resulting blocks.

    If ``output_dir`` is set, the blocks are published there.
    """
    mix = mix_sources(CorpusTables(spark, data_dir).read("documents"), weights)
    blocks = mix.blocks()
    if output_dir:
        blocks = (
            Store(spark, output_dir)
            .publish("datasets/mix", {"blocks": blocks})
            .table("blocks")
        )
    return mix.usage(blocks)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        CorpusTables(spark, data_dir).spread("documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


# Expects a ``members`` table of all conv_ids, and a ``turns`` table whose turn numbers are unique per conversation.
TRIE_NODES_SQL = r"""
WITH steps AS (
    SELECT conv_id, row_number() OVER so_far AS depth, length(coalesce(text, '')) AS size,
           sha256(string_agg(sha256(coalesce(role, '')) || sha256(coalesce(text, '')), '') OVER so_far) AS node
    FROM turns WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST)
    UNION ALL SELECT conv_id, 0, 0, '' FROM members
), linked AS (
    SELECT *, lag(node) OVER own AS parent, lead(node) OVER own AS child
    FROM steps WINDOW own AS (PARTITION BY conv_id ORDER BY depth)
), nodes AS (
    SELECT node, parent, depth, size, min(conv_id) AS conv_id, count(*) AS n_convs, count(DISTINCT child) AS n_children,
           sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (child IS NULL), '')) AS ends
    FROM linked GROUP BY node, parent, depth, size
), subtrees AS (
    SELECT top.node, count(*) FILTER (n_children = 0) AS n_leaves, sum((n_convs - 1) * nodes.size)::BIGINT AS saved
    FROM nodes JOIN steps top ON top.conv_id = nodes.conv_id AND top.depth <= nodes.depth GROUP BY top.node
)
SELECT own.conv_id, own.depth, above.conv_id AS parent_conv_id, own.n_convs, own.n_children, n_leaves,
       saved AS saved_tokens, own.ends AS ends_sha256
FROM nodes own JOIN subtrees USING (node) LEFT JOIN nodes above ON above.node = own.parent
"""


def conversation_trie(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and the savings from storing it once.

    If ``output_dir`` is set, the nodes with their turns and each conversation's terminal node are published there.
    """
    conversations = CorpusTables(spark, data_dir).read("conversations")
    trie = build_trie(conversations)
    if output_dir:
        Store(spark, output_dir).publish(
            "datasets/trie",
            {"nodes": trie.with_turns(conversations), "ends": trie.ends},
        )
    return trie.with_end_digests().select(*NODE_STAT_COLUMNS, "ends_sha256")


WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
"""

# Expects an ``occurrences`` table with one row per word occurrence.
SPELLING_VARIANTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), cut AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), shortened AS (
    SELECT cut.word, rest AS other FROM cut JOIN words ON words.word = rest
), pairs AS (
    SELECT one.word, two.word AS other FROM cut one JOIN cut two USING (place, rest) WHERE one.word <> two.word
    UNION SELECT word, other FROM shortened UNION SELECT other, word FROM shortened
), best AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS most
    FROM pairs JOIN words ON words.word = other GROUP BY pairs.word
), forms AS (
    SELECT word, if(most >= 2 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), chains AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = chains.next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
"""


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Map each word to the much more frequent word it may be a misspelling of, and to the root of that correction chain."""
    occurrences = extract_word_occurrences(
        CorpusTables(spark, data_dir).spread("documents"), min_letters=min_letters
    )
    return group_variants(count_words(occurrences, min_letters, min_count))


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into sequences, and return each piece's sequence, offset and checksum.

    If ``output_dir`` is set, the sequences and their token ids are published there.
    """
    pieces = tokenize_and_split(
        CorpusTables(spark, data_dir).spread("documents"),
        capacity,
        tokenizer_path=tokenizer_path,
    )
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids"))
    assigned_df = assign_sequences(
        checksummed_df if output_dir else checksummed_df.drop("ids"), capacity
    )
    if output_dir:
        Store(spark, output_dir).publish(
            "datasets/packed", {"sequences": assemble_sequences(assigned_df)}
        )
    return assigned_df.drop("ids")
