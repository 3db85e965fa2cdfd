"""Score document quality with two heuristic rules and a boosted tree model over text statistics.

Words are delimited by ASCII whitespace. Within a text, words and lines are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, greatest, lit, struct

from newsloom.functions.keys import shuffle_key
from newsloom.llm.arrays import (
    LINE_FEED,
    FlatTexts,
    ngram_hashes,
    segment_ids,
    find_runs,
    mix64,
    slice_batches,
    find_true_spans,
)
from newsloom.llm.documents import select_id_and_text
from newsloom.llm.trees import FlatForest, TreeSettings, fit_forest
from newsloom.operators.joins import join_by_id
from newsloom.session import ship_package, stage_as_parquet
from newsloom.sources.store import Store, Version

MODEL_NAME = "corpus_models/quality"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
)

# Model features as (numerator, denominator, monotonic constraint on the score).
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 1),
)

_REPEAT_WINDOW = 3
_SAMPLE_SEED = 42


def _copies(hashes: np.ndarray, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash and the indices of all duplicated hashes, comparing within each text."""
    keys = hashes + mix64(text_ids)
    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    return order[run_starts], order[np.repeat(run_lengths > 1, run_lengths)]


def _count(texts: FlatTexts) -> dict[str, np.ndarray]:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts.sizes))

    word_mask = texts.in_words()
    starts, ends = find_true_spans(word_mask)
    n_words = texts.count_at(starts)
    word_hashes = texts.hashes(starts, ends)
    word_text_ids = segment_ids(n_words)
    distinct_words, _ = _copies(word_hashes, word_text_ids)

    ngram_starts = np.flatnonzero(
        word_text_ids[: 1 - _REPEAT_WINDOW] == word_text_ids[_REPEAT_WINDOW - 1 :]
    )
    _, repeated_ngrams = _copies(
        ngram_hashes(word_hashes, _REPEAT_WINDOW)[ngram_starts],
        word_text_ids[ngram_starts],
    )
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[ngram_starts[repeated_ngrams, None] + np.arange(_REPEAT_WINDOW)] = True

    line_ends = np.flatnonzero(texts.data == LINE_FEED)
    has_word = np.diff(np.searchsorted(starts, line_ends), prepend=0) > 0
    line_starts = np.append(0, line_ends[:-1] + 1)[has_word]
    line_ends = line_ends[has_word]
    n_lines = texts.count_at(line_starts)
    line_text_ids = segment_ids(n_lines)
    distinct_lines, _ = _copies(texts.hashes(line_starts, line_ends), line_text_ids)
    return {
        "n_words": n_words,
        "word_chars": texts.count(word_mask & ~texts.between("\x80", "\xbf")),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_dup_lines": n_lines - count_per_text(line_text_ids[distinct_lines]),
        "n_repeat_words": count_per_text(word_text_ids[is_repeated]),
        "n_lines": n_lines,
        "n_distinct_words": count_per_text(word_text_ids[distinct_words]),
        "n_short_words": count_per_text(word_text_ids[ends - starts <= 3]),
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_digits": texts.count(texts.between("0", "9")),
        "n_stops": texts.count(texts.among(".,;:?")),
        "n_exclamations": texts.count(texts.among("!")),
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNT_COLUMNS`` computed over each row's full text. Null texts get zero counts.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by any trigram that occurs more than once in the text.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_count(FlatTexts(batch["text"]))}
            )

    ship_package(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        compute_counts,
        ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS)),
    )


def _feature_vector() -> Column:
    return array(
        *[
            col(count) / (greatest(denom, lit(1)) if denom else 1)
            for count, denom, _ in FEATURES
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: TreeSettings = TreeSettings(),
) -> FlatForest:
    """Fit the model on at most ``max_examples`` labelled documents, sampled deterministically by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values are ignored, and conflicting
    labels resolve to bad. Rows are deduplicated by ``doc_id``, keeping the one with the greatest counts, so
    duplicates cannot dominate the sample.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    deduped = (
        statistics.groupBy("doc_id")
        .agg(F.max(struct(*COUNT_COLUMNS)).alias("counts"))
        .select("doc_id", "counts.*")
    )
    examples = (
        join_by_id(deduped, valid_labels, "doc_id")
        .orderBy(shuffle_key("doc_id", _SAMPLE_SEED))
        .limit(max_examples)
    )
    sample = examples.select(_feature_vector().alias("features"), "quality").toArrow()
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["quality"].to_numpy(),
        constraints,
        settings,
    )


def save_quality_model(model: FlatForest, store: Store) -> Version:
    """Publish the model and its feature definitions as a new version."""
    nodes = {
        name: values.tolist() for name, values in vars(model).items() if name != "depth"
    }
    return store.publish(
        MODEL_NAME, facts={"features": FEATURES, "depth": model.depth, "nodes": nodes}
    )


def load_quality_model(store: Store, version: int | None = None) -> FlatForest:
    """The latest published trees, or those of one version. Trees that test other features are an error."""
    stored = store.load(MODEL_NAME, version)
    if tuple(map(tuple, stored.facts["features"])) != FEATURES:
        raise ValueError(
            f"{stored.folder} was trained on other features; train it again."
        )
    nodes = {name: np.array(values) for name, values in stored.facts["nodes"].items()}
    return FlatForest(**nodes, depth=stored.facts["depth"])


def score_documents(
    statistics: DataFrame, model: FlatForest, threshold: float = 0.5
) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), the model ``score`` and the ``kept`` flag to the statistics."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = statistics.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        score(_feature_vector()).alias("score"),
    )
    return scored.withColumn("kept", ~col("base_failed") & (col("score") >= threshold))


def fit_and_score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
    store: Store | None = None,
) -> DataFrame:
    """Compute statistics once, fit the model on the labelled documents, and run :func:`score_documents` on all rows.

    The model is saved to ``store`` if one is given. Rows are scored independently, so null and duplicate ids pass
    through. Null and empty texts fail the base rules, and long texts are not truncated. The threshold is inclusive.
    Without usable labels every score is 0.5, so only the base rules apply at the default threshold. Empty input
    produces no rows. Extra columns are ignored, regardless of their names.
    """
    statistics = stage_as_parquet(document_statistics(docs), "statistics")
    model = fit_quality_model(statistics, labels, max_examples)
    if store:
        save_quality_model(model, store)
    return score_documents(statistics, model, threshold)
