"""Exact-text deduplication of articles and matching against manual labels.

Manual labels have no article id, so rows are matched on the title or the full body. The join key is a digest of
that text, which keeps keys at 32 bytes and makes the joins null-safe. A single placeholder body or bulletin
title can heavily skew the corpus, so every join here has one side that is unique per key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, xxhash64

from newsloom.functions.keys import digest
from newsloom.operators.joins import join_by_id, lookup_join
from newsloom.operators.ordering import first_row_per_key
from newsloom.session import checkpoint
from newsloom.small_tables import fits_broadcast

_TEXT_KEY_COLUMN = "_text_key"


def _with_text_key(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn(_TEXT_KEY_COLUMN, digest(text_col))


def _join_labels(
    articles_df: DataFrame,
    labels_df: DataFrame,
    text_col: str,
    how: str,
    *label_cols: str
) -> DataFrame:
    """Join each article to the first manual label with the same ``text_col`` value.

    The label side provides ``label_id``, ``label_cols`` and ``n_labels``, the number of labels with that text.
    """
    keyed_labels_df = _with_text_key(labels_df, text_col).select(
        _TEXT_KEY_COLUMN, "label_id", *label_cols, lit(1).alias("n_labels")
    )
    first_labels_df = first_row_per_key(
        keyed_labels_df, [_TEXT_KEY_COLUMN], "label_id", ["n_labels"]
    )
    is_small = fits_broadcast(labels_df.select(*label_cols))
    return lookup_join(
        _with_text_key(articles_df, text_col),
        first_labels_df,
        _TEXT_KEY_COLUMN,
        how,
        salt_by="doc_id",
        is_small=is_small,
    )


def deduplicate_by_text(
    df: DataFrame, id_col: str, text_col: str = "content"
) -> DataFrame:
    """Deduplicate on ``text_col``, keeping the row with the smallest id and adding the group size as ``n_copies``."""
    # Group by the hash first so that most comparisons are numeric and full texts are rarely compared.
    hashed_df = df.withColumns({"_hash": xxhash64(text_col), "n_copies": lit(1)})
    return first_row_per_key(hashed_df, ["_hash", text_col], id_col, ["n_copies"]).drop(
        "_hash"
    )


def exclude_labelled(
    articles_df: DataFrame, labels_df: DataFrame, text_col: str
) -> DataFrame:
    """Return the articles whose ``text_col`` (title or content) does not match any manual label."""
    return _join_labels(articles_df, labels_df, text_col, "left_anti").drop(
        _TEXT_KEY_COLUMN
    )


def mark_training(
    articles_df: DataFrame, labels_df: DataFrame, text_col: str = "title"
) -> DataFrame:
    """Add an ``is_training`` flag that is true for the articles :func:`exclude_labelled` keeps."""
    joined_df = _join_labels(articles_df, labels_df, text_col, "left")
    return joined_df.select(
        *articles_df.columns, col("n_labels").isNull().alias("is_training")
    )


def find_labelled_overlap(
    articles_df: DataFrame, vectors_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return ``side, row_id, title`` for the embedded articles and manual labels whose body appears on both sides."""
    labelled_df = _join_labels(articles_df, labels_df, "content", "left_semi").select(
        "doc_id", "title", _TEXT_KEY_COLUMN
    )
    matched_articles_df = checkpoint(
        join_by_id(labelled_df, vectors_df.select("doc_id"), "doc_id")
    )
    shared_keys_df = matched_articles_df.select(_TEXT_KEY_COLUMN).distinct()
    matched_labels_df = lookup_join(
        _with_text_key(labels_df, "content"),
        shared_keys_df,
        _TEXT_KEY_COLUMN,
        "left_semi",
        salt_by="label_id",
    )

    def select_side(df: DataFrame, side: str, id_col: str) -> DataFrame:
        return df.select(lit(side).alias("side"), col(id_col).alias("row_id"), "title")

    return select_side(matched_articles_df, "article", "doc_id").unionByName(
        select_side(matched_labels_df, "label", "label_id")
    )


def attach_labels(
    articles_df: DataFrame,
    vectors_df: DataFrame,
    labels_df: DataFrame,
    resolve_vectors: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id, label_id, target`` for the first embedded article and first label of each labelled body.

    ``vectors_df`` may have any number of rows per ``doc_id``. It is filtered to labelled articles and passed to
    ``resolve_vectors``, which must return one row per embedded article. Any other columns it returns are kept.
    """
    labelled_df = _join_labels(
        articles_df.select("doc_id", "content"), labels_df, "content", "inner", "target"
    )
    labelled_df = checkpoint(labelled_df.select("doc_id", "label_id", "target"))
    labelled_vectors_df = lookup_join(
        vectors_df,
        labelled_df.select("doc_id"),
        "doc_id",
        "left_semi",
        salt_by="doc_id",
    )
    return first_row_per_key(
        join_by_id(labelled_df, resolve_vectors(labelled_vectors_df), "doc_id"),
        ["label_id"],
        "doc_id",
    )


def alignment_audit(
    articles_df: DataFrame, vectors_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return a single-row summary that reconciles per-body row counts between embedded articles and manual labels."""
    embedded_df = join_by_id(
        _with_text_key(articles_df, "content"), vectors_df.select("doc_id"), "doc_id"
    )
    left_df = embedded_df.select(_TEXT_KEY_COLUMN, lit(True).alias("is_left"))
    right_df = _with_text_key(labels_df, "content").select(
        _TEXT_KEY_COLUMN, lit(False).alias("is_left")
    )
    body_counts_df = (
        left_df.unionByName(right_df)
        .groupBy(_TEXT_KEY_COLUMN)
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
    )
    n_left = col("n_left")
    n_right = col("n_right")
    return body_counts_df.agg(
        count_if((n_left > 0) & (n_right > 0)).alias("matched"),
        count_if(n_right == 0).alias("left_only"),
        count_if(n_left == 0).alias("right_only"),
        count_if((n_left > 0) & (n_right > 0) & (n_left != n_right)).alias("uneven"),
        (count_if(n_left != n_right) == 0).alias("aligned"),
    )


def find_training_leakage(training_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the training articles whose body is labelled, with the first matching label and the match count."""
    leaked_df = _join_labels(
        training_df,
        labels_df.withColumnRenamed("title", "label_title"),
        "content",
        "inner",
        "label_title",
    )
    return leaked_df.select("doc_id", "title", "label_id", "label_title", "n_labels")
