"""Class label counts, label encoding, and pseudo-labelling from high-confidence predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    format_string,
    raise_error,
    when,
)

from newsloom.categories import CLASSES
from newsloom.functions.scores import confidence, argmax_class
from newsloom.functions.text import has_text
from newsloom.operators.joins import lookup_join
from newsloom.operators.ordering import with_row_numbers


def has_known_class(classes: Sequence[str] = CLASSES) -> Column:
    """Return whether ``target`` exactly matches one of the class names."""
    return col("target").isNotNull() & col("target").isin(*classes)


def is_usable_example(classes: Sequence[str] = CLASSES) -> Column:
    """Return whether a manually labelled row is valid for training or evaluation."""
    return has_text() & has_known_class(classes)


def count_skipped_labels(
    labels_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return a single row counting usable examples and labels skipped for missing text or an unknown class."""
    return labels_df.agg(
        count_if(is_usable_example(classes)).alias("n_examples"),
        count_if(~has_text()).alias("n_without_text"),
        count_if(has_text() & ~has_known_class(classes)).alias("n_unknown_class"),
    )


def count_by_class(df: DataFrame) -> DataFrame:
    """Return ``target, n_rows, place``: the row count of each non-null target and its rank by descending count."""
    counts_df = (
        df.filter(col("target").isNotNull())
        .groupBy("target")
        .agg(count("*").alias("n_rows"))
    )
    ranked_df, _ = with_row_numbers(counts_df, [desc("n_rows"), "target"], "place")
    return ranked_df.withColumn("place", (col("place") + 1).cast("int"))


def select_confident_labels(
    scored_df: DataFrame, threshold: float, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Keep rows whose top probability meets the threshold, storing it in ``probability`` and its class in ``target``."""
    confident_df = scored_df.filter(confidence("probability") >= threshold)
    target = argmax_class("probability", classes)
    return confident_df.withColumns(
        {"target": target, "probability": confidence("probability")}
    )


@dataclass(frozen=True)
class LabelCodes:
    """Maps class names to consecutive integer codes in code-point order. ``table`` has columns ``target, code``."""

    table: DataFrame
    n_codes: int

    @classmethod
    def fit(cls, df: DataFrame) -> "LabelCodes":
        """Assign a code to each distinct non-null value of ``target``."""
        classes_df = df.select("target").filter(col("target").isNotNull()).distinct()
        indexed_df, n_codes = with_row_numbers(classes_df, ["target"], "code")
        return cls(indexed_df.withColumn("code", col("code").cast("int")), n_codes)

    def encode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the ``code`` for each ``target``. Nulls are preserved, and an unseen class name fails the job."""
        return self._translate(df, id_col, "target", "code")

    def decode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the ``target`` for each ``code``. Nulls are preserved, and an unseen code fails the job."""
        return self._translate(df, id_col, "code", "target")

    def _translate(
        self, df: DataFrame, id_col: str, input_col: str, output_col: str
    ) -> DataFrame:
        joined_df = lookup_join(df, self.table, input_col, "left", salt_by=id_col)
        is_unseen = col(input_col).isNotNull() & col(output_col).isNull()
        unseen_error = raise_error(
            format_string(f"Unseen {input_col}: '%s'", input_col)
        )
        return joined_df.select(
            *df.columns,
            when(is_unseen, unseen_error).otherwise(col(output_col)).alias(output_col),
        )
