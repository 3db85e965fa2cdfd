"""TF-IDF with smoothed inverse document frequencies and L2-normalised rows.

The vocabulary is a DataFrame rather than a model object, so it has no size limit.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    inline_outer,
    lit,
    log,
    map_from_arrays,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from newsloom.functions.batches import sliced_udf
from newsloom.functions.text import to_python_strings, terms
from newsloom.operators.joins import join_by_id, salted_join
from newsloom.operators.ordering import with_row_numbers, top_n_per_group
from newsloom.session import checkpoint
from newsloom.small_tables import get_broadcast_row_limit, collect_if_small

# Added to every document, so its frequency is the document count. Real terms are never empty, so it sorts first.
_DOCUMENT_COUNT_SENTINEL = ""


class FittedVocabulary(NamedTuple):
    """A ``term, term_id, doc_freq, idf`` table and the dimensions of the document-term matrix."""

    table: DataFrame
    n_documents: int
    n_terms: int


def fit_vocabulary(documents: DataFrame, text: str = "normalized") -> FittedVocabulary:
    """Build the vocabulary of all non-null texts in one pass. Term ids start at 0 and follow code-point order."""
    distinct_terms = array_union(terms(text), lit([_DOCUMENT_COUNT_SENTINEL]))
    occurrences = documents.select(distinct_terms.alias("terms")).select(
        explode_outer("terms").alias("term")
    )
    doc_freqs = (
        occurrences.filter(col("term").isNotNull())
        .groupBy("term")
        .agg(count("*").alias("doc_freq"))
    )
    indexed_terms, n_rows = with_row_numbers(doc_freqs, ["term"], "place")
    n_documents = (
        indexed_terms.filter(col("term") == _DOCUMENT_COUNT_SENTINEL).first()[
            "doc_freq"
        ]
        if n_rows
        else 0
    )
    table = indexed_terms.filter(col("term") != _DOCUMENT_COUNT_SENTINEL).select(
        "term",
        (col("place") - 1).alias("term_id"),
        "doc_freq",
        (log((1 + n_documents) / (1 + col("doc_freq"))) + 1).alias("idf"),
    )
    return FittedVocabulary(table, n_documents, max(n_rows - 1, 0))


class _VocabularyIndex:
    """Vocabulary rows with a term index that is built once per worker and reused across batches."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks()

    @cached_property
    def _positions(self) -> dict[str, int]:
        return {
            term: position
            for position, term in enumerate(to_python_strings(self.table["term"]))
        }

    def find(self, query_terms: pa.Array) -> pa.Array:
        """Return the row index of each term, or null if it is not in the table."""
        encoded = query_terms.dictionary_encode()
        positions = map(self._positions.get, to_python_strings(encoded.dictionary))
        return pa.array(positions, pa.int64()).take(encoded.indices)


class Vectorizer:
    """Compute TF-IDF features from a fixed vocabulary: a table with one row per ``term`` and its ``idf``.

    A vocabulary within the broadcast limit is applied map-side, with no shuffle. For a larger one, only
    the most frequent terms are broadcast. These cover nearly all occurrences, and the few remaining terms
    of each document are looked up with a join.
    """

    def __init__(self, vocabulary: DataFrame):
        self.vocabulary = vocabulary

    @cached_property
    def _shared(self) -> tuple[Broadcast, bool]:
        """The broadcast vocabulary index, and whether it covers the full vocabulary."""
        all_entries = collect_if_small(self.vocabulary)
        broadcast_entries = self._commonest() if all_entries is None else all_entries
        return (
            self.vocabulary.sparkSession.sparkContext.broadcast(
                _VocabularyIndex(broadcast_entries)
            ),
            all_entries is not None,
        )

    def _commonest(self) -> pa.Table:
        """Collect low-IDF entries within the broadcast limit. The cutoff only affects performance, so it can be approximate."""
        limit = get_broadcast_row_limit(self.vocabulary.sparkSession)
        quantile = min(limit / self.vocabulary.count(), 1.0) / 2
        while quantile:
            (idf_cutoff,) = self.vocabulary.approxQuantile(
                "idf", [quantile], max(quantile / 2, 1e-5)
            )
            if (
                frequent_entries := collect_if_small(
                    self.vocabulary.filter(col("idf") < idf_cutoff)
                )
            ) is not None:
                return frequent_entries
            quantile /= 4
        return self.vocabulary.limit(0).toArrow()

    def with_features(
        self,
        documents: DataFrame,
        id_col: str,
        fields: Sequence[str] = ("term",),
        text: str = "normalized",
        output_col: str = "features",
    ) -> DataFrame:
        """Add ``output_col``, an array with the vocabulary ``fields`` and TF-IDF ``weight`` of each distinct known term.

        Null texts and texts with no in-vocabulary terms get an empty array.
        """
        broadcast_index, is_complete = self._shared
        struct_fields = [
            StructField(name, self.vocabulary.schema[name].dataType) for name in fields
        ]
        features_type = ArrayType(
            StructType([*struct_fields, StructField("weight", DoubleType())])
        )

        def vectorize(term_lists: pa.Array) -> pa.Array:
            return _weigh(
                term_lists,
                broadcast_index.value.find(term_lists.flatten()),
                broadcast_index.value.table,
                fields,
            )

        def find_rare_terms(term_lists: pa.Array) -> pa.Array:
            flat_terms = term_lists.flatten()
            is_rare = broadcast_index.value.find(flat_terms).is_null()
            row_indices = pc.list_parent_indices(term_lists).filter(is_rare).to_numpy()
            return _to_list_array(
                flat_terms.filter(is_rare), row_indices, len(term_lists)
            )

        def vectorize_with_rare_terms(
            term_lists: pa.Array, joined_entries: pa.Array
        ) -> pa.Array:
            flat_terms = term_lists.flatten()
            common_vocab = broadcast_index.value.table
            rare_vocab = pa.Table.from_struct_array(joined_entries.flatten()).cast(
                common_vocab.schema
            )
            positions = pc.coalesce(
                broadcast_index.value.find(flat_terms),
                pc.add(pc.index_in(flat_terms, rare_vocab["term"]), len(common_vocab)),
            )
            return _weigh(
                term_lists,
                positions,
                pa.concat_tables([common_vocab, rare_vocab]),
                fields,
            )

        if is_complete:
            return documents.withColumn(
                output_col, sliced_udf(vectorize, features_type)(terms(text))
            )
        documents = checkpoint(documents)
        rare_terms = sliced_udf(find_rare_terms, "array<string>")(terms(text)).alias(
            "rare"
        )
        rare_occurrences = checkpoint(documents.select(id_col, rare_terms)).select(
            id_col, explode("rare").alias("term")
        )
        rare_entries = salted_join(
            rare_occurrences, self.vocabulary, "term", "inner", salt_by=id_col
        )
        entries_per_doc = rare_entries.groupBy(id_col).agg(
            collect_set(struct(*self.vocabulary.columns)).alias("fetched")
        )
        features = sliced_udf(vectorize_with_rare_terms, features_type)(
            terms(text), "fetched"
        )
        return (
            join_by_id(documents, entries_per_doc, id_col, "left")
            .withColumn(output_col, features)
            .drop("fetched")
        )


def _to_list_array(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Group ``values`` into one list per row. ``rows`` holds each value's row index and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def _weigh(
    term_lists: pa.Array, found: pa.Array, vocabulary: pa.Table, fields: Sequence[str]
) -> pa.Array:
    n_terms = max(vocabulary.num_rows, 1)
    parent_indices = (
        pc.list_parent_indices(term_lists).filter(found.is_valid()).to_numpy()
    )
    flat_indices, term_freqs = np.unique(
        parent_indices * n_terms + found.drop_null().to_numpy(), return_counts=True
    )
    row_indices, positions = np.divmod(flat_indices, n_terms)
    raw_weights = term_freqs * vocabulary["idf"].to_numpy()[positions]
    weights = (
        raw_weights
        / np.sqrt(np.bincount(row_indices, raw_weights * raw_weights))[row_indices]
    )
    columns = [vocabulary[name].combine_chunks().take(positions) for name in fields]
    return _to_list_array(
        pa.StructArray.from_arrays([*columns, weights], [*fields, "weight"]),
        row_indices,
        len(term_lists),
    )


def explode_features(features_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the sparse matrix in long format: one row per element of ``features``, along with ``keep_cols``."""
    # A non-outer explode would make Catalyst add a filter that computes the features a second time.
    return features_df.select(*keep_cols, inline_outer("features")).filter(
        col("weight").isNotNull()
    )


def find_distinctive_terms(
    features_df: DataFrame, classes: Sequence[str], n: int = 20
) -> DataFrame:
    """For each ``target`` in ``classes``, return the ``n`` terms whose mean weight most exceeds that in the other classes."""
    features_df = features_df.filter(col("target").isin(*classes))
    class_sizes = features_df.agg(
        *[count_if(col("target") == name) for name in classes]
    ).first()
    target_size = map_from_arrays(lit(list(classes)), lit(list(class_sizes)))[
        col("target")
    ]
    weight_sums = (
        explode_features(features_df, "target")
        .groupBy("target", "term")
        .agg(F.sum("weight").alias("own_sum"))
    )
    other_sum = F.sum("own_sum").over(Window.partitionBy("term")) - col("own_sum")
    mean_weights = weight_sums.select(
        "target",
        "term",
        (col("own_sum") / target_size).alias("mean_weight"),
        zeroifnull(try_divide(other_sum, sum(class_sizes) - target_size)).alias(
            "other_weight"
        ),
    )
    # Round so that floating-point summation error does not break ties between terms.
    weight_diff = F.round(col("mean_weight") - col("other_weight"), 9)
    return top_n_per_group(mean_weights, ["target"], [weight_diff.desc(), "term"], n)
