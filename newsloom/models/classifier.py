"""A text classifier made of a fixed TF-IDF vocabulary and boosted trees, both stored as tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, count, inline, to_json

from newsloom.categories import CLASSES
from newsloom.functions.scores import class_code
from newsloom.functions.text import combined, has_text
from newsloom.functions.vectors import from_matrix
from newsloom.models.boosting import BoostingSettings, fit_trees
from newsloom.models.forest import Forest, Node, SparseColumns, Tree, softmax
from newsloom.operators.columns import with_expensive_column
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.ordering import with_row_numbers
from newsloom.operators.tfidf import Vectorizer
from newsloom.small_tables import collect_bounded, create_local_dataframe
from newsloom.sources.store import NotPublishedError, Store, Version
from newsloom.sources.tables import TABLES

# Fields required on each training feature in addition to its weight.
TRAINING_FIELDS = ("term", "term_id", "doc_freq")
# Confidence required to assign a class to an article.
CLASSIFY_THRESHOLD = 0.7

_MAX_TREES = 50_000
# Limit on rows times trees per batch, so that the working arrays fit in the CPU cache.
_TRAVERSALS_PER_BATCH = 250_000


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """``trees`` has one row per tree: ``tree_id``, ``class_code`` and ``nodes``, which reference terms by text."""

    vectorizer: Vectorizer
    trees: DataFrame
    classes: Sequence[str] = CLASSES

    @classmethod
    def train(
        cls,
        examples_df: DataFrame,
        row_id: str,
        vectorizer: Vectorizer,
        settings: BoostingSettings,
        classes: Sequence[str] = CLASSES,
        store: Store | None = None,
    ) -> "TextClassifier":
        """Train on checkpointed rows with a ``target`` and ``features`` that include ``TRAINING_FIELDS``.

        If ``store`` is given, an interrupted fit resumes from its latest snapshot.
        """
        spark = examples_df.sparkSession
        labeled_df = examples_df.withColumn("label", class_code("target", classes))
        trees = fit_trees(labeled_df, row_id, len(classes), settings, store)
        # Bounded by the number of tree nodes, so small enough to broadcast and collect.
        used_ids = {node.term for tree in trees for node in tree.nodes} - {None}
        used_ids_df = create_local_dataframe(
            spark, ({"term_id": term_id} for term_id in used_ids), "term_id bigint"
        )
        terms_by_id = dict(
            vectorizer.vocabulary.join(broadcast(used_ids_df), "term_id")
            .select("term_id", "term")
            .collect()
        )
        rows = (
            {
                "tree_id": tree_id,
                "class_code": tree.class_code,
                "nodes": [
                    {**vars(node), "term": terms_by_id.get(node.term)}
                    for node in tree.nodes
                ],
            }
            for tree_id, tree in enumerate(trees)
        )
        return cls(
            vectorizer,
            create_local_dataframe(spark, rows, TABLES["model_trees"].schema),
            classes,
        )

    @property
    def source_tables(self) -> list[DataFrame]:
        """The tables that determine this classifier's predictions."""
        return [self.vectorizer.vocabulary, self.trees]

    def save(self, store: Store, name: str, settings: Mapping | None = None) -> Version:
        """Publish the vocabulary, trees, class names (in code order) and training settings as one version."""
        tables = {
            "vocabulary": self.vectorizer.vocabulary,
            "trees": self.trees.coalesce(1),
        }
        return store.publish(
            f"models/{name}",
            tables,
            {"classes": list(self.classes), "settings": settings},
        )

    @classmethod
    def load(
        cls, store: Store, name: str, version_number: int | None = None
    ) -> "TextClassifier":
        """Load a published classifier by version number, defaulting to the latest."""
        return cls.from_version(store.load(f"models/{name}", version_number))

    @classmethod
    def from_version(cls, version: Version) -> "TextClassifier":
        """Build a classifier from a version published by :meth:`save`."""
        return cls(
            Vectorizer(version.table("vocabulary")),
            version.table("trees"),
            tuple(version.facts["classes"]),
        )

    def require_complete(self) -> None:
        """Raise if the vocabulary or the trees are empty, since every text would then get the same score."""
        if self.vectorizer.vocabulary.isEmpty():
            raise NotPublishedError("The classifier has no vocabulary.")
        if self.trees.isEmpty():
            raise NotPublishedError("The classifier has no trees.")

    @cached_property
    def _shared(self) -> Broadcast:
        return broadcast_forest(self.trees)

    def probabilities(self, features: Column | str = "features") -> Column:
        """Return class probabilities, in code order, for an array of ``term`` and ``weight`` structs."""
        return predict_probabilities(self._shared, len(self.classes), features)

    def score(self, normalized_df: DataFrame, row_id: str) -> DataFrame:
        """Add a ``probability`` column to rows with ``normalized`` text."""
        features_df = self.vectorizer.with_features(normalized_df, row_id)
        return with_expensive_column(
            features_df, "probability", self.probabilities()
        ).drop("features")

    def score_articles(
        self, articles_df: DataFrame, lexicon: Lexicon, row_id: str = "doc_id"
    ) -> DataFrame:
        """Filter to articles with a title and a body, and add a ``probability`` column.

        No shuffle is needed as long as the lexicon and the vocabulary are within the broadcast limit.
        """
        normalized_df = lexicon.with_normalized(
            articles_df.filter(has_text()), row_id, combined()
        )
        return self.score(normalized_df, row_id).drop("normalized")


def broadcast_forest(trees_df: DataFrame) -> Broadcast:
    """Broadcast the trees as a forest with integer-encoded terms, along with the terms in index order."""
    term_indices: dict[str | int, int] = {}

    def parse_node(fields: dict) -> Node:
        if fields.get("term") is not None:
            fields["term"] = term_indices.setdefault(fields["term"], len(term_indices))
        return Node(**fields)

    # Python deserializes many small nodes much faster from JSON than from Arrow structs.
    json_df = trees_df.withColumn("nodes", to_json("nodes"))
    rows = collect_bounded(json_df, _MAX_TREES, "trees").sort_by("tree_id").to_pylist()
    forest = Forest(
        [
            Tree(row["class_code"], json.loads(row["nodes"], object_hook=parse_node))
            for row in rows
        ]
    )
    return trees_df.sparkSession.sparkContext.broadcast(
        (forest, pa.array(list(term_indices)))
    )


def predict_probabilities(
    forest_broadcast: Broadcast, n_classes: int, features: Column | str
) -> Column:
    """Predict class probabilities for an array of ``term`` and ``weight``, using a :func:`broadcast_forest` result."""

    def probabilities(feature_lists: pa.Array) -> pa.Array:
        forest, split_terms = forest_broadcast.value
        margins = np.zeros((n_classes, len(feature_lists)))
        batch_size = max(_TRAVERSALS_PER_BATCH // max(len(forest.roots), 1), 1)
        for start in range(0, len(feature_lists), batch_size):
            leaves = forest.leaves(
                _to_sparse_columns(feature_lists.slice(start, batch_size), split_terms)
            )
            margins[:, start : start + batch_size] = forest.add_margins(
                margins[:, start : start + batch_size], leaves
            )
        return from_matrix(softmax(margins).T)

    return arrow_udf(probabilities, "array<double>")(features)


def _to_sparse_columns(feature_lists: pa.Array, split_terms: pa.Array) -> SparseColumns:
    """Build a sparse matrix of the features used in splits, encoding each term as its index in ``split_terms``."""
    features = feature_lists.flatten()
    raw_terms = features.field("term")
    terms = (
        pc.index_in(raw_terms, value_set=split_terms.cast(raw_terms.type))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.repeat(
        np.arange(len(feature_lists)), feature_lists.value_lengths().fill_null(0)
    )
    used_indices = np.flatnonzero(terms >= 0)
    order = used_indices[np.argsort(terms[used_indices])]
    return SparseColumns(
        len(feature_lists),
        terms[order],
        rows[order],
        features.field("weight").to_numpy()[order],
    )


def term_importance(trees_df: DataFrame) -> DataFrame:
    """Rank the split terms by descending mean gain, returning ``term, n_splits, mean_gain, importance, place``."""
    splits_df = trees_df.select(inline("nodes")).filter(col("term").isNotNull())
    gains_df = splits_df.groupBy("term").agg(
        count("*").alias("n_splits"), avg("gain").alias("mean_gain")
    )
    # Round so that floating-point summation error does not break ties between terms.
    ranked_df, _ = with_row_numbers(
        gains_df, [F.round("mean_gain", 9).desc(), "term"], "place"
    )
    total_gain = ranked_df.agg(F.sum("mean_gain")).scalar()
    importance = col("mean_gain") / total_gain
    rank = (col("place") + 1).cast("int")
    return ranked_df.select(
        *gains_df.columns, importance.alias("importance"), rank.alias("place")
    )
