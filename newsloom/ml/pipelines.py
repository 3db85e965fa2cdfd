"""Build pipelines from stored classifiers, and save and load them as numbered versions in a store."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from newsloom.ml.text import FieldCombiner, TextNormalizer, TfidfModel
from newsloom.ml.trees import BoostedTreesModel, ConfidenceFilter
from newsloom.models.classifier import CLASSIFY_THRESHOLD, TextClassifier
from newsloom.operators.joins import join_by_id
from newsloom.operators.ordering import with_row_numbers
from newsloom.session import checkpoint
from newsloom.sources.store import Store, Version


def _index_tree_terms(
    trees: DataFrame, vocabulary: DataFrame, n_terms: int
) -> DataFrame:
    """Replace the trees' terms with term ids. Out-of-vocabulary terms get ``n_terms``, an index no vector contains."""
    nodes = trees.select(
        "tree_id", "class_code", posexplode("nodes").alias("position", "node")
    )
    joined = join_by_id(
        nodes.withColumn("term", col("node.term")), vocabulary, "term", "left"
    )
    term_index = when(isnotnull("term"), coalesce("term_id", lit(n_terms))).cast("int")
    indexed = struct(
        "position", col("node").withField("term", term_index).alias("node")
    )
    return joined.groupBy("tree_id", "class_code").agg(
        sort_array(collect_list(indexed))["node"].alias("nodes")
    )


def as_pipeline(
    classifier: TextClassifier,
    stop_words: DataFrame,
    lemma_forms: DataFrame,
    threshold: float = CLASSIFY_THRESHOLD,
) -> PipelineModel:
    """Combine a classifier and its lexicon tables into a pipeline from raw articles to high-confidence predictions."""
    classifier.require_complete()
    vocabulary, n_terms = with_row_numbers(
        classifier.vectorizer.vocabulary.select("term", "idf"), ["term"], "term_id"
    )
    trees = checkpoint(_index_tree_terms(classifier.trees, vocabulary, n_terms))
    return PipelineModel(
        [
            FieldCombiner(),
            TextNormalizer(stop_words=stop_words, lemma_forms=lemma_forms),
            TfidfModel(vocabulary=vocabulary, numFeatures=n_terms),
            BoostedTreesModel(trees=trees, numClasses=len(classifier.classes)),
            ConfidenceFilter(threshold=threshold, classes=list(classifier.classes)),
        ]
    )


def save_pipeline(model: PipelineModel, store: Store, name: str) -> Version:
    """Atomically publish any fitted pipeline as a new version."""
    with store.draft(f"pipelines/{name}") as version:
        model.save(version.path("model"))
        version.facts["stages"] = [type(stage).__name__ for stage in model.stages]
    return version


def load_pipeline(
    store: Store, name: str, version_number: int | None = None
) -> PipelineModel:
    """Load a published pipeline by version number, defaulting to the latest."""
    return PipelineModel.load(
        store.load(f"pipelines/{name}", version_number).path("model")
    )
