"""A multiclass boosted-tree classifier for ``pyspark.ml``, and a filter that keeps its high-confidence predictions."""

from dataclasses import fields

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasThreshold,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnan,
    isnotnull,
    lit,
    nvl2,
    struct,
    transform,
    unwrap_udt,
    when,
)

from newsloom.categories import CLASSES
from newsloom.functions.scores import confidence, argmax_class, argmax_code
from newsloom.ml.stage import HasIdCol, Stage, param
from newsloom.models.boosting import PLAIN, BoostingSettings, fit_trees
from newsloom.models.classifier import (
    CLASSIFY_THRESHOLD,
    predict_probabilities,
    broadcast_forest,
)
from newsloom.operators.columns import with_expensive_column
from newsloom.session import checkpoint, ship_package
from newsloom.small_tables import create_local_dataframe
from newsloom.sources.store import Store
from newsloom.sources.tables import TABLES

# The ``model_trees`` schema, with each term replaced by its index in the feature vector.
INDEXED_TREES_SCHEMA = TABLES["model_trees"].schema.replace("term: string", "term: int")


def _entries(vector_col: str) -> Column:
    """Return a sparse or dense vector's entries as ``term`` and ``weight`` structs. Zero and NaN count as missing."""
    unwrapped = unwrap_udt(vector_col)
    terms = coalesce(
        unwrapped["indices"], transform(unwrapped["values"], lambda _, index: index)
    )
    entries = arrays_zip(terms.alias("term"), unwrapped["values"].alias("weight"))
    return F.filter(
        entries, lambda entry: (entry["weight"] != 0) & ~isnan(entry["weight"])
    )


class _TreeParams(HasFeaturesCol, HasProbabilityCol, HasPredictionCol):
    numClasses = param("numClasses", "number of classes", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(numClasses=len(CLASSES))


class BoostedTreesModel(Stage, Model, _TreeParams):
    """Adds the class probability vector and the predicted class code, using the ``trees`` table.

    Rows with null features get uniform probabilities and a null prediction.
    """

    table_names = ("trees",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        features_col = self.getFeaturesCol()
        prob_col = self.getProbabilityCol()
        n_classes = self.getOrDefault("numClasses")
        scores = predict_probabilities(
            broadcast_forest(self.tables["trees"]), n_classes, _entries(features_col)
        )
        scored = with_expensive_column(
            dataset,
            prob_col,
            nvl2(features_col, scores, lit([1 / n_classes] * n_classes)),
        )
        prediction = when(isnotnull(features_col), argmax_code(prob_col).cast("double"))
        return scored.withColumns(
            {self.getPredictionCol(): prediction, prob_col: array_to_vector(prob_col)}
        )


class BoostedTrees(Stage, Estimator, _TreeParams, HasIdCol, HasLabelCol):
    """Fits softmax-boosted trees to vectors, such as TF-IDF or embeddings, and labels from 0 to ``numClasses - 1``.

    Rows with null features or any other label are skipped; ``idCol`` must be unique among the rest. The tunable
    hyperparameters are the fields of ``BoostingSettings``.
    """

    iterations = param("iterations", "trees per class", TypeConverters.toInt)
    max_depth = param(
        "max_depth", "most splits on the way to a leaf", TypeConverters.toInt
    )
    learning_rate = param(
        "learning_rate", "factor on every leaf value", TypeConverters.toFloat
    )
    l1 = param("l1", "penalty on the size of leaf values", TypeConverters.toFloat)
    l2 = param("l2", "penalty on the square of leaf values", TypeConverters.toFloat)
    min_child_weight = param(
        "min_child_weight",
        "least summed hessian on a side of a split",
        TypeConverters.toFloat,
    )
    row_share = param(
        "row_share", "share of the rows that a tree draws", TypeConverters.toFloat
    )
    term_share = param(
        "term_share", "share of the features that a tree draws", TypeConverters.toFloat
    )
    seed = param("seed", "seed of the draws", TypeConverters.toInt)
    n_bins = param("n_bins", "most bins per feature", TypeConverters.toInt)
    snapshotDir = param(
        "snapshotDir",
        "store in which a stopped fit finds its trees again; empty for none",
    )
    defaults = vars(PLAIN) | {"snapshotDir": ""}

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        def to_feature(entry: Column) -> Column:
            # Vectors carry no document frequencies, so use infinity to keep any term from being pruned up front.
            term_id = entry["term"].cast("bigint").alias("term_id")
            doc_freq = lit(float("inf")).alias("doc_freq")
            return struct(term_id, doc_freq, entry["weight"].alias("weight"))

        spark = dataset.sparkSession
        label = col(self.getLabelCol())
        n_classes = self.getOrDefault("numClasses")
        ship_package(spark)
        features = transform(_entries(self.getFeaturesCol()), to_feature)
        labelled = dataset.filter(label.isin(*range(n_classes))).select(
            self.getIdCol(), label.cast("int"), features
        )
        examples = checkpoint(labelled.toDF("id", "label", "features")).dropna(
            subset="features"
        )
        if duplicate := examples.groupBy("id").count().filter("count > 1").first():
            raise ValueError(
                f"{self.getIdCol()} must tell the rows apart, but {duplicate['count']} have {duplicate.id}."
            )
        settings = BoostingSettings(
            **self.values_of(*[field.name for field in fields(BoostingSettings)])
        )
        store = (
            Store(spark, snapshot_dir)
            if (snapshot_dir := self.getOrDefault("snapshotDir"))
            else None
        )
        trees = fit_trees(examples, "id", n_classes, settings, store)
        rows = (
            {"tree_id": i, "class_code": code, "nodes": [*map(vars, nodes)]}
            for i, (code, nodes) in enumerate(trees)
        )
        params = self.values_of(
            "featuresCol", "probabilityCol", "predictionCol", "numClasses"
        )
        return BoostedTreesModel(
            trees=create_local_dataframe(spark, rows, INDEXED_TREES_SCHEMA), **params
        )


class ConfidenceFilter(
    Stage, Transformer, HasProbabilityCol, HasPredictionCol, HasThreshold
):
    """Keeps predictions at or above the threshold, adding the class name as ``target`` and its ``confidence``."""

    classes = param("classes", "class names in code order", TypeConverters.toListString)
    defaults = {"threshold": CLASSIFY_THRESHOLD, "classes": list(CLASSES)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = vector_to_array(col(self.getProbabilityCol()))
        new_columns = {
            "target": argmax_class(scores, self.getOrDefault("classes")),
            "confidence": confidence(scores),
        }
        predictions = dataset.dropna(subset=self.getPredictionCol()).withColumns(
            new_columns
        )
        return predictions.filter(col("confidence") >= self.getThreshold())
