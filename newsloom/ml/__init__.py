"""The library's models as ``pyspark.ml`` stages that can be chained, tuned, saved and loaded with built-in stages."""

from newsloom.ml.clusters import Clustering, ClusteringModel
from newsloom.ml.pipelines import as_pipeline, load_pipeline, save_pipeline
from newsloom.ml.text import FieldCombiner, TextNormalizer, Tfidf, TfidfModel
from newsloom.ml.trees import BoostedTrees, BoostedTreesModel, ConfidenceFilter

__all__ = [
    "BoostedTrees",
    "BoostedTreesModel",
    "Clustering",
    "ClusteringModel",
    "ConfidenceFilter",
    "FieldCombiner",
    "TextNormalizer",
    "Tfidf",
    "TfidfModel",
    "as_pipeline",
    "load_pipeline",
    "save_pipeline",
]
