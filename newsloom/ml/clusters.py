"""A single pipeline stage that runs standardisation, PCA and k-means with restarts on an embedding column."""

import json
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, size, when

from newsloom.ml.stage import HasIdCol, Stage, param
from newsloom.models.clustering import ClusterModel
from newsloom.plans.unsupervised import FULL_WIDTH, PCA_CLUSTERING, fit_clustering
from newsloom.session import checkpoint, ship_package


class ClusteringModel(Stage, Model, HasInputCol, HasPredictionCol):
    """Adds the nearest cluster (null for a null embedding), and its ``category`` if the model has cluster labels."""

    record = param("record", "scaler, components, centroids and classes as JSON")
    defaults = {"inputCol": "embedding", "predictionCol": "cluster"}

    @classmethod
    def of(cls, model: ClusterModel, **column_params: str) -> "ClusteringModel":
        """Create a stage from a fitted or loaded ``ClusterModel``."""
        return cls(record=json.dumps(model.to_record()), **column_params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        model = ClusterModel.from_record(json.loads(self.getOrDefault("record")))
        vector = col(self.getInputCol())
        nearest = model.nearest(
            coalesce(vector, array_repeat(lit(0.0), model.projection.width))
        )
        assigned = dataset.withColumn(
            self.getPredictionCol(), when(vector.isNotNull(), nearest["cluster"])
        )
        return (
            assigned.withColumn("category", model.category(self.getPredictionCol()))
            if model.classes
            else assigned
        )


class Clustering(Stage, Estimator, HasIdCol, HasInputCol, HasPredictionCol):
    """Clusters the non-null embeddings on all dimensions, or on principal components if ``numComponents`` is not 0."""

    numComponents = param(
        "numComponents",
        "principal components to cluster in; 0 for all",
        TypeConverters.toInt,
    )
    defaults = ClusteringModel.defaults | {"numComponents": 0}

    def _fit(self, dataset: DataFrame) -> ClusteringModel:
        ship_package(dataset.sparkSession)
        vectors = checkpoint(
            dataset.select(self.getIdCol(), self.getInputCol())
            .toDF("doc_id", "embedding")
            .dropna()
        )
        n_components, (n_dims,) = (
            self.getOrDefault("numComponents"),
            vectors.agg(F.max(size("embedding"))).first(),
        )
        config = (
            replace(PCA_CLUSTERING, n_components=n_components)
            if n_components
            else FULL_WIDTH
        )
        fitted = fit_clustering(vectors, replace(config, width=n_dims))
        return ClusteringModel.of(
            fitted.model, **self.values_of(*ClusteringModel.defaults)
        )
