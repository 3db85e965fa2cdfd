"""A fitted clustering model: a projection and the centroids in the projected space."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from newsloom.categories import CLUSTER_CLASSES
from newsloom.functions.batches import sliced_udf
from newsloom.functions.scores import class_name
from newsloom.models.projection import Projection
from newsloom.small_tables import collect_bounded
from newsloom.sources.embeddings import get_latest_attempts
from newsloom.sources.store import NotPublishedError, Store, Version

_MAX_VERSIONS = 1000


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Projects vectors and assigns each to its nearest centroid. ``classes`` maps each cluster to a class name."""

    projection: Projection
    centroids: np.ndarray
    classes: tuple[str, ...] | None = None

    @property
    def n_clusters(self) -> int:
        """The number of centroids."""
        return len(self.centroids)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distances from projected points to each centroid, with shape (clusters, points)."""
        return np.stack(
            [np.linalg.norm(points - centroid, axis=1) for centroid in self.centroids]
        )

    def nearest(self, vector: Column | str = "embedding") -> Column:
        """Return a struct of the nearest ``cluster`` and its Euclidean ``distance``. Ties go to the lowest index."""

        def nearest_centroid(vectors: pa.Array) -> pa.Array:
            distances = self.distances(self.projection.points(vectors))
            fields = [distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)]
            return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

        return sliced_udf(nearest_centroid, "cluster int, distance double")(vector)

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``distance`` columns for ``embedding``, plus its principal component scores, if any."""
        assigned_df = vectors_df.select("*", self.nearest().alias("_nearest")).select(
            *vectors_df.columns, "_nearest.*"
        )
        if not self.coordinate_names:
            return assigned_df
        point = self.projection.apply("embedding")
        return assigned_df.withColumns(
            {name: point[index] for index, name in enumerate(self.coordinate_names)}
        )

    def assign_articles(self, attempts_df: DataFrame) -> DataFrame:
        """Return :meth:`assign` for each article's latest usable attempt, dropping the vector to avoid shuffling it."""
        return get_latest_attempts(self.assign(attempts_df).drop("embedding"))

    def category(self, cluster: Column | str = "cluster") -> Column:
        """Map a cluster to its class name in this model version."""
        if self.classes is None:
            raise NotPublishedError(
                "This clustering was saved without a mapping of its clusters to classes."
            )
        return class_name(cluster, self.classes)

    @property
    def coordinate_names(self) -> list[str]:
        """The names of the principal component columns added by :meth:`assign`."""
        components = self.projection.components
        return (
            []
            if components is None
            else [f"pc{number}" for number in range(1, len(components) + 1)]
        )

    @classmethod
    def from_record(cls, record: Mapping) -> "ClusterModel":
        """Build a model from ``means``, ``scales``, ``centroids``, nullable ``components`` and optional ``classes``."""
        components = (
            None if record["components"] is None else np.array(record["components"])
        )
        projection = Projection(
            np.array(record["means"]), np.array(record["scales"]), components
        )
        return cls(
            projection,
            np.array(record["centroids"]),
            tuple(record.get("classes") or ()) or None,
        )

    def to_record(self) -> dict:
        """Serialize the model to a dict of plain lists, as accepted by :meth:`from_record`."""
        arrays = {**vars(self.projection), "centroids": self.centroids}
        record = {
            name: None if array is None else array.tolist()
            for name, array in arrays.items()
        }
        return record | {"classes": self.classes and list(self.classes)}

    def save(
        self, store: Store, name: str, version_number: int | None = None, **metadata
    ) -> Version:
        """Publish the scaler, components, centroids, classes and extra ``metadata`` (e.g. settings) as one version."""
        return store.publish(
            f"models/{name}", facts=self.to_record() | metadata, number=version_number
        )

    @classmethod
    def load(
        cls, store: Store, name: str, version_number: int | None = None
    ) -> "ClusterModel":
        """Load a published model by version number, defaulting to the latest."""
        return cls.from_record(store.load(f"models/{name}", version_number).facts)

    @staticmethod
    def versions(store: Store, name: str) -> list[int]:
        """Return a model's published version numbers in ascending order."""
        return store.versions(f"models/{name}")


@dataclass(frozen=True)
class ListedModel:
    """An entry in a table of saved clustering models."""

    name: str
    version_id: int
    model: ClusterModel

    @classmethod
    def from_row(cls, row: Mapping) -> "ListedModel":
        """Build an entry from a row. The table does not store classes, so they are looked up by model name."""
        model = replace(
            ClusterModel.from_record(row),
            classes=CLUSTER_CLASSES.get(row["model_name"]),
        )
        return cls(row["model_name"], row["version_id"], model)


def list_models(models_df: DataFrame) -> list[ListedModel]:
    """Return all models in a table of saved clustering models, in ascending ``version_id`` order."""
    records = (
        collect_bounded(models_df, _MAX_VERSIONS, "model versions")
        .sort_by("version_id")
        .to_pylist()
    )
    return list(map(ListedModel.from_row, records))


def get_latest_model(models_df: DataFrame, name: str) -> ListedModel:
    """Return the model named ``name`` with the highest ``version_id`` in a table of saved clustering models."""
    row = (
        models_df.filter(col("model_name") == name).orderBy(desc("version_id")).first()
    )
    if row is None:
        raise NotPublishedError(f"No clustering called '{name}' is stored.")
    return ListedModel.from_row(row.asDict())
