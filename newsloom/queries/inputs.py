"""Access to the input tables, with the preprocessing steps shared by most queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.categories import CLUSTER_CLASSES
from newsloom.functions.text import combined
from newsloom.models.classifier import TextClassifier
from newsloom.models.clustering import (
    ClusterModel,
    ListedModel,
    get_latest_model,
    list_models,
)
from newsloom.operators import corpus
from newsloom.operators.joins import join_by_id
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.tfidf import Vectorizer
from newsloom.plans.supervised import FINAL_TRAINING
from newsloom.session import checkpoint
from newsloom.sources import embeddings
from newsloom.sources.crawler import HttpFetcher, PageFetcher, crawl_feed
from newsloom.sources.store import Store
from newsloom.sources.tables import Tables


class Inputs(Tables):
    """A directory of input tables, with accessors for its embeddings, lexicon and stored models.

    Models are loaded from the input tables by default, or from the store that training published to if
    ``store_dir`` is given.
    """

    def __init__(self, spark: SparkSession, folder: str, store_dir: str | None = None):
        super().__init__(spark, folder)
        self._models = Store(spark, store_dir) if store_dir else None

    @property
    def width(self) -> int:
        """Dimension of the stored vectors."""
        return embeddings.get_vector_dim(self.spark)

    def fetches(
        self, endpoint: str | None = None, fetcher: PageFetcher | None = None
    ) -> DataFrame:
        """Return the recorded ``feed_pages``, or crawl the live feed once if ``endpoint`` or ``fetcher`` is given."""
        if endpoint or fetcher:
            return crawl_feed(self.spark, fetcher or HttpFetcher(endpoint), crawl_id=1)
        return self.spread("feed_pages")

    def attempts(self, raw_vectors: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, attempt, embedding`` for the valid embedding attempts.

        Reads all of ``article_vectors`` unless ``raw_vectors`` supplies a subset of its rows.
        """
        decoded = embeddings.decode_attempts(
            self.spread("article_vectors") if raw_vectors is None else raw_vectors,
            self.width,
        )
        return embeddings.filter_valid_attempts(decoded).drop("embedded_at")

    def vectors(self, raw_vectors: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, embedding`` with each article's latest valid vector from :meth:`attempts`."""
        return embeddings.get_latest_attempts(self.attempts(raw_vectors)).drop(
            "attempt"
        )

    def training_vectors(self) -> DataFrame:
        """Return ``doc_id, embedding`` for the articles whose title matches no hand label."""
        training_articles = corpus.exclude_labelled(
            self.read("articles"), self.read("hand_labels"), "title"
        )
        return join_by_id(training_articles.select("doc_id"), self.vectors(), "doc_id")

    def marked_vectors(self) -> DataFrame:
        """Return ``doc_id, is_training, embedding`` for all embedded articles.

        The result is checkpointed because it is used for both fitting and scoring.
        """
        flagged_articles = corpus.mark_training(
            self.read("articles"), self.read("hand_labels")
        )
        return checkpoint(
            join_by_id(
                flagged_articles.select("doc_id", "is_training"),
                self.vectors(),
                "doc_id",
            )
        )

    def lexicon(self) -> Lexicon:
        """Load the stop words and lemmas."""
        return Lexicon(self.read("stop_words"), self.read("lemma_forms"))

    def normalized_articles(self) -> DataFrame:
        """Return the articles with a ``normalized`` text column."""
        return self.lexicon().with_normalized(
            self.spread("articles"), "doc_id", combined()
        )

    def classifier(
        self, name: str = FINAL_TRAINING.name, version: int | None = None
    ) -> TextClassifier:
        """Load the classifier's vocabulary and trees.

        With a model store, ``name`` and ``version`` select the model; the version defaults to the latest.
        """
        if self._models:
            return TextClassifier.load(self._models, name, version)
        if version is not None:
            raise ValueError(
                "The input tables hold one classifier only; name a store to choose a version."
            )
        return TextClassifier(
            Vectorizer(self.read("model_terms")), self.read("model_trees")
        )

    def listed_clustering(self, name: str, version: int | None = None) -> ListedModel:
        """Load the given or latest version of a clustering model, along with its version number."""
        if self._models:
            artifact = self._models.load(f"models/{name}", version)
            return ListedModel(
                name, artifact.number, ClusterModel.from_record(artifact.facts)
            )
        models_df = self.read("cluster_models")
        return get_latest_model(
            (
                models_df
                if version is None
                else models_df.filter(col("version_id") == version)
            ),
            name,
        )

    def clustering_versions(self, name: str) -> list[ListedModel]:
        """Load all versions of a clustering model, in ascending version order."""
        if self._models:
            return [
                self.listed_clustering(name, version)
                for version in ClusterModel.versions(self._models, name)
            ]
        return list_models(
            self.read("cluster_models").filter(col("model_name") == name)
        )

    def clustering(self, name: str, version: int | None = None) -> ClusterModel:
        """Load the given or latest version of a clustering model."""
        return self.listed_clustering(name, version).model

    def clusterings(self) -> dict[str, ClusterModel]:
        """Load the latest version of each clustering model, keyed by name."""
        return {name: self.clustering(name) for name in CLUSTER_CLASSES}
