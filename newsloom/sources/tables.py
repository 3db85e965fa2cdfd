"""Input table schemas and readers."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from newsloom import files
from newsloom.session import ship_package

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 256 << 10


class TableSpec(NamedTuple):
    """A table's DDL schema and the key column that identifies or groups its rows."""

    schema: str
    key: str


TABLES = {
    "articles": TableSpec(
        "doc_id bigint, title string, content string, target string, published_at timestamp",
        "doc_id",
    ),
    "hand_labels": TableSpec(
        "label_id bigint, title string, content string, target string", "label_id"
    ),
    "article_vectors": TableSpec(
        "doc_id bigint, attempt int, embedded_at timestamp, embedding string", "doc_id"
    ),
    "class_scores": TableSpec(
        "score_id bigint, model_name string, doc_id bigint, split string, label int, "
        "probability array<double>, scored_at timestamp",
        "score_id",
    ),
    "feed_pages": TableSpec(
        "fetch_id bigint, crawl_id bigint, page_no int, fetched_at timestamp, http_status int, "
        "total_pages int, total_posts int, body string",
        "fetch_id",
    ),
    "csv_files": TableSpec("file_id bigint, file_name string, body string", "file_id"),
    "stop_words": TableSpec("word string", "word"),
    "lemma_forms": TableSpec("form string, lemma string", "form"),
    "theme_keywords": TableSpec("keyword string, theme string", "keyword"),
    "model_terms": TableSpec("term string, idf double", "term"),
    "model_trees": TableSpec(
        "tree_id bigint, class_code int, nodes array<struct<term: string, threshold: double, "
        "below: int, above: int, missing: int, gain: double, leaf: double>>",
        "tree_id",
    ),
    "cluster_models": TableSpec(
        "version_id bigint, model_name string, means array<double>, scales array<double>, "
        "components array<array<double>>, centroids array<array<double>>",
        "version_id",
    ),
}


class Tables:
    """Reads tables from a directory where each is a Parquet file or subdirectory named ``<name>.parquet``."""

    specs = TABLES

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(self.specs[name].schema).parquet(
            files.escape_glob(self._path(name))
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize expensive per-row work.

        Parquet splits only at row group boundaries, so a few small files would leave most cores idle.
        A table with enough files or bytes to use every core is not shuffled.
        """
        return self._spread(self.read(name), name)

    def stream(
        self, name: str, files_per_batch: int = 10_000, spread: bool = False
    ) -> DataFrame:
        """Stream a table, reading each new file once. A large backlog is committed in several micro-batches."""
        reader = self.spark.readStream.schema(self.specs[name].schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # The braces turn the path into a glob, the only form in which a file stream accepts a single file.
        stream_df = reader.parquet(
            f"{files.escape_glob(self.folder)}/{{{name}.parquet}}"
        )
        return self._spread(stream_df, name) if spread else stream_df

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        n_cores = self.spark.sparkContext.defaultParallelism
        n_files, n_bytes = files.usage(self.spark, self._path(name))
        n_tasks = min(n_cores, math.ceil(n_bytes / _MIN_BYTES_PER_TASK))
        n_splits = max(n_files, n_bytes // _ROW_GROUP_BYTES)
        return (
            df.repartition(n_tasks, self.specs[name].key)
            if n_tasks >= 2 * n_splits > 0
            else df
        )
