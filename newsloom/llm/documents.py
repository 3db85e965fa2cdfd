"""Corpus table definitions and the document id and text handling shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from newsloom import files
from newsloom.operators.joins import join_by_id
from newsloom.session import stage_as_parquet
from newsloom.small_tables import fits_broadcast
from newsloom.sources.tables import Tables, TableSpec

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_TURNS_SPEC = TableSpec(
    "conv_id bigint, turn bigint, role string, text string", "conv_id"
)


class CorpusTables(Tables):
    """A directory containing the tables of a training corpus."""

    specs = {
        "documents": TableSpec(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            "doc_id",
        ),
        "labels": TableSpec("doc_id bigint, quality bigint, toxic bigint", "doc_id"),
        "benchmark": TableSpec("item_id bigint, text string", "item_id"),
        "pages": TableSpec("page_id bigint, url string, html string", "page_id"),
        "labelled_pages": TableSpec(
            "page_id bigint, html string, main_text string", "page_id"
        ),
        "conversations": _TURNS_SPEC,
        "rejected_conversations": _TURNS_SPEC,
    }

    def has(self, name: str) -> bool:
        """Return whether the table exists in the directory."""
        return bool(files.glob(self.spark, files.escape_glob(self._path(name))))


def text_or_empty(name: str = "text") -> Column:
    """Return the column as text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``text`` is kept, with ties broken
    by the JSON of the other columns. Uniqueness is checked first to avoid shuffling texts if there are no duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (
        None,
        1,
    ):
        return docs_with_id
    rows = docs_with_id.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json(col("row").dropFields("text"))))
    return stage_as_parquet(
        rows.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*"), "keyed"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded``, a materialized table whose ids are broadcast only if small enough."""
    ids = excluded.select("doc_id")
    if fits_broadcast(ids):
        return docs.join(broadcast(ids), "doc_id", "left_anti")
    return join_by_id(docs, ids, "doc_id", "left_anti")
