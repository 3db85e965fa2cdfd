"""Corpus preparation queries: deduplication, hand labels, holdout sets and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.text import combined
from newsloom.operators import corpus, labels, sampling
from newsloom.operators.joins import join_by_id
from newsloom.queries.ingest import VECTORS_SQL
from newsloom.queries.inputs import Inputs
from newsloom.sources.store import Store


def _read_article_texts(inputs: Inputs) -> DataFrame:
    return inputs.read("articles").select("doc_id", "title", "content")


def combine_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each article's title and content into the input text shared by all models."""
    return (
        Inputs(spark, data_dir)
        .read("articles")
        .select("doc_id", combined().alias("combined"))
    )


_TRIM_WHITESPACE_PATTERN = r"^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$"

COMBINED_FIELDS_SQL = f"""
SELECT doc_id, 'Título: ' || regexp_replace(title, '{_TRIM_WHITESPACE_PATTERN}', '', 'g')
            || '; Conteúdo: ' || regexp_replace(content, '{_TRIM_WHITESPACE_PATTERN}', '', 'g') AS combined
FROM articles
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by content, keeping the lowest ``doc_id`` and the row count of each group."""
    return corpus.deduplicate_by_text(
        _read_article_texts(Inputs(spark, data_dir)), "doc_id"
    )


DEDUP_KEEP_FIRST_SQL = """
SELECT min(doc_id) AS doc_id, first(title ORDER BY doc_id) AS title, content, count(*) AS n_copies
FROM articles GROUP BY content
"""


def unlabelled_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose content matches no hand label."""
    inputs = Inputs(spark, data_dir)
    return corpus.exclude_labelled(
        _read_article_texts(inputs), inputs.read("hand_labels"), "content"
    )


UNLABELLED_POOL_SQL = """
SELECT doc_id, title, content FROM articles ANTI JOIN hand_labels h ON h.content IS NOT DISTINCT FROM articles.content
"""


def holdout_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering training set, holding out articles that share a title with a hand label."""
    inputs = Inputs(spark, data_dir)
    return corpus.exclude_labelled(
        _read_article_texts(inputs), inputs.read("hand_labels"), "title"
    )


HOLDOUT_BY_TITLE_SQL = """
SELECT doc_id, title, content FROM articles ANTI JOIN hand_labels h ON h.title IS NOT DISTINCT FROM articles.title
"""

EMBEDDED_ARTICLES_SQL = f"SELECT doc_id, title, content, embedding FROM articles JOIN ({VECTORS_SQL}) USING (doc_id)"


def labelled_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedded articles and hand labels that match each other on content."""
    inputs = Inputs(spark, data_dir)
    return corpus.find_labelled_overlap(
        _read_article_texts(inputs), inputs.vectors(), inputs.read("hand_labels")
    )


LABELLED_OVERLAP_SQL = f"""
WITH embedded AS ({EMBEDDED_ARTICLES_SQL})
SELECT 'article' AS side, doc_id AS row_id, title
FROM embedded SEMI JOIN hand_labels ON hand_labels.content IS NOT DISTINCT FROM embedded.content
UNION ALL
SELECT 'label', label_id, title
FROM hand_labels SEMI JOIN embedded ON hand_labels.content IS NOT DISTINCT FROM embedded.content
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clustering test set, with exactly one vector and one label per distinct hand-labelled text."""
    inputs = Inputs(spark, data_dir)
    raw_vectors = inputs.read("article_vectors")
    return corpus.attach_labels(
        _read_article_texts(inputs),
        raw_vectors,
        inputs.read("hand_labels"),
        inputs.vectors,
    )


LABELLED_VECTORS_SQL = f"""
SELECT doc_id, label_id, target, embedding
FROM (SELECT DISTINCT ON (content) * FROM ({EMBEDDED_ARTICLES_SQL}) ORDER BY doc_id) a
JOIN (SELECT DISTINCT ON (content) * FROM hand_labels ORDER BY label_id) h ON h.content IS NOT DISTINCT FROM a.content
"""


def alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile embedded articles with hand labels by content, and report match and mismatch counts."""
    inputs = Inputs(spark, data_dir)
    return corpus.alignment_audit(
        _read_article_texts(inputs), inputs.vectors(), inputs.read("hand_labels")
    )


ALIGNMENT_SQL = f"""
SELECT count(a.n + h.n) AS matched, count(*) FILTER (h.n IS NULL) AS left_only,
       count(*) FILTER (a.n IS NULL) AS right_only, count(*) FILTER (a.n <> h.n) AS uneven,
       left_only + right_only + uneven = 0 AS aligned
FROM (SELECT content, count(*) AS n FROM ({EMBEDDED_ARTICLES_SQL}) GROUP BY content) a
FULL JOIN (SELECT content, count(*) AS n FROM hand_labels GROUP BY content) h
       ON h.content IS NOT DISTINCT FROM a.content
"""


def holdout_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clustering training articles whose content also appears in the test set.

    Leakage is possible because the holdout joins on title while the test set joins on content.
    """
    inputs = Inputs(spark, data_dir)
    hand_labels = inputs.read("hand_labels")
    leaked = corpus.find_training_leakage(
        corpus.exclude_labelled(_read_article_texts(inputs), hand_labels, "title"),
        hand_labels,
    )
    return join_by_id(leaked, inputs.vectors().select("doc_id"), "doc_id")


LEAKED_ARTICLES_SQL = f"""
SELECT doc_id, kept.title, min(label_id) AS label_id, first(h.title ORDER BY label_id) AS label_title,
       count(*) AS n_labels
FROM ({HOLDOUT_BY_TITLE_SQL}) kept
JOIN ({VECTORS_SQL}) USING (doc_id)
JOIN hand_labels h ON h.content IS NOT DISTINCT FROM kept.content
GROUP BY doc_id, kept.title
"""


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each hand label's class name as a stable integer code, and publish the mapping table."""
    hand_labels = (
        Inputs(spark, data_dir).read("hand_labels").select("label_id", "target")
    )
    label_codes = labels.LabelCodes.fit(hand_labels)
    Store(spark, output_dir).publish(
        "models/label_codes",
        {"codes": label_codes.table},
        {"n_codes": label_codes.n_codes},
    )
    return label_codes.encode(hand_labels, "label_id")


LABEL_CODES_SQL = """
SELECT label_id, target, if(target IS NULL, NULL, dense_rank() OVER (ORDER BY target NULLS LAST) - 1)::INT AS code
FROM hand_labels
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hand labels per class name, ranked by descending count. Misspelt names are counted separately."""
    return labels.count_by_class(Inputs(spark, data_dir).read("hand_labels"))


CLASS_COUNTS_SQL = """
SELECT target, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, target)::INT AS place
FROM hand_labels WHERE target IS NOT NULL GROUP BY target
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the corpus with exactly 10% of rows, rounded up, in the test set."""
    return sampling.train_test_split(
        Inputs(spark, data_dir).read("articles").select("doc_id"), "doc_id"
    )
