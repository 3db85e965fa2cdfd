"""Text preprocessing and term statistics queries for articles."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions import text
from newsloom.operators import lemmatizer, sketches, word_cloud
from newsloom.operators.lexicon import Lexicon
from newsloom.queries.inputs import Inputs


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each article's body to plain text, removing markup and image captions."""
    return (
        Inputs(spark, data_dir)
        .spread("articles")
        .select("doc_id", text.html_to_text("content").alias("text"))
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each article's plain text for accent-insensitive matching."""
    folded = text.fold_accents(text.plain_text())
    return (
        Inputs(spark, data_dir)
        .spread("articles")
        .select("doc_id", folded.alias("folded"))
    )


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article after lowercasing, folding accents and removing HTML."""
    tokens = text.tokens(text.clean_text(text.combined()))
    return (
        Inputs(spark, data_dir)
        .spread("articles")
        .select("doc_id", tokens.alias("tokens"))
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each article's cleaned tokens, preserving order and duplicates."""
    inputs = Inputs(spark, data_dir)
    lexicon = Lexicon(inputs.read("stop_words"))
    return lexicon.with_tokens(
        inputs.spread("articles"), "doc_id", text.combined()
    ).select("doc_id", "tokens")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned token to its lemma in the lexicon, excluding stop words."""
    inputs = Inputs(spark, data_dir)
    lemmatized = inputs.lexicon().with_tokens(
        inputs.spread("articles"), "doc_id", text.combined(), "lemmas"
    )
    return lemmatized.select("doc_id", "lemmas")


def lemmatize_in_context(
    spark: SparkSession,
    data_dir: str,
    model: lemmatizer.LanguageModel = lemmatizer.NeighbourModel(),
    tagger: lemmatizer.Tagger | None = None,
) -> DataFrame:
    """Lemmatize tokens other than stop words, using neighbouring tokens to pick the most likely lemma.

    If provided, ``tagger`` receives each article's full token sequence and replaces both the lexicon and ``model``.
    """
    if tagger:
        return lemmatizer.lemmatize_by_tagger(
            remove_stopwords(spark, data_dir), "doc_id", tagger
        )
    lemma_forms = Inputs(spark, data_dir).read("lemma_forms")
    return lemmatizer.lemmatize_in_context(
        remove_stopwords(spark, data_dir), "doc_id", lemma_forms, model
    )


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier input text: each article's lemmas joined by spaces, excluding stop words."""
    return Inputs(spark, data_dir).normalized_articles().select("doc_id", "normalized")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent terms in the corpus for the word cloud."""
    inputs = Inputs(spark, data_dir)
    return word_cloud.top_terms(
        inputs.spread("articles"),
        text.combined(),
        inputs.read("stop_words"),
        is_html=True,
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that co-occur often enough to be treated as a single phrase in a word cloud."""
    inputs = Inputs(spark, data_dir)
    return word_cloud.collocations(
        inputs.spread("articles"), text.plain_text(), inputs.read("stop_words")
    )


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of titles, bodies and terms, for sizing deduplication and TF-IDF."""
    return sketches.estimate_distinct_counts(
        Inputs(spark, data_dir).normalized_articles()
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for at least 0.1% of the normalized corpus, using bounded memory."""
    return sketches.find_frequent_terms(Inputs(spark, data_dir).normalized_articles())
