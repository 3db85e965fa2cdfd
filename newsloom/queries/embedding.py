"""Token counting and embedding queries.

The optional ``model`` supplies the encoder, vocabulary, token limit, price, and request and commit limits;
arguments with the same names override these. An ``encoder`` is any function that maps texts to vectors. Its
vectors must have dimension ``width``, which defaults to the encoder's own ``width`` attribute if it has one.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from newsloom.operators import token_profile
from newsloom.operators.embedding import EncodeFunction, HashingEncoder
from newsloom.plans import embed
from newsloom.plans.embed import OFFLINE_MODEL, EmbeddingModel
from newsloom.queries.inputs import Inputs
from newsloom.sources.embeddings import HOSTED_VECTOR_DIM
from newsloom.sources.store import Store

log = logging.getLogger(__name__)

# The hosted model rejects input that contains this special token.
END_OF_TEXT = "<|endoftext|>"


def _counted(spark: SparkSession, data_dir: str, model: EmbeddingModel) -> DataFrame:
    return model.count_tokens(Inputs(spark, data_dir).spread("articles"))


def count_tokens(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = OFFLINE_MODEL
) -> DataFrame:
    """Return each article's plain text, its token count, and whether it is within the model's token limit."""
    return _counted(spark, data_dir, model).select(
        "doc_id", "plain", "n_tokens", "fits"
    )


def token_limit_filter(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel = OFFLINE_MODEL,
    output_dir: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the articles within the embedding model's token limit, with their plain text.

    Dropped rows are counted in the same pass and reported through ``observation``. If ``output_dir`` is set, the
    result is published as a dataset with these counts in its metadata.
    """
    observation = observation or (Observation() if output_dir else None)
    within_limit = token_profile.filter_within_token_limit(
        _counted(spark, data_dir, model), observation
    )
    within_limit = within_limit.select("doc_id", "plain", "n_tokens")
    if not output_dir:
        return within_limit
    with Store(spark, output_dir).draft("datasets/fitting_articles") as dataset:
        dataset.write(articles=within_limit)
        dataset.facts.update(observation.get)
    log.info(
        "Kept %(n_kept)d articles; %(n_too_long)d are too long and %(n_without_text)d lack text",
        dataset.facts,
    )
    return dataset.table("articles")


def token_stats(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = OFFLINE_MODEL
) -> DataFrame:
    """Return the number of articles within the token limit, and their mean and maximum token count."""
    return token_profile.length_summary(_counted(spark, data_dir, model))


def token_histogram(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = OFFLINE_MODEL
) -> DataFrame:
    """Compute a histogram of token counts, in 30 equal-width bins, for articles within the token limit."""
    return token_profile.length_histogram(_counted(spark, data_dir, model))


def approx_token_quantiles(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = OFFLINE_MODEL
) -> DataFrame:
    """Compute approximate quantiles of article token counts, for sizing requests and assessing the token limit."""
    return token_profile.length_quantiles(_counted(spark, data_dir, model))


def embedding_cost(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = OFFLINE_MODEL
) -> DataFrame:
    """Report the corpus token count, the number of articles over the limit, and the cost of embedding the rest."""
    return token_profile.embedding_cost(_counted(spark, data_dir, model))


def embed_documents(
    spark: SparkSession,
    data_dir: str,
    encoder: EncodeFunction | None = None,
    width: int | None = None,
    token_limit: int = token_profile.TOKEN_LIMIT,
) -> DataFrame:
    """Embed every article within the token limit, without writing any output.

    Each row has either a full-dimension vector, or a null embedding and an error.

    Pass an ``encoder`` to call the hosted model. The default encoder runs offline and mimics the hosted model:
    it returns vectors of the same dimension and rejects texts that contain the end-of-text token.
    """
    offline_model = EmbeddingModel(
        HashingEncoder(width or HOSTED_VECTOR_DIM, END_OF_TEXT), token_limit=token_limit
    )
    model = offline_model.overridden(encoder, width)
    return model.embed(token_limit_filter(spark, data_dir, model)).select(
        "doc_id", "n_tokens", "embedding", "error"
    )


def embed_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: EmbeddingModel = OFFLINE_MODEL,
    encoder: EncodeFunction | None = None,
    width: int | None = None,
    token_limit: int | None = None,
    price: float | None = None,
    max_requests: int | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Report the corpus's token profile and cost, then write the embedded dataset. Reruns resume earlier progress."""
    limits = {
        "token_limit": token_limit,
        "max_requests": max_requests,
        "rows_per_commit": rows_per_commit,
    }
    model = model.overridden(encoder, width, price=price, **limits)
    return embed.embed_corpus(
        Inputs(spark, data_dir).spread("articles"), Store(spark, output_dir), model
    )


def embedding_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: EmbeddingModel | None = None,
    encoder: EncodeFunction | None = None,
    max_requests: int | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Embed only the articles without a valid stored vector, and merge the results with the existing embeddings.

    The default encoder runs offline and matches the dimension of the stored vectors.
    """
    inputs = Inputs(spark, data_dir)
    model = model or EmbeddingModel(HashingEncoder(inputs.width))
    model = model.overridden(
        encoder, max_requests=max_requests, rows_per_commit=rows_per_commit
    )
    return embed.backfill_embeddings(
        inputs.spread("articles"), inputs.vectors(), Store(spark, output_dir), model
    )
