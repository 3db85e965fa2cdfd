"""Parsing and validation of embeddings stored as text, with one row per attempt to embed an article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from newsloom.functions.vectors import parse_vector, max_abs
from newsloom.operators.columns import with_expensive_column
from newsloom.operators.ordering import max_row_per_key

VECTOR_DIM_SETTING = "spark.newsloom.vectorWidth"
# Default dimension of stored vectors (overridable per session), and the hosted model's dimension.
DEFAULT_VECTOR_DIM = 64
HOSTED_VECTOR_DIM = 3072


def get_vector_dim(spark: SparkSession) -> int:
    """Return the expected dimension of the stored vectors."""
    return int(spark.conf.get(VECTOR_DIM_SETTING, str(DEFAULT_VECTOR_DIM)))


def decode_attempts(attempts: DataFrame, width: int) -> DataFrame:
    """Parse ``embedding`` into ``vector`` and add a rejection ``reason``, which is null for valid vectors.

    The raw ``embedding`` text is retained only for rejected attempts.
    """
    reason = (
        when(col("embedding").isNull(), "failed attempt")
        .when(col("vector").isNull(), "not a JSON array of numbers")
        .when(array_size("vector") != width, "wrong width")
        .when(max_abs("vector") == float("inf"), "number out of range")
    )
    decoded_df = with_expensive_column(
        attempts, "vector", parse_vector("embedding")
    ).withColumn("reason", reason)
    return decoded_df.withColumn(
        "embedding", when(col("reason").isNotNull(), col("embedding"))
    )


def filter_valid_attempts(decoded_df: DataFrame) -> DataFrame:
    """Return the attempts that have a valid vector, with ``embedding`` as a numeric array."""
    return (
        decoded_df.filter(col("reason").isNull())
        .withColumn("embedding", col("vector"))
        .drop("vector", "reason")
    )


def filter_rejected_attempts(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected attempts as originally stored, with the rejection ``reason``."""
    return decoded_df.filter(col("reason").isNotNull()).drop("vector")


def get_latest_attempts(valid_df: DataFrame) -> DataFrame:
    """Return the latest valid attempt for each article, so that a later failure does not mask an earlier success.

    This triggers a shuffle. If only a derived value is needed, such as the cluster assignment, compute it
    first and drop the vector, which is by far the largest column.
    """
    return max_row_per_key(valid_df, ["doc_id"], ["attempt"])
