"""Size checks and helpers for collecting or broadcasting small tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

BROADCAST_ROWS_SETTING = "spark.newsloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 << 20


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether the row count and the byte size of variable-length columns are within the broadcast limits."""
    var_length_cols = [
        field.name
        for field in frame.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    size_exprs = [
        zeroifnull(F.sum(octet_length(col(name).cast("string"))))
        for name in var_length_cols
    ]
    n_rows, *n_bytes = frame.agg(count("*"), *size_exprs).first()
    return (
        n_rows <= get_broadcast_row_limit(frame.sparkSession)
        and sum(n_bytes) <= BROADCAST_BYTES
    )


def collect_if_small(frame: DataFrame) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table if it is within the broadcast limits; otherwise return None."""
    return frame.toArrow() if fits_broadcast(frame) else None


def collect_bounded(frame: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a table whose size is bounded by configuration, not data volume. Raise if it exceeds ``limit`` rows."""
    table = frame.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more.")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as model parameters."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
