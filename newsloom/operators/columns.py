"""Helpers that avoid recomputing expensive columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_expensive_column(df: DataFrame, output_col: str, column: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression. A single-element
    ``explode`` blocks predicate pushdown for this column, while filters on other columns still reach the scan.
    """
    return df.withColumn(output_col, column).withColumn(
        output_col, explode(array(output_col))
    )
