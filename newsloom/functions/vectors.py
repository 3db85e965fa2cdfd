"""Dense vector helpers. Vectors are ``array<double>`` columns in Spark and NumPy matrices inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    concat,
    from_json,
    greatest,
    hypot,
    lit,
    transform,
    when,
)


def parse_vector(json_col: str) -> Column:
    """The numbers in column ``text`` if it is a well-formed, flat JSON array of numbers, else null."""
    # Spark's JSON reader stops after the first value. The sentinel "end" is parsed only if nothing follows the array.
    wrapped = concat(lit('{"numbers":'), json_col, lit(',"end":true}'))
    parsed = from_json(
        wrapped,
        "numbers array<double>, end boolean",
        {"allowNonNumericNumbers": "false"},
    )
    has_string_or_null = col(json_col).contains('"') | col(json_col).contains("n")
    numbers = transform(
        array(parsed), lambda record: when(record["end"], record["numbers"])
    )[0]
    return when(~has_string_or_null, numbers)


def max_abs(vector: Column | str) -> Column:
    """Return the maximum absolute value in the vector."""
    return greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))


def l2_norm(vector: Column | str) -> Column:
    """Compute the L2 norm, using ``hypot`` to avoid overflow and underflow when squaring."""
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def normalize_vector(vector: Column | str, norm: Column) -> Column:
    """Divide the vector by ``norm``. A zero vector is returned unchanged."""
    return transform(
        vector, lambda value: when(norm > 0, value / norm).otherwise(value)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or np.any(np.diff(vectors.offsets) != dim):
        raise ValueError(f"Every vector must hold {dim} numbers.")
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(-1, dim)
    )


def from_matrix(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow column of vectors, with nulls where ``null_mask`` is true."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel(), mask=null_mask
    )
