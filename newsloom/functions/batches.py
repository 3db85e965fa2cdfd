"""Arrow UDFs whose working memory does not follow the size of the batches that Spark sends them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def iter_slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Equally long columns, halved until a slice has at most ``SLICE_BYTES`` or a single row."""
    if len(columns[0]) < 2 or sum(column.nbytes for column in columns) <= SLICE_BYTES:
        # Unlike a view, a copy has buffers that hold its own rows only.
        yield tuple(pa.concat_arrays([column]) for column in columns)
    else:
        middle = len(columns[0]) // 2
        yield from iter_slices(*(column[:middle] for column in columns))
        yield from iter_slices(*(column[middle:] for column in columns))


def sliced_udf(
    function: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """An Arrow UDF that gives ``function`` a slice of a batch at a time. No row may depend on another.

    Splitting a text takes over ten times its bytes, and a worker keeps what it has once taken, even while it is idle.
    """

    def in_slices(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays([function(*part) for part in iter_slices(*columns)])
        pa.default_memory_pool().release_unused()
        return result

    in_slices.__name__ = function.__name__
    return arrow_udf(in_slices, return_type)
