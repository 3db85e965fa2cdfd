"""Column expressions for class names, class codes and class probability arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    col,
    forall,
    get,
    lit,
    nullifzero,
)

from newsloom.categories import CLASSES


def class_name(code: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Return the class name at index ``code``, or null if it is out of range."""
    return get(lit(list(classes)), code)


def class_code(name_col: str, classes: Sequence[str] = CLASSES) -> Column:
    """Return the index of the class name in ``name_col``, or null if it is unknown."""
    return (nullifzero(array_position(lit(list(classes)), col(name_col))) - 1).cast(
        "int"
    )


def is_class_code(code_col: str, n_classes: int = len(CLASSES)) -> Column:
    """Check whether ``code_col`` contains a valid class code."""
    return col(code_col).between(0, n_classes - 1)


def is_probability_array(
    probability: Column | str, n_classes: int = len(CLASSES)
) -> Column:
    """Check whether the array has one value in [0, 1] per class, with no nulls or NaNs."""
    in_range = forall(
        probability, lambda value: value.isNotNull() & value.between(0.0, 1.0)
    )
    return (array_size(probability) == n_classes) & in_range


def confidence(probability: Column | str) -> Column:
    """Return the highest class probability."""
    return array_max(probability)


def argmax_code(probability: Column | str) -> Column:
    """Return the index of the highest probability. Ties resolve to the lowest index."""
    return (array_position(probability, confidence(probability)) - 1).cast("int")


def argmax_class(probability: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Return the name of the most probable class. Ties resolve to the lowest index."""
    return class_name(argmax_code(probability), classes)
