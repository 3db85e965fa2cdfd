"""Classification metrics, grouped by the columns in ``by``.

Input rows hold class indices in ``label`` and ``prediction``, or class probabilities in ``probability``.
Each metric is a single aggregation with a fixed number of counters, so zero counts need no join against
a grid of classes, and groups of any size benefit from map-side aggregation.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    struct,
    transform,
    when,
)

from newsloom.categories import CLASSES

_MIN_PROBABILITY = 1e-16
_METRIC_NAMES = ("precision", "recall", "f1")


def _is_correct() -> Column:
    return col("label") == col("prediction")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows, n_right, accuracy`` for each group."""
    counts = predictions.groupBy(*by).agg(
        count("*").alias("n_rows"), count_if(_is_correct()).alias("n_right")
    )
    return counts.withColumn("accuracy", _safe_divide(col("n_right"), col("n_rows")))


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = (), n_classes: int = len(CLASSES)
) -> DataFrame:
    """Return ``label, prediction, n_rows`` for every pair of classes, including pairs with a zero count."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            count_if((col("label") == label) & (col("prediction") == prediction)).alias(
                "n_rows"
            ),
        )
        for label, prediction in product(range(n_classes), repeat=2)
    ]
    return (
        predictions.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def class_proportions(
    df: DataFrame, by: Sequence[str] = (), n_classes: int = len(CLASSES)
) -> DataFrame:
    """Return ``label, n_rows, share`` for every class, including classes with no rows."""
    class_counts = array(
        *[count_if(col("label") == label) for label in range(n_classes)]
    )
    counts = df.groupBy(*by).agg(class_counts.alias("sizes"), count("*").alias("n_all"))
    per_label = counts.select(
        *by, "n_all", posexplode("sizes").alias("label", "n_rows")
    )
    return per_label.select(
        *by, "label", "n_rows", _safe_divide(col("n_rows"), col("n_all")).alias("share")
    )


def _compute_class_metrics(
    predictions: DataFrame, by: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Return one row per group with ``n_rows``, ``accuracy`` and a ``per_class`` array of metrics."""
    count_structs = [
        struct(
            lit(name).alias("name"),
            count_if(col("label") == label).alias("support"),
            count_if(col("prediction") == label).alias("predicted"),
            count_if((col("label") == label) & _is_correct()).alias("right"),
        )
        for label, name in enumerate(classes)
    ]

    def to_metrics(class_counts: Column) -> Column:
        return struct(
            class_counts["name"].alias("name"),
            _safe_divide(class_counts["right"], class_counts["predicted"]).alias(
                "precision"
            ),
            _safe_divide(class_counts["right"], class_counts["support"]).alias(
                "recall"
            ),
            _safe_divide(
                2 * class_counts["right"],
                class_counts["predicted"] + class_counts["support"],
            ).alias("f1"),
            class_counts["support"].alias("support"),
        )

    counts = predictions.groupBy(*by).agg(
        array(*count_structs).alias("tallies"),
        count("*").alias("n_rows"),
        count_if(_is_correct()).alias("n_right"),
    )
    group_accuracy = _safe_divide(col("n_right"), col("n_rows"))
    return counts.select(
        *by,
        "n_rows",
        group_accuracy.alias("accuracy"),
        transform("tallies", to_metrics).alias("per_class"),
    )


def per_class_report(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return ``name, precision, recall, f1, support`` per class, plus the group's ``accuracy``; 0/0 yields 0."""
    return _compute_class_metrics(predictions, by, classes).select(
        *by, inline("per_class"), "accuracy"
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return ``name, precision, recall, f1, support`` per class, plus 'accuracy', 'macro avg' and 'weighted avg' rows."""

    def macro_average(metric: str) -> Column:
        return aggregate(
            "per_class", lit(0.0), lambda acc, row: acc + row[metric]
        ) / len(classes)

    def weighted_average(metric: str) -> Column:
        weighted_sum = aggregate(
            "per_class", lit(0.0), lambda acc, row: acc + row[metric] * row["support"]
        )
        return _safe_divide(weighted_sum, col("n_rows"))

    summaries = {
        "accuracy": lambda _: col("accuracy"),
        "macro avg": macro_average,
        "weighted avg": weighted_average,
    }
    summary_rows = [
        struct(
            lit(name).alias("name"),
            *[summarize(metric).alias(metric) for metric in _METRIC_NAMES],
            col("n_rows").alias("support"),
        )
        for name, summarize in summaries.items()
    ]
    return _compute_class_metrics(predictions, by, classes).select(
        *by, inline(concat("per_class", array(*summary_rows)))
    )


def log_loss(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows, log_loss`` (mean negative log-likelihood). Probabilities are clipped to keep the loss finite."""
    row_loss = -log(greatest(get("probability", "label"), lit(_MIN_PROBABILITY)))
    return scores.groupBy(*by).agg(
        count("*").alias("n_rows"), avg(row_loss).alias("log_loss")
    )
