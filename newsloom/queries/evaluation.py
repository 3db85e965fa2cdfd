"""Evaluation metrics for previously trained classifiers, computed from their logged class probabilities."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.scores import is_class_code
from newsloom.operators import curves, metrics, score_log
from newsloom.queries.inputs import Inputs

_EVALUATION_KEYS = ("model_name", "split")

CLASS_NAMES_SQL = "(['Ciências', 'Eventos', 'Informes', 'Vagas'])"

VALID_SCORES_SQL = """
SELECT DISTINCT *, list_max(probability) AS confidence, list_position(probability, confidence) - 1 AS prediction
FROM class_scores
WHERE len(probability) = 4 AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 4
"""

LABELLED_SCORES_SQL = f"SELECT * FROM ({VALID_SCORES_SQL}) WHERE label BETWEEN 0 AND 3"

CLASS_SCORES_SQL = f"""
SELECT model_name, split, class_code::INT AS class_code, probability[class_code + 1] AS score,
       label = class_code AS is_positive
FROM (SELECT *, unnest(range(4)) AS class_code FROM ({LABELLED_SCORES_SQL}))
"""


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, outcome: str
) -> DataFrame:
    return score_log.labelled_scores(
        Inputs(spark, data_dir).read("class_scores"),
        *_EVALUATION_KEYS,
        "label",
        outcome,
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and split."""
    return metrics.accuracy(
        _load_labelled_scores(spark, data_dir, "prediction"), _EVALUATION_KEYS
    )


ACCURACY_SQL = f"""
SELECT model_name, split, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_right,
       n_right / n_rows AS accuracy
FROM ({LABELLED_SCORES_SQL}) GROUP BY model_name, split
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and split, including cells with a zero count."""
    return metrics.confusion_matrix(
        _load_labelled_scores(spark, data_dir, "prediction"), _EVALUATION_KEYS
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, split, (cell // 4)::INT AS label, (cell % 4)::INT AS prediction,
       count(*) FILTER (cell = own_cell) AS n_rows
FROM (SELECT model_name, split, 4 * label + prediction AS own_cell, unnest(range(16)) AS cell
      FROM ({LABELLED_SCORES_SQL}))
GROUP BY model_name, split, cell
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and average rows, per model and split."""
    return metrics.classification_report(
        _load_labelled_scores(spark, data_dir, "prediction"), _EVALUATION_KEYS
    )


# Expects a relation "predictions" with model_name, split, label and prediction.
REPORT_FROM_PREDICTIONS_SQL = f"""
WITH per_class AS (
    SELECT model_name, split, {CLASS_NAMES_SQL}[code + 1] AS name,
           coalesce(avg((label = code)::INT) FILTER (prediction = code), 0) AS precision,
           coalesce(avg((prediction = code)::INT) FILTER (label = code), 0) AS recall,
           if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
           count(*) FILTER (label = code) AS support
    FROM (SELECT *, unnest(range(4)) AS code FROM predictions) GROUP BY model_name, split, code)
SELECT * FROM per_class
UNION ALL
SELECT model_name, split, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM per_class GROUP BY model_name, split
UNION ALL
SELECT model_name, split, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY model_name, split
UNION ALL
SELECT model_name, split, 'accuracy', avg((label = prediction)::INT) AS share, share, share, count(*)
FROM predictions GROUP BY model_name, split
"""

CLASSIFICATION_REPORT_SQL = f"WITH predictions AS ({LABELLED_SCORES_SQL}) SELECT * FROM ({REPORT_FROM_PREDICTIONS_SQL})"


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest true and false positive rates at every score threshold, per model and split."""
    return curves.roc_curve(
        curves.threshold_counts(
            _load_labelled_scores(spark, data_dir, "probability"), _EVALUATION_KEYS
        ),
        _EVALUATION_KEYS,
    )


ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, split, class_code, score AS threshold,
       count(*) FILTER (is_positive) OVER so_far AS true_positives,
       count(*) FILTER (NOT is_positive) OVER so_far AS false_positives,
       true_positives / nullif(count(*) FILTER (is_positive) OVER curve, 0) AS tpr,
       false_positives / nullif(count(*) FILTER (NOT is_positive) OVER curve, 0) AS fpr
FROM ({CLASS_SCORES_SQL})
WINDOW curve AS (PARTITION BY model_name, split, class_code),
       so_far AS (PARTITION BY model_name, split, class_code ORDER BY score DESC)
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest precision and recall at every score threshold, per model and split."""
    counts = curves.threshold_counts(
        _load_labelled_scores(spark, data_dir, "probability"), _EVALUATION_KEYS
    )
    return curves.precision_recall_curve(counts, _EVALUATION_KEYS)


PRECISION_RECALL_CURVE_SQL = f"""
SELECT model_name, split, class_code, threshold, true_positives + false_positives AS n_selected,
       true_positives / n_selected AS precision, tpr AS recall
FROM ({ROC_CURVE_SQL})
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each class's ROC AUC to within 0.005, per model and split."""
    return curves.roc_auc(
        _load_labelled_scores(spark, data_dir, "probability"), _EVALUATION_KEYS
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's mean predicted probability and observed positive rate in ten score bins."""
    return curves.calibration_curve(
        _load_labelled_scores(spark, data_dir, "probability"), _EVALUATION_KEYS
    )


CALIBRATION_CURVE_SQL = f"""
SELECT model_name, split, class_code, least(floor(10 * score), 9)::INT AS bin, count(*) AS n_rows,
       avg(score) AS mean_score, avg(is_positive::INT) AS positive_rate
FROM ({CLASS_SCORES_SQL}) GROUP BY ALL
"""


def class_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution per model and split, including rows with invalid probabilities."""
    labelled = (
        Inputs(spark, data_dir).read("class_scores").filter(is_class_code("label"))
    )
    return metrics.class_proportions(
        labelled.select("score_id", *_EVALUATION_KEYS, "label").distinct(),
        _EVALUATION_KEYS,
    )


CLASS_PROPORTIONS_SQL = """
SELECT model_name, split, code::INT AS label, count(*) FILTER (given = code) AS n_rows, n_rows / count(*) AS share
FROM (SELECT DISTINCT score_id, model_name, split, label AS given, unnest(range(4)) AS code
      FROM class_scores WHERE label BETWEEN 0 AND 3)
GROUP BY model_name, split, code
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multiclass log loss (the training objective) per model and split."""
    return metrics.log_loss(
        _load_labelled_scores(spark, data_dir, "probability"), _EVALUATION_KEYS
    )


LOG_LOSS_SQL = f"""
SELECT model_name, split, count(*) AS n_rows, avg(-ln(greatest(probability[label + 1], 1e-16))) AS log_loss
FROM ({LABELLED_SCORES_SQL}) GROUP BY model_name, split
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained row counts and test accuracy per confidence threshold, for tuning pseudo-labelling."""
    return score_log.threshold_sweep(Inputs(spark, data_dir).read("class_scores"))


THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, pct::INT AS threshold_pct, count(*) FILTER (confidence >= pct / 100 AND split = 'pool') AS pool_kept,
       count(is_right) FILTER (confidence >= pct / 100) AS test_kept,
       avg(is_right) FILTER (confidence >= pct / 100) AS test_accuracy
FROM (SELECT *, unnest(range(25, 101, 5)) AS pct,
             if(split = 'test' AND label BETWEEN 0 AND 3, (label = prediction)::INT, NULL) AS is_right
      FROM ({VALID_SCORES_SQL}))
GROUP BY model_name, pct
"""
