"""Supervised pipeline: train on hand labels, pseudo-label the rest of the corpus, and retrain on the pseudo-labels."""

import logging
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from newsloom.functions.scores import class_code, confidence, argmax_class, argmax_code
from newsloom.functions.text import combined
from newsloom.models.boosting import PLAIN, REGULARIZED, BoostingSettings
from newsloom.models.classifier import (
    CLASSIFY_THRESHOLD,
    TRAINING_FIELDS,
    TextClassifier,
    term_importance,
)
from newsloom.operators import corpus, curves, metrics, tfidf
from newsloom.operators.joins import join_by_id
from newsloom.operators.labels import (
    select_confident_labels,
    is_usable_example,
    count_skipped_labels,
)
from newsloom.operators.lexicon import Lexicon
from newsloom.operators.sampling import train_test_split
from newsloom.operators.score_log import PSEUDO_LABEL_THRESHOLD
from newsloom.operators.word_cloud import top_terms
from newsloom.session import checkpoint, run_concurrently
from newsloom.sources.store import Outputs, Run, Store, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for a classifier, and the name under which its model and report are published.

    By default the vocabulary is fitted on all examples and duplicate texts may appear in both the train and
    test splits. ``strict_holdout`` prevents both kinds of leakage, giving lower but unbiased test metrics.
    """

    name: str
    boosting: BoostingSettings
    test_share: float = 0.1
    split_seed: int = 42
    strict_holdout: bool = False


INITIAL_TRAINING = TrainingConfig("initial", PLAIN)
FINAL_TRAINING = TrainingConfig("final", REGULARIZED)


class _FitResult(NamedTuple):
    classifier: TextClassifier
    vocabulary: tfidf.FittedVocabulary
    examples: DataFrame


def _fit_classifier(
    texts: DataFrame, lexicon: Lexicon, store: Store, training: TrainingConfig
) -> _FitResult:
    """Train on ``row_id, target, combined``; the returned examples include ``normalized``, ``split`` and ``features``."""
    if training.strict_holdout:
        texts = corpus.deduplicate_by_text(texts, "row_id", "combined")
    normalized = lexicon.with_normalized(texts, "row_id", col("combined")).select(
        "row_id", "target", "normalized"
    )
    split_df = train_test_split(
        checkpoint(normalized), "row_id", training.test_share, training.split_seed
    )
    is_train = col("split") == "train"
    vocabulary = tfidf.fit_vocabulary(
        split_df.filter(is_train) if training.strict_holdout else split_df
    )
    vectorizer = tfidf.Vectorizer(vocabulary.table)
    examples = checkpoint(vectorizer.with_features(split_df, "row_id", TRAINING_FIELDS))
    classifier = TextClassifier.train(
        examples.filter(is_train), "row_id", vectorizer, training.boosting, store=store
    )
    return _FitResult(classifier, vocabulary, examples)


def _predict_examples(fit: _FitResult) -> DataFrame:
    return fit.examples.select(
        "row_id", "target", "split", fit.classifier.probabilities().alias("probability")
    )


def _with_class_codes(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {"label": class_code("target"), "prediction": argmax_code("probability")}
    )


def _build_report_tables(
    fit: _FitResult, predictions: DataFrame, lexicon: Lexicon
) -> dict[str, DataFrame]:
    encoded = _with_class_codes(predictions)
    return {
        "word_cloud": top_terms(fit.examples, col("normalized"), lexicon.stop_words),
        "predictions": predictions,
        "per_class": metrics.classification_report(encoded, ["split"]),
        "test_confusion": metrics.confusion_matrix(
            encoded.filter(col("split") == "test")
        ),
    }


def publish_feature_matrix(
    features_df: DataFrame, vocabulary: tfidf.FittedVocabulary, store: Store, name: str
) -> Version:
    """Publish the sparse ``matrix`` of ``doc_id, term_id, weight`` with its ``vocabulary`` and its shape."""
    tables = {
        "matrix": tfidf.explode_features(features_df, "doc_id").select(
            "doc_id", "term_id", "weight"
        ),
        "vocabulary": vocabulary.table,
    }
    return store.publish(
        name,
        tables,
        {"n_documents": vocabulary.n_documents, "n_terms": vocabulary.n_terms},
    )


def train_on_hand_labels(
    labels: DataFrame,
    lexicon: Lexicon,
    store: Store,
    training: TrainingConfig = INITIAL_TRAINING,
) -> Outputs:
    """Train a classifier on the valid hand labels and publish the ``model`` and its ``report``.

    The report's ``predictions`` table contains every example, with its ``label_id`` as ``row_id``.
    """
    skipped_counts = count_skipped_labels(labels).first().asDict()
    log.info(
        "Skipping %(n_without_text)d hand labels without text and %(n_unknown_class)d of unknown class",
        skipped_counts,
    )
    texts = labels.filter(is_usable_example()).select(
        col("label_id").alias("row_id"), "target", combined().alias("combined")
    )
    fit = _fit_classifier(texts, lexicon, store, training)

    def publish_report() -> Version:
        tables = _build_report_tables(fit, checkpoint(_predict_examples(fit)), lexicon)
        return store.publish(f"reports/{training.name}", tables, skipped_counts)

    publish_model = partial(fit.classifier.save, store, training.name, asdict(training))
    model, report = run_concurrently(store.spark, publish_model, publish_report)
    return {"model": model, "report": report}


def classify(
    articles: DataFrame,
    classifier: TextClassifier,
    lexicon: Lexicon,
    threshold: float = CLASSIFY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, combined, target, probability`` for articles that pass the confidence threshold."""
    confident_predictions = select_confident_labels(
        classifier.score_articles(articles, lexicon), threshold, classifier.classes
    )
    return confident_predictions.select(
        "doc_id", combined().alias("combined"), "target", "probability"
    )


def label_pool(
    articles: DataFrame,
    labels: DataFrame,
    classifier: TextClassifier,
    lexicon: Lexicon,
    store: Store,
    threshold: float = PSEUDO_LABEL_THRESHOLD,
) -> Outputs:
    """Publish a ``dataset`` of deduplicated unlabelled ``articles`` with confident pseudo-labels, plus ``class_counts``."""
    deduplicated = corpus.deduplicate_by_text(
        articles.select("doc_id", "title", "content"), "doc_id"
    )
    candidates = corpus.exclude_labelled(deduplicated, labels, "content")
    with store.draft("datasets/pseudo_labelled") as dataset:
        dataset.write(articles=classify(candidates, classifier, lexicon, threshold))
        dataset.write(
            class_counts=dataset.table("articles")
            .groupBy("target")
            .agg(count("*").alias("n_rows"))
        )
    return {"dataset": dataset}


def pseudo_label(
    articles: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon,
    run: Run,
    training: TrainingConfig = INITIAL_TRAINING,
    threshold: float = PSEUDO_LABEL_THRESHOLD,
) -> Outputs:
    """Train the initial classifier and pseudo-label the remaining articles; return ``model``, ``report`` and ``dataset``."""
    training_outputs = run.stage(
        "first_model",
        partial(train_on_hand_labels, labels, lexicon, run.store, training),
    )
    classifier = TextClassifier.from_version(training_outputs["model"])
    publish_pseudo_labels = partial(
        label_pool, articles, labels, classifier, lexicon, run.store, threshold
    )
    return training_outputs | run.stage("pseudo_labels", publish_pseudo_labels)


def _predict_hand_labelled(
    labels: DataFrame, classifier: TextClassifier, lexicon: Lexicon
) -> DataFrame:
    examples = corpus.deduplicate_by_text(labels, "label_id").filter(
        is_usable_example()
    )
    scored = classifier.score_articles(examples, lexicon, "label_id")
    return scored.select(
        col("label_id").alias("row_id"),
        "target",
        lit("hand").alias("split"),
        "probability",
    )


def self_train(
    pseudo_labelled: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon,
    store: Store,
    training: TrainingConfig = FINAL_TRAINING,
) -> Outputs:
    """Train on pseudo-labelled ``doc_id, combined, target`` only; publish the ``model``, ``features`` and ``report``.

    Held-out pseudo-labels only measure agreement with the model that generated them, so the report also
    evaluates the reloaded model on the deduplicated hand labels, as the 'hand' split.
    """
    fit = _fit_classifier(
        pseudo_labelled.select(col("doc_id").alias("row_id"), "target", "combined"),
        lexicon,
        store,
        training,
    )
    features_df = fit.examples.withColumnRenamed("row_id", "doc_id")
    model, features = run_concurrently(
        store.spark,
        lambda: fit.classifier.save(store, training.name, asdict(training)),
        lambda: publish_feature_matrix(
            features_df, fit.vocabulary, store, f"datasets/{training.name}_features"
        ),
    )

    hand_label_predictions = _predict_hand_labelled(
        labels, TextClassifier.from_version(model), lexicon
    )
    predictions = checkpoint(_predict_examples(fit).unionByName(hand_label_predictions))
    encoded = _with_class_codes(predictions)
    holdout_counts = curves.threshold_counts(
        encoded.filter(col("split") != "train"), ["split"]
    )
    tables = _build_report_tables(fit, predictions, lexicon) | {
        "roc": curves.roc_curve(holdout_counts, ["split"]),
        "precision_recall": curves.precision_recall_curve(holdout_counts, ["split"]),
        "class_proportions": metrics.class_proportions(encoded, ["split"]),
        "term_importance": term_importance(fit.classifier.trees),
    }
    return {
        "model": model,
        "features": features,
        "report": store.publish(f"reports/{training.name}", tables),
    }


def run_training_stages(
    articles: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon,
    run: Run,
    initial_training: TrainingConfig = INITIAL_TRAINING,
    final_training: TrainingConfig = FINAL_TRAINING,
) -> tuple[Outputs, Outputs]:
    """Run :func:`pseudo_label`, then :func:`self_train` on its dataset, and return the outputs of both."""
    initial_outputs = pseudo_label(articles, labels, lexicon, run, initial_training)
    examples = initial_outputs["dataset"].table("articles")
    return initial_outputs, run.stage(
        "final_model",
        partial(self_train, examples, labels, lexicon, run.store, final_training),
    )


def train_classifiers(
    articles: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon,
    store: Store,
    initial_training: TrainingConfig = INITIAL_TRAINING,
    final_training: TrainingConfig = FINAL_TRAINING,
) -> DataFrame:
    """Run both training stages and compare the two models on each distinct hand-labelled example.

    When restarted after an interruption, the job skips stages that completed with the same inputs and settings.
    """
    with store.run("train_classifiers") as run:
        initial_outputs, final_outputs = run_training_stages(
            articles, labels, lexicon, run, initial_training, final_training
        )

    initial_predictions = (
        initial_outputs["report"]
        .table("predictions")
        .select("row_id", col("probability").alias("first"))
    )
    final_predictions = (
        final_outputs["report"].table("predictions").filter(col("split") == "hand")
    )
    return join_by_id(final_predictions, initial_predictions, "row_id").select(
        col("row_id").alias("label_id"),
        "target",
        argmax_class("first").alias("first_prediction"),
        argmax_class("probability").alias("final_prediction"),
        confidence("probability").alias("final_probability"),
    )
