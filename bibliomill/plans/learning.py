"""Jobs that train models on the store.

Each supervised model is trained on labelled rows scraped before a cutoff time and evaluated on those scraped since,
alongside a constant baseline. Predictions always come from the saved and reloaded model.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bibliomill.functions.records import scraped_since
from bibliomill.models import citation_regressor, quartile_classifier, topic_classifier
from bibliomill.sources.scratch import stage
from bibliomill.sources.store import read_publications
from bibliomill.sources.tables import repartition_if_small
from bibliomill.sources.versions import Draft, Version, open_version

log = logging.getLogger(__name__)


class Learner(Protocol):
    """Interface for trainable model modules: a target column, a labelled-row predicate, ``fit`` and ``predict``."""

    TARGET: str
    IS_LABELLED: str

    def fit(self, training: DataFrame, model: Draft) -> None: ...

    def predict(self, publications: DataFrame, model: Version) -> DataFrame: ...


@dataclass(frozen=True)
class TrainingResult:
    """Labels and predictions for all publications, held-out ``quality`` metrics, and the published ``model``."""

    predictions: DataFrame
    quality: dict[str, float | None]
    model: Version


def _evaluate_accuracy(labelled: DataFrame) -> DataFrame:
    label_counts = labelled.groupBy("label").agg(
        expr("count_if(NOT held_out) AS taught"),
        expr("count_if(held_out) AS asked"),
        expr("count_if(held_out AND predicted = label) AS right"),
    )
    return label_counts.selectExpr(
        "try_divide(sum(right), sum(asked)) AS accuracy",
        "try_divide(min(struct(-taught, label, asked)).asked, sum(asked)) AS baseline_accuracy",
    )


def _evaluate_log_error(labelled: DataFrame) -> DataFrame:
    log_labels_df = labelled.selectExpr(
        "if(held_out, log1p(label), NULL) AS asked",
        "if(held_out, NULL, log1p(label)) AS taught",
        "predicted",
    )
    return log_labels_df.selectExpr(
        "sqrt(avg(pow(asked - log1p(predicted), 2))) AS log_error",
        "sqrt(var_pop(asked) + pow(avg(asked) - avg(taught), 2)) AS baseline_log_error",
    )


def _train(
    learner: Learner,
    evaluate: Callable[[DataFrame], DataFrame],
    publications: DataFrame,
    model: str,
    held_out_from: str,
) -> TrainingResult:
    target = learner.TARGET
    df = publications.withColumn("held_out", scraped_since(held_out_from))
    draft = Draft(open_version(publications.sparkSession, model), start_empty=True)
    learner.fit(df.filter(f"NOT held_out AND {learner.IS_LABELLED}"), draft)
    predictions = learner.predict(df, draft.version).select(
        "ingest_seq", "held_out", target, f"predicted_{target}"
    )
    predictions = stage(predictions, "predictions").df
    labelled = predictions.filter(learner.IS_LABELLED).toDF(
        "ingest_seq", "held_out", "label", "predicted"
    )
    draft.version.notes["quality"] = metrics = evaluate(labelled).first().asDict()
    log.info(
        "model of %s at %s, on rows scraped from %s: %s",
        target,
        model,
        held_out_from,
        metrics,
    )
    return TrainingResult(predictions, metrics, draft.publish())


def train_topic_model(
    spark: SparkSession, store: str, model: str, held_out_from: str
) -> TrainingResult:
    """Train a topic classifier on titles and abstracts to label publications that have no search keyword."""
    publications = repartition_if_small(read_publications(spark, store), "ingest_seq")
    return _train(
        topic_classifier, _evaluate_accuracy, publications, model, held_out_from
    )


def train_quartile_model(
    spark: SparkSession, store: str, model: str, held_out_from: str
) -> TrainingResult:
    """Train a classifier on ranked publications to impute journal quartiles better than weighted sampling does."""
    return _train(
        quartile_classifier,
        _evaluate_accuracy,
        read_publications(spark, store),
        model,
        held_out_from,
    )


def train_citation_model(
    spark: SparkSession, store: str, model: str, held_out_from: str
) -> TrainingResult:
    """Train a citation count regressor to impute missing counts and detect outliers."""
    return _train(
        citation_regressor,
        _evaluate_log_error,
        read_publications(spark, store),
        model,
        held_out_from,
    )
