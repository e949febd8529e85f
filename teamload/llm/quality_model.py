"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics of a text. The
class covariances are shrunk towards a common scaled identity, factored once by
Cholesky, and a text's score is the difference of the two log densities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import id_remainder, read_corpus
from teamload.llm.labelled import measured, text_statistics, training_texts


class Discriminant(NamedTuple):
    """Scale of the statistics and, for each class, mean, inverse Cholesky factor and log weight."""

    centre: np.ndarray
    spread: np.ndarray
    classes: list[tuple[np.ndarray, np.ndarray, float]]
    share: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1; the share of label 1 where only one class was seen."""
        if len(self.classes) < 2:
            return np.full(len(values), self.share)
        scaled = (values - self.centre) / self.spread
        low, high = (weight - 0.5 * (((scaled - mean) @ factor.T) ** 2).sum(1) for mean, factor, weight in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit_discriminant(values: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
    """Means, shrunk covariances and weights of the classes 0 and 1."""
    if len(set(labels)) < 2:
        return Discriminant(np.zeros(0), np.ones(0), [], float(labels.mean()) if len(labels) else 0.5)
    centre, spread = values.mean(0), values.std(0) + 1e-6
    scaled, classes = (values - centre) / spread, []
    for label in (0, 1):
        own = scaled[labels == label]
        covariance = np.cov(own, rowvar=False, bias=True)
        target = np.eye(len(centre)) * max(np.trace(covariance) / len(centre), 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        classes.append((own.mean(0), np.linalg.inv(factor), np.log(len(own) / len(scaled)) - np.log(np.diag(factor)).sum()))
    return Discriminant(centre, spread, classes, float(labels.mean()))


def fit_quality(documents: DataFrame, labels: DataFrame, folds: int = 5) -> Discriminant:
    """Model of ``labels.quality``, fitted on a bounded number of documents outside fold 0."""
    rows = measured(training_texts(documents, labels, "quality", folds), text_statistics).select("label", "features").toPandas()
    values = np.array(rows["features"].tolist(), float).reshape(len(rows), -1)
    return fit_discriminant(values, rows["label"].to_numpy())


def quality_scores(documents: DataFrame, model: Discriminant) -> DataFrame:
    """The given columns without ``text``, with ``score``: how likely each text is of good quality."""
    scored = measured(documents, lambda data, offsets: model.score(text_statistics(data, offsets))[:, None])
    return scored.withColumn("score", F.element_at("features", 1)).drop("features")


def quality_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of the fit."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = fit_quality(documents, read_corpus(spark, tables_dir, "labels"))
    return quality_scores(documents.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
