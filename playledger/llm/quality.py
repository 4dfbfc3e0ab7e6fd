"""Classify document quality with regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance and
then towards the pooled diagonal (Friedman, "Regularized discriminant analysis", JASA 1989), which
keeps it invertible with few examples or constant features. Fitting needs only each class's count,
sums and sums of products, so Spark aggregates every labelled row without sampling.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, expr

from playledger.llm.batches import map_texts
from playledger.llm.documents import get_valid_labels, sanitize_text
from playledger.llm.text_statistics import FEATURE_NAMES, TextStatistics
from playledger.operators.skew import spread_join
from playledger.sources.tasks import ship_package_to_executors
from playledger.sources.workspace import stage

POOLING = 0.1
SHRINKAGE = 0.1
THRESHOLD = 0.3
MAX_BROADCAST_IDS = 1_000_000

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class ClassMoments:
    """The count, mean and covariance of a class's training examples."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class QuadraticDiscriminant:
    """A binary classifier that scores feature vectors by the difference in class log densities.

    Each covariance is Cholesky-factored once, as ``L L'``. The inverse of ``L`` is cached, so a
    Mahalanobis distance takes one matrix product and a log determinant is a sum over its diagonal.
    If a class has no examples, a warning is issued and every row gets the smoothed prior of label 1.
    """

    def __init__(
        self,
        class_moments: dict[int, ClassMoments],
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> None:
        counts = [
            class_moments[label].count if label in class_moments else 0
            for label in (0, 1)
        ]
        self._prior_log_odds = np.log((counts[1] + 1) / (counts[0] + 1))
        self._factors: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        if not all(counts):
            warnings.warn(
                f"examples of labels 0 and 1 are needed, but there are {counts}"
            )
            return
        pooled_cov = sum(
            moments.count * moments.covariance for moments in class_moments.values()
        ) / sum(counts)
        diagonal = np.diag(shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE)
        for label, moments in class_moments.items():
            blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
            cholesky_factor = np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + diagonal
            )
            self._factors[label] = moments.mean, np.linalg.inv(cholesky_factor)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each feature vector."""
        log_odds = np.full(len(features), self._prior_log_odds)
        for label, (mean, whitening) in sorted(self._factors.items()):
            squared_distances = np.square((features - mean) @ whitening.T).sum(axis=1)
            log_density = np.log(np.diag(whitening)).sum() - squared_distances / 2
            log_odds += log_density if label else -log_density
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Apply :meth:`probabilities` to a feature column produced by :func:`statistics`."""
        ship_package_to_executors()

        def score_rows(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    rows.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
                )
            )

        return arrow_udf(score_rows, "double")(features)


def statistics(text: Column) -> Column:
    """Compute each full text's transformed statistics as an array in ``FEATURE_NAMES`` order."""
    extractor = TextStatistics()
    return map_texts(
        lambda texts: [*map(extractor, texts.to_pylist())], text, "array<double>"
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QuadraticDiscriminant:
    """Fit the classifier on documents labelled 1 (good) or 0 (bad) in ``labels (doc_id, label)``.

    Text is never shuffled. With up to ``MAX_BROADCAST_IDS`` labels, a broadcast semi-join filters
    the documents before feature extraction. With more, features are extracted for all documents and
    only the features are joined.
    """
    labelled_ids = get_valid_labels(labels, like=docs).select("doc_id")
    if labelled_ids.count() <= MAX_BROADCAST_IDS:
        docs = docs.join(broadcast(labelled_ids), "doc_id", "left_semi")
    return QuadraticDiscriminant(
        _compute_class_moments(_extract_features(docs), labels), pooling, shrinkage
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Train as in :func:`fit` and return each row's ``doc_id`` and ``score``, reading text once.

    A score depends only on the full text, regardless of length, and null text is scored as empty.
    Null ids and labels are excluded from training. Duplicate rows are each counted and scored, and
    other columns are ignored. Empty input returns no rows.
    """
    features = stage(_extract_features(docs), "statistics")
    model = QuadraticDiscriminant(
        _compute_class_moments(features, labels), pooling, shrinkage
    )
    return features.select("doc_id", model.score(col("statistics")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QuadraticDiscriminant, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged and without a shuffle."""
    extractor = TextStatistics()

    def score_texts(texts: pa.Array) -> np.ndarray:
        return model.probabilities(np.array([*map(extractor, texts.to_pylist())]))

    return docs.filter(map_texts(score_texts, sanitize_text(), "double") >= threshold)


def _extract_features(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", statistics(sanitize_text()).alias("statistics"))


def _compute_class_moments(
    features: DataFrame, labels: DataFrame
) -> dict[int, ClassMoments]:
    n_features = len(FEATURE_NAMES)
    upper_indices = np.triu_indices(n_features)
    terms = [f"statistics[{i}]" for i in range(n_features)]
    terms += [f"statistics[{i}] * statistics[{j}]" for i, j in zip(*upper_indices)]
    aggregates = (
        spread_join(features, get_valid_labels(labels, like=features), ["doc_id"])
        .groupBy("label")
        .agg(F.count("*"), *(avg(expr(term)) for term in terms))
    )
    class_moments = {}
    for label, count, *means in aggregates.collect():
        mean = np.array(means[:n_features])
        second_moments = np.zeros((n_features, n_features))
        second_moments[upper_indices] = second_moments.T[upper_indices] = means[
            n_features:
        ]
        class_moments[label] = ClassMoments(
            count, mean, second_moments - np.outer(mean, mean)
        )
    return class_moments
