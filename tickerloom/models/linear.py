"""Linear models fitted with Spark ML and applied as plain column expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import clamp

RIDGE = 1e-4

# Bounds probabilities away from 0 and 1, where one misclassification would give infinite log loss.
MAX_LOG_ODDS = 10.0

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Evaluate the model on the current row."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the model's output from log odds to a probability."""
        return 1 / (1 + F.exp(-clamp(self.value(), -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def fit_regression(
    train_df: DataFrame, features: Sequence[str], label: str, fallback: LinearModel
) -> LinearModel:
    """Fit ridge regression in one pass; return ``fallback`` for empty data or a constant label."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        _log.warning(
            "%s has fewer than two outcomes to learn from, so a fixed rule is used",
            label,
        )
        return fallback
    return _fit(
        LinearRegression(regParam=RIDGE, solver="normal"), train_df, features, label
    )


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit logistic regression; use the smoothed base rate for empty data or a single class."""
    positives, negatives = train_df.agg(
        F.count_if(label), F.count_if(~F.col(label))
    ).first()
    if not (positives and negatives):
        _log.warning(
            "%s has fewer than two outcomes to learn from, so its base rate is used",
            label,
        )
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    return _fit(LogisticRegression(regParam=RIDGE, tol=1e-8), train_df, features, label)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> LinearModel:
    labelled = train_df.select(*features, F.col(label).cast("double").alias("label"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    model = estimator.fit(vectors)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )
