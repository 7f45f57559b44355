"""Linear and logistic regression models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Logits are clipped to this magnitude so that probabilities never round to 0 or 1.
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    weights: tuple[float, ...]
    n_rows: int

    def value(self, features: Sequence[Column | str]) -> Column:
        columns = (
            F.col(feature) if isinstance(feature, str) else feature
            for feature in features
        )
        terms = (
            column * weight
            for column, weight in zip(columns, self.weights, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Sequence[Column | str]) -> Column:
        logit = F.greatest(
            F.least(self.value(features), F.lit(_MAX_LOGIT)), F.lit(-_MAX_LOGIT)
        )
        return 1 / (1 + F.exp(-logit))


def fit_ridge(
    rows: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> LinearFit | None:
    """Fit a ridge regression in a single scan, or return None if there are no rows.

    Minimises the sum of squared errors plus `l2_penalty` times the sum of squared weights. Spark
    aggregates the Gram matrix, and the driver solves the resulting normal equations.
    """
    terms = ["1D", *features, label]
    triu_idx = np.triu_indices(len(terms))
    sums = rows.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*triu_idx))
    ).first()
    if sums[0] is None:
        return None
    gram = np.zeros((len(terms), len(terms)))
    gram[triu_idx] = gram.T[triu_idx] = list(sums)
    regularised_gram = gram[:-1, :-1] + np.diag([0.0] + [l2_penalty] * len(features))
    intercept, *weights = np.linalg.solve(regularised_gram, gram[:-1, -1]).tolist()
    return LinearFit(intercept, tuple(weights), round(sums[0]))


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Fit a logistic regression on rows labelled 0 or 1. With no such rows, it predicts 0.5."""
    labelled_df = rows.where(F.col(label).isin(0, 1))
    n_rows = labelled_df.count()
    if not n_rows:
        return LinearFit(0.0, (0.0,) * len(features), 0)
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    # L2 regularisation of 1 / n_rows keeps the weights finite on linearly separable data.
    model = LogisticRegression(
        labelCol=label, family="binomial", regParam=1 / n_rows, tol=1e-5
    ).fit(train_df)
    return LinearFit(
        model.intercept, tuple(model.coefficients.toArray().tolist()), n_rows
    )
