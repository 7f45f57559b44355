"""Maximum-likelihood estimation of Box-Cox exponents in a single scan.

The likelihood of an exponent depends on the variance of the transformed values, which would
normally take one scan per candidate. Instead, Spark aggregates the log values into narrow bins.
Two weighted points per bin reproduce its count, mean, variance and skewness (Gaussian quadrature),
which gives the likelihood of any exponent to about eleven digits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPONENT_LIMITS = (-2.0, 2.0)

# The logs of all positive doubles span a range of less than 1,500, which bounds the bin count.
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class BoxCoxFit:
    """The Box-Cox fit for one feature.

    `exponent` and `log_likelihood` are None if there are fewer than two distinct values.
    """

    feature: str
    n_values: int
    exponent: float | None = None
    log_likelihood: float | None = None


def fit_exponents(df: DataFrame, columns: Sequence[str]) -> list[BoxCoxFit]:
    """Fit a Box-Cox exponent for each column, using only its finite positive values."""
    bins = (
        df.select(F.posexplode(F.array(*columns)).alias("column", "value"))
        .where((F.col("value") > 0) & (F.col("value") < math.inf))
        .select("column", F.ln("value").alias("log"))
        .groupBy("column", F.floor(F.col("log") * _BINS_PER_UNIT))
        .agg(
            F.count("*").alias("n"),
            F.avg("log").alias("center"),
            F.when(F.min("log") < F.max("log"), F.stddev_pop("log")).alias("spread"),
            F.skewness("log").alias("skewness"),
        )
        .toArrow()
        .to_pandas()
        .fillna(0.0)
    )
    return [
        _fit_exponent(name, bins[bins["column"] == i]) for i, name in enumerate(columns)
    ]


def _fit_exponent(feature: str, bins: pd.DataFrame) -> BoxCoxFit:
    n_values = int(bins["n"].sum())
    if len(bins) < 2 and not bins["spread"].any():
        return BoxCoxFit(feature, n_values)
    counts, means, stddevs, skews = (
        bins[["n", "center", "spread", "skewness"]].to_numpy().T
    )
    half_width = np.sqrt(1 + skews**2 / 4)
    left_nodes = skews / 2 - half_width
    right_nodes = skews / 2 + half_width
    log_values = np.concatenate(
        [means + stddevs * left_nodes, means + stddevs * right_nodes]
    )
    weights = np.concatenate([counts * right_nodes, counts * -left_nodes]) / np.tile(
        2 * half_width, 2
    )

    low, high = EXPONENT_LIMITS
    while high - low > 1e-7:
        grid = np.linspace(low, high, 11)
        best_index = int(
            np.argmax(
                [_log_likelihood(log_values, weights, exponent) for exponent in grid]
            )
        )
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, len(grid) - 1)]
    exponent = float(grid[best_index])
    return BoxCoxFit(
        feature, n_values, exponent, _log_likelihood(log_values, weights, exponent)
    )


def _log_likelihood(
    log_values: np.ndarray, weights: np.ndarray, exponent: float
) -> float:
    # Transform relative to the value with the largest power to avoid overflow.
    reference_log = log_values.max() if exponent > 0 else log_values.min()
    shifted = log_values - reference_log
    transformed = np.expm1(exponent * shifted) / exponent if exponent else shifted
    variance = np.average(
        (transformed - np.average(transformed, weights=weights)) ** 2, weights=weights
    )
    log_variance = math.log(variance) + 2 * exponent * reference_log
    return float(
        (exponent - 1) * (weights @ log_values) - weights.sum() / 2 * log_variance
    )
