"""Fitting, saving and loading feature scalers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskmatch.models.network import Scaler
from riskmatch.operators.quantiles import ValueRange, exact_quantiles
from riskmatch.operators.scoring import FEATURE_COLS
from riskmatch.schemas import DOUBLE, STRING, create_local_df, build_schema

SCALER_SCHEMA = build_schema(
    kind=STRING, centers=ArrayType(DOUBLE), scales=ArrayType(DOUBLE)
)


def fit_standard_scaler(features_df: DataFrame) -> Scaler:
    """Fit each feature's mean and standard deviation. Empty input gives an identity scaler."""
    stats = _compute_summary_stats(features_df)
    return (
        _build_standard_scaler(stats)
        if stats[0].size
        else _build_scaler([(0.0, 1.0)] * len(FEATURE_COLS))
    )


def fit_scalers(features_df: DataFrame) -> dict[str, Scaler]:
    """Fit standard, min-max and robust scalers. Empty input gives an empty dict.

    The robust scaler uses exact quartiles, which take several scans of `features_df`.
    """
    stats = _compute_summary_stats(features_df)
    if not stats[0].size:
        return {}
    value_ranges = {
        name: ValueRange(s.low, s.high, s.size) for name, s in zip(FEATURE_COLS, stats)
    }
    quartiles = exact_quantiles(features_df, value_ranges, [0.25, 0.5, 0.75]).values()
    return {
        "standard": _build_standard_scaler(stats),
        "minmax": _build_scaler([(s.low, s.high - s.low) for s in stats]),
        "robust": _build_scaler([(median, q3 - q1) for q1, median, q3 in quartiles]),
    }


def scalers_to_df(spark: SparkSession, scalers: Mapping[str, Scaler]) -> DataFrame:
    """Convert scalers to a DataFrame with the model table's `centers` and `scales` columns."""
    records = [
        {
            "kind": kind,
            "centers": scaler.centers.tolist(),
            "scales": scaler.scales.tolist(),
        }
        for kind, scaler in scalers.items()
    ]
    return create_local_df(spark, records, SCALER_SCHEMA)


def load_scaler(scalers_df: DataFrame, kind: str) -> Scaler:
    row = scalers_df.where(F.col("kind") == kind).first()
    if row is None:
        raise ValueError(f"there is no scaler of kind {kind!r}")
    return Scaler(np.array(row.centers), np.array(row.scales))


def _compute_summary_stats(features_df: DataFrame) -> Row:
    agg_exprs = (
        f"struct(count(*) AS size, min({name}) AS low, max({name}) AS high,"
        f" avg({name}) AS mean, stddev_pop({name}) AS spread) AS {name}"
        for name in FEATURE_COLS
    )
    return features_df.selectExpr(*agg_exprs).first()


def _build_standard_scaler(stats: Sequence[Row]) -> Scaler:
    # Rounding error can give a constant feature a tiny nonzero stddev, so check its range instead.
    return _build_scaler([(s.mean, s.spread if s.low < s.high else 0.0) for s in stats])


def _build_scaler(feature_params: Sequence[tuple[float, float]]) -> Scaler:
    """Build a scaler from (center, scale) pairs. Features with zero scale are only centered."""
    centers, scales = np.array(feature_params).T
    return Scaler(centers, np.where(scales == 0, 1.0, scales))
