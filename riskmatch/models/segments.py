"""Segmentation with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.sources.files import stage

_SEED = 7

# Convergence threshold for centroid movement, in units of the scaled features.
_TOLERANCE = 0.01


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], n_segments: int, max_passes: int = 1000
) -> DataFrame:
    """Add each row's `segment` and its Euclidean `distance` to that segment's centroid.

    Raises RuntimeError if k-means does not converge within `max_passes` iterations.
    """
    df = stage(df)
    if df.isEmpty():
        return df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
    features_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    kmeans = KMeans(
        k=n_segments,
        predictionCol="segment",
        maxIter=max_passes + 1,
        tol=_TOLERANCE,
        seed=_SEED,
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter > max_passes:
        raise RuntimeError(f"the segments have not settled after {max_passes} passes")
    clustered_df = model.transform(features_df).drop("features")
    # The fitted centroids lag the final assignment by one iteration, so recompute them.
    mean_exprs = (F.avg(name).alias(f"_mean_{name}") for name in feature_cols)
    centroids_df = clustered_df.groupBy("segment").agg(*mean_exprs)
    squared_dist = " + ".join(
        f"({name} - _mean_{name}) * ({name} - _mean_{name})" for name in feature_cols
    )
    return clustered_df.join(F.broadcast(centroids_df), "segment").select(
        *df.columns, "segment", F.sqrt(F.expr(squared_dist)).alias("distance")
    )
