"""Vectorised inference on Arrow batches with a fitted scaler and dense neural network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmatch.functions.features import (
    INPUT_NAMES,
    PRETRAINED_TRANSFORMS,
    FeatureTransforms,
    model_inputs,
    scale,
)

N_INPUTS = len(INPUT_NAMES)

ACTIVATIONS = {
    "relu": lambda x: np.maximum(x, 0),
    "sigmoid": lambda x: 1 / (1 + np.exp(-x)),
    "linear": lambda x: x,
}

# Rows per forward pass; small enough to keep the activations in the CPU cache.
_BLOCK_ROWS = 2048


class Scorer(Protocol):
    """Interface for models that compute a risk score from the nine input features."""

    def inputs(self) -> list[Column]:
        """Return the unscaled feature columns, with this model's transforms applied."""

    def score(self, inputs: Sequence[Column]) -> Column:
        """Return the risk score, or null if an input or the score itself is not finite."""

    def label(self) -> Column:
        """Return the model name to report with the score."""


@dataclass(frozen=True, eq=False)
class Scaler:
    """Scales each feature as `(input - center) / scale`."""

    centers: np.ndarray
    scales: np.ndarray

    def __post_init__(self):
        if not self.centers.shape == self.scales.shape == (N_INPUTS,):
            raise ValueError(f"a scaler needs {N_INPUTS} centers and {N_INPUTS} scales")
        if not (
            np.isfinite([self.centers, self.scales]).all() and (self.scales > 0).all()
        ):
            raise ValueError("a scaler needs finite centers and finite scales above 0")

    def columns(self, inputs: Sequence[Column]) -> list[Column]:
        return scale(inputs, self.centers, self.scales)

    def apply(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Convert Arrow columns to a scaled matrix with one row per feature."""
        if len(inputs) != N_INPUTS:
            raise ValueError(f"expected {N_INPUTS} inputs, got {len(inputs)}")
        with np.errstate(all="ignore"):
            return (to_feature_matrix(inputs) - self.centers[:, None]) / self.scales[
                :, None
            ]


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer: unit j outputs `activation(biases[j] + sum_i(weights[j][i] * x[i]))`."""

    activation: str
    weights: np.ndarray
    biases: np.ndarray

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        # BLAS may use a different summation order for some rows of a batch. `einsum` uses the same
        # order for every row, so identical profiles get identical scores.
        pre_activation = np.einsum("ji,in->jn", self.weights, inputs)
        pre_activation += self.biases[:, None]
        return ACTIVATIONS[self.activation](pre_activation)


@dataclass(frozen=True, eq=False)
class RiskModel:
    """Feature transforms, a scaler and a network fitted together. The first output is the score.

    Inference runs in NumPy. As column expressions, even a small network exceeds the JVM's method
    size limit for JIT compilation and runs several times slower.
    """

    name: str
    scaler: Scaler
    layers: tuple[Layer, ...]
    transforms: FeatureTransforms = PRETRAINED_TRANSFORMS

    def __post_init__(self):
        def require(condition: bool, message: str) -> None:
            if not condition:
                raise ValueError(f"model {self.name!r}: {message}")

        require(len(self.layers) > 0, "there are no layers")
        input_dim = N_INPUTS
        for layer_idx, layer in enumerate(self.layers):
            require(
                layer.activation in ACTIVATIONS,
                f"unknown activation {layer.activation!r}",
            )
            require(
                layer.biases.size > 0
                and layer.weights.shape == (layer.biases.size, input_dim),
                f"layer {layer_idx} needs one row of {input_dim} weights for each bias",
            )
            require(
                np.isfinite(layer.weights).all() and np.isfinite(layer.biases).all(),
                f"layer {layer_idx} is not finite",
            )
            input_dim = layer.biases.size

    def label(self) -> Column:
        return F.lit(self.name)

    def inputs(self, wealth: Column | None = None) -> list[Column]:
        return model_inputs(self.transforms, wealth)

    def score(self, inputs: Sequence[Column]) -> Column:
        return self.scoring_udf()(*inputs)

    def scoring_udf(self):
        """Return an Arrow UDF that scores the nine unscaled inputs, for DataFrames or SQL."""

        @F.arrow_udf("double")
        def risk_score(*inputs: pa.Array) -> pa.Array:
            scores = self._forward(self.scaler.apply(inputs))
            return pa.array(scores, mask=~np.isfinite(scores))

        return risk_score

    def scores_without_each(self, inputs: Sequence[Column]) -> Column:
        """Return an array of nine ablation scores, each with one scaled feature set to 0."""

        @F.arrow_udf("array<double>")
        def ablation_scores(*inputs: pa.Array) -> pa.Array:
            scaled = self.scaler.apply(inputs)
            scores = np.empty((scaled.shape[1], N_INPUTS))
            for feature_idx in range(N_INPUTS):
                ablated = scaled.copy()
                ablated[feature_idx] = 0
                scores[:, feature_idx] = self._forward(ablated)
            offsets = np.arange(0, scores.size + 1, N_INPUTS, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        return ablation_scores(*inputs)

    def _forward(self, scaled: np.ndarray) -> np.ndarray:
        """Score each column of `scaled`, returning NaN for columns with non-finite values."""
        finite_idx = np.flatnonzero(np.isfinite(scaled).all(axis=0))
        scores = np.full(scaled.shape[1], np.nan)
        with np.errstate(all="ignore"):
            for start in range(0, len(finite_idx), _BLOCK_ROWS):
                block_idx = finite_idx[start : start + _BLOCK_ROWS]
                # Pad with an extra column so a single sample is not summed as a dot product.
                activations = scaled.take(np.append(block_idx, block_idx[0]), axis=1)
                for layer in self.layers:
                    activations = layer.apply(activations)
                scores[block_idx] = activations[0, :-1]
        return scores


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow columns as the rows of a matrix, converting nulls to NaN."""
    float_columns = (column.cast(pa.float64(), safe=False) for column in columns)
    return np.stack([column.to_numpy(zero_copy_only=False) for column in float_columns])
