"""Distributed full-batch training of risk networks.

Scanning a large table costs far more than evaluating a small network, so training uses
Levenberg-Marquardt, which needs tens of scans where gradient descent needs hundreds. In each
scan the executors accumulate the Gram matrix of the per-row gradients and residuals for all
networks being trained. Only these aggregates leave the executors, and their size is independent
of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.models.network import (
    N_INPUTS,
    Layer,
    RiskModel,
    Scaler,
    to_feature_matrix,
)
from riskmatch.models.scalers import fit_standard_scaler
from riskmatch.operators.scoring import FEATURE_COLS
from riskmatch.sources.files import stage

# Training stops when a step reduces the regularised loss by less than this fraction.
_MIN_GAIN = 2e-3
# It also stops when rejected steps push damping above this, as the loss can no longer improve.
_MAX_DAMPING = 1e9
_SEED = 1

# The derivative of each activation function, in terms of its output.
_ACTIVATION_DERIVATIVES = {
    "relu": lambda output: output > 0,
    "sigmoid": lambda output: output * (1 - output),
    "linear": np.ones_like,
}


@dataclass(frozen=True)
class Hyperparameters:
    """A network's hidden layer sizes and L2 penalty."""

    hidden: tuple[int, ...]
    penalty: float

    def shapes(self) -> list[tuple[int, int]]:
        """Return each layer's parameter shape: (units, inputs + 1), including the bias."""
        layer_sizes = [N_INPUTS, *self.hidden, 1]
        return [
            (n_units, n_inputs + 1)
            for n_inputs, n_units in zip(layer_sizes, layer_sizes[1:])
        ]

    def layers(self, parameters: np.ndarray) -> tuple[Layer, ...]:
        """Build the layers from a flat parameter vector.

        Without hidden layers this is linear regression; otherwise scores are bounded to [0, 1].
        """
        activations = ["relu"] * len(self.hidden) + [
            "sigmoid" if self.hidden else "linear"
        ]
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes()])
        blocks = map(np.reshape, np.split(parameters, end_offsets[:-1]), self.shapes())
        return tuple(
            Layer(f, block[:, :-1], block[:, -1])
            for f, block in zip(activations, blocks)
        )


@dataclass(frozen=True)
class ValidationResult:
    """The holdout error for a set of hyperparameters. `rmse` is None without holdout rows."""

    design: Hyperparameters
    n_rows: int
    rmse: float | None


class TrainingDataset:
    """Features and a `label`, staged for repeated scans and split into folds by client.

    A client's requests are correlated, so splitting them between training and validation would
    leak data and understate the error. Every network is trained to convergence. If that takes
    more than `max_scans`, training raises an error instead of returning an unconverged model.
    """

    def __init__(self, rows: DataFrame, n_folds: int, max_scans: int = 500):
        self.max_scans = max_scans
        fold = F.pmod(F.xxhash64("client_id"), F.lit(n_folds)).alias("fold")
        rows = rows.select(*FEATURE_COLS, "label", fold)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self.rows = stage(
            rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows
        )
        self.scaler = fit_standard_scaler(self.rows)

    def evaluate(
        self, param_grid: Sequence[Hyperparameters], folds: Sequence[int]
    ) -> list[ValidationResult]:
        """Cross-validate each set of hyperparameters, holding out each of `folds` in turn."""
        state_groups = [
            [_TrainingState(hparams, fold) for fold in folds] for hparams in param_grid
        ]
        self._train([state for group in state_groups for state in group])
        return [_aggregate_validation_error(group) for group in state_groups]

    def train(self, hparams: Hyperparameters, name: str) -> RiskModel:
        state = _TrainingState(hparams, None)
        self._train([state])
        return RiskModel(name, self.scaler, hparams.layers(state.best))

    def train_best(self, param_grid: Sequence[Hyperparameters], name: str) -> RiskModel:
        """Return a model trained on all rows with the hyperparameters that score best on fold 0.

        The validation and final models are trained in the same scans.
        """
        trial_states = [_TrainingState(hparams, 0) for hparams in param_grid]
        final_states = {
            hparams: _TrainingState(hparams, None) for hparams in param_grid
        }
        self._train([*trial_states, *final_states.values()])
        best_hparams = select_best_hyperparameters(
            [_aggregate_validation_error([state]) for state in trial_states]
        )
        return RiskModel(
            name, self.scaler, best_hparams.layers(final_states[best_hparams].best)
        )

    def _train(self, states: Sequence[_TrainingState]) -> None:
        for _ in range(self.max_scans):
            for state, sums in zip(states, self._scan(states)):
                state.advance(sums)
            if not (states := [state for state in states if not state.settled]):
                return
        raise RuntimeError(
            f"{len(states)} networks have not settled after {self.max_scans} scans"
        )

    def _scan(self, states: Sequence[_TrainingState]) -> list[np.ndarray]:
        networks = [
            (state.design.layers(state.proposal), state.left_out) for state in states
        ]
        scaler = self.scaler
        partial_sums_df = self.rows.mapInArrow(
            lambda batches: _compute_partial_sums(batches, scaler, networks),
            "network int, line int, sums array<double>",
        )
        # Grouping by matrix row spreads the output of thousands of tasks across many reducers.
        sum_expr = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias(
            "sums"
        )
        sums_pdf = (
            partial_sums_df.groupBy("network", "line")
            .agg(sum_expr)
            .toArrow()
            .to_pandas()
        )
        matrices = [_init_sums(layers) for layers, _ in networks]
        for network_idx, row_idx, sums in sums_pdf.itertuples(index=False):
            matrices[network_idx][row_idx] = sums
        return matrices


def select_best_hyperparameters(results: Sequence[ValidationResult]) -> Hyperparameters:
    """Return the hyperparameters with the lowest RMSE; the first on a tie or if none has one."""
    return min(results, key=lambda r: math.inf if r.rmse is None else r.rmse).design


class _TrainingState:
    """Optimiser state for one network, trained on all folds except `holdout_fold`."""

    def __init__(self, hparams: Hyperparameters, holdout_fold: int | None):
        self.design, self.left_out = hparams, holdout_fold
        shapes = hparams.shapes()
        weight_masks = [
            np.tile(np.arange(width) < width - 1, n_units) for n_units, width in shapes
        ]
        init_stddevs = np.concatenate(
            [mask / math.sqrt(mask.size) for mask in weight_masks]
        )
        self.penalties = hparams.penalty * np.concatenate(weight_masks)
        self.best = self.proposal = np.random.default_rng(_SEED).normal(0, init_stddevs)
        self.sums, self.loss = None, math.inf
        self.damping = 1.0 if hparams.hidden else 1e-9
        self.settled = False

    def advance(self, sums: np.ndarray) -> None:
        """Accept the proposal unless the loss rose, then step from the best parameters so far."""
        n_params = self.proposal.size
        loss = sums[n_params, n_params] + self.penalties @ self.proposal**2
        if loss <= self.loss:
            self.settled = loss >= self.loss * (1 - _MIN_GAIN)
            self.best, self.sums, self.loss = self.proposal, sums, loss
            self.damping /= 4
        else:
            self.damping *= 8
            self.settled = self.damping > _MAX_DAMPING
        hessian = self.sums[:n_params, :n_params] + np.diag(self.penalties)
        neg_gradient = self.sums[:n_params, n_params] - self.penalties * self.best
        scaled_damping = self.damping * (np.median(np.diag(hessian)) + 1e-9)
        self.proposal = self.best + np.linalg.solve(
            hessian + scaled_damping * np.eye(n_params), neg_gradient
        )


def _aggregate_validation_error(states: Sequence[_TrainingState]) -> ValidationResult:
    n_rows, sse = np.sum([state.sums[-1, :2] for state in states], axis=0)
    return ValidationResult(
        states[0].design, int(n_rows), math.sqrt(sse / n_rows) if n_rows else None
    )


def _init_sums(layers: Sequence[Layer]) -> np.ndarray:
    """Allocate the Gram matrix of (gradient, residual), plus a row for holdout count and SSE."""
    size = sum(layer.weights.size + layer.biases.size for layer in layers) + 1
    return np.zeros((size + 1, size))


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    scaler: Scaler,
    networks: Sequence[tuple[Sequence[Layer], int | None]],
) -> Iterator[pa.RecordBatch]:
    matrices = [_init_sums(layers) for layers, _ in networks]
    for batch in batches:
        inputs = scaler.apply(batch.columns[:N_INPUTS])
        labels, folds = to_feature_matrix(batch.columns[N_INPUTS:])
        for sums, (layers, holdout_fold) in zip(matrices, networks):
            is_holdout = folds == holdout_fold
            scores, jacobian = _compute_gradients(layers, inputs[:, ~is_holdout])
            augmented = np.vstack([jacobian, labels[~is_holdout] - scores])
            sums[:-1] += augmented @ augmented.T
            residuals = (
                labels[is_holdout] - _forward_pass(layers, inputs[:, is_holdout])[-1][0]
            )
            sums[-1, :2] += residuals.size, residuals @ residuals
    for network_idx, sums in enumerate(matrices):
        row_idx = np.arange(len(sums), dtype=np.int32)
        yield pa.record_batch(
            {
                "network": np.full_like(row_idx, network_idx),
                "line": row_idx,
                "sums": list(sums),
            }
        )


def _forward_pass(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    outputs = [inputs]
    with np.errstate(over="ignore"):
        for layer in layers:
            outputs.append(layer.apply(outputs[-1]))
    return outputs


def _compute_gradients(
    layers: Sequence[Layer], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's score and its gradient w.r.t. the parameters, using backpropagation."""
    outputs = _forward_pass(layers, inputs)
    ones = np.ones((1, inputs.shape[1]))
    layer_grads, delta = [], ones
    for layer, layer_input, layer_output in reversed(
        list(zip(layers, outputs, outputs[1:]))
    ):
        delta = delta * _ACTIVATION_DERIVATIVES[layer.activation](layer_output)
        layer_grads.append(np.vstack(delta[:, None] * np.vstack([layer_input, ones])))
        delta = layer.weights.T @ delta
    return outputs[-1][0], np.vstack(layer_grads[::-1])
