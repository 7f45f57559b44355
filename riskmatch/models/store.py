"""Loading and saving risk models as rows of the model table."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import FeatureTransforms
from riskmatch.models.network import Layer, RiskModel, Scaler
from riskmatch.schemas import RISK_MODELS_SCHEMA, create_local_df

LIVE = "live"
CANDIDATE = "candidate"


def load_model(models_df: DataFrame, name: str = LIVE) -> RiskModel:
    rows = models_df.where(F.col("model_name") == name).take(2)
    if len(rows) != 1:
        raise ValueError(
            f"expected one model named {name!r}, found {'more' if rows else 'none'}"
        )
    return from_record(rows[0].asDict())


def load_models(models_df: DataFrame) -> dict[str, RiskModel]:
    """Return all stored models, keyed by name."""
    return {
        row.model_name: from_record(row.asDict()) for row in models_df.toLocalIterator()
    }


def model_version(model: RiskModel) -> str:
    """Return a version ID based on a content hash of the model.

    The hash excludes the name, so the ID is stable when the model is promoted or retired.
    """
    model_json = json.dumps(to_record(replace(model, name="")), sort_keys=True)
    return f"edition-{hashlib.sha256(model_json.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class FollowedModel:
    """Reloads model `name` from the table returned by `read`, labelled with its `model_version`."""

    read: Callable[[], DataFrame]
    name: str = LIVE

    def current(self) -> RiskModel:
        model = load_model(self.read(), self.name)
        return replace(model, name=model_version(model))


def from_record(record: Mapping[str, Any]) -> RiskModel:
    def to_array(values) -> np.ndarray:
        return np.array(values, dtype=float)

    layers = tuple(
        Layer(
            layer["activation"], to_array(layer["weights"]), to_array(layer["biases"])
        )
        for layer in record["layers"]
    )
    scaler = Scaler(to_array(record["centers"]), to_array(record["scales"]))
    overrides = {
        field.name: record.get(field.name) for field in fields(FeatureTransforms)
    }
    transforms = FeatureTransforms(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    return RiskModel(record["model_name"], scaler, layers, transforms)


def to_record(model: RiskModel) -> dict[str, Any]:
    layers = [
        {
            "activation": layer.activation,
            "weights": layer.weights.tolist(),
            "biases": layer.biases.tolist(),
        }
        for layer in model.layers
    ]
    return {
        "model_name": model.name,
        "centers": model.scaler.centers.tolist(),
        "scales": model.scaler.scales.tolist(),
        "layers": layers,
        **asdict(model.transforms),
    }


def models_to_df(spark: SparkSession, models: Sequence[RiskModel]) -> DataFrame:
    """Convert models to a DataFrame with the model table's schema."""
    return create_local_df(
        spark, [to_record(model) for model in models], RISK_MODELS_SCHEMA
    )
