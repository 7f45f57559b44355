from __future__ import annotations

import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from riskmatch.models import external
from riskmatch.models.external import LOADERS, ModelFiles
from riskmatch.operators.scoring import score
from riskmatch.plans.scores import score_with_own_model
from riskmatch.schemas import NEEDS_SCHEMA
from tests import samples
from tests.samples import create_df, inputs_of, values

WEIGHTS = np.linspace(-1, 1, 18).reshape(9, 2)


def build_onnx_matmul(weights: np.ndarray) -> bytes:
    """Hand-encode the protobuf for an ONNX model that multiplies its input by a float64 matrix."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_message(*fields: tuple[int, int | bytes]) -> bytes:
        return b"".join(
            (
                encode_varint(field_number * 8) + encode_varint(value)
                if isinstance(value, int)
                else encode_varint(field_number * 8 + 2)
                + encode_varint(len(value))
                + value
            )
            for field_number, value in fields
        )

    double_dtype = 11
    tensor_type = encode_message((1, encode_message((1, double_dtype))))
    n_rows, n_cols = weights.shape
    graph = encode_message(
        (1, encode_message((1, b"x"), (1, b"w"), (2, b"y"), (4, b"MatMul"))),
        (2, b"risk"),
        (
            5,
            encode_message(
                (1, n_rows),
                (1, n_cols),
                (2, double_dtype),
                (8, b"w"),
                (9, weights.tobytes()),
            ),
        ),
        (11, encode_message((1, b"x"), (2, tensor_type))),
        (12, encode_message((1, b"y"), (2, tensor_type))),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 17))))


def write_file(path: Path, content: bytes) -> str:
    path.write_bytes(content)
    return str(path)


@pytest.fixture
def halving_scaler(tmp_path) -> str:
    class HalvingScaler:
        def transform(self, inputs):
            return inputs / 2

    return write_file(tmp_path / "scaler.pkl", cloudpickle.dumps(HalvingScaler()))


@pytest.fixture
def check(spark, awkward_dir):
    needs = samples.stored(awkward_dir, "needs")

    def assert_scores(model: ModelFiles, reference_fn) -> None:
        expected = {
            row["id"]: reference_fn(np.array(inputs_of(row)))
            for row in needs
            if inputs_of(row)
        }
        actual = values(
            score(create_df(spark, NEEDS_SCHEMA, needs), model), "id", "risk_propensity"
        )
        assert dict(actual) == pytest.approx(expected, rel=1e-9)

    return assert_scores


def test_onnx_model_uses_first_output_as_score(spark, tmp_path, halving_scaler, check):
    pytest.importorskip("onnxruntime")
    path = write_file(tmp_path / "model.onnx", build_onnx_matmul(WEIGHTS))
    check(
        ModelFiles(spark, path, halving_scaler),
        lambda inputs: inputs / 2 @ WEIGHTS[:, 0],
    )


def test_pickled_model_scores_without_scaler(spark, tmp_path, check):
    class SumModel:
        def predict(self, inputs):
            return inputs.sum(axis=1)

    check(
        ModelFiles(
            spark, write_file(tmp_path / "model.pkl", cloudpickle.dumps(SumModel()))
        ),
        sum,
    )


def test_unknown_file_format_requires_custom_loader(spark, tmp_path, check):
    path = str(tmp_path / "model.npy")
    np.save(path, WEIGHTS)
    with pytest.raises(ValueError, match="no loader"):
        ModelFiles(spark, path)

    def load_npy(file: str, method: str):
        weights = np.load(file)
        return lambda inputs: inputs @ weights

    check(
        ModelFiles(spark, path, loaders={".npy": load_npy}),
        lambda inputs: inputs @ WEIGHTS[:, 0],
    )


def test_keras_and_joblib_loaders_delegate_to_their_libraries(monkeypatch):
    # Mock both libraries and record their calls.
    calls = []

    def mock_load(path, **kwargs):
        calls.append((path, kwargs))
        return SimpleNamespace(
            transform=lambda x: x / 2, predict_on_batch=lambda x: x @ WEIGHTS
        )

    mock_keras = SimpleNamespace(models=SimpleNamespace(load_model=mock_load))
    monkeypatch.setitem(sys.modules, "keras", mock_keras)
    monkeypatch.setitem(sys.modules, "joblib", SimpleNamespace(load=mock_load))
    monkeypatch.setattr(external.SparkFiles, "get", lambda name: f"/shipped/{name}")
    steps = [
        (LOADERS[".joblib"], "s.joblib", "transform"),
        (LOADERS[".h5"], "m.h5", "predict"),
    ]
    inputs = np.arange(18.0).reshape(2, 9)
    assert external._load_predictor(steps)(*inputs.T) == pytest.approx(
        inputs / 2 @ WEIGHTS[:, 0]
    )
    assert calls == [("/shipped/s.joblib", {}), ("/shipped/m.h5", {"compile": False})]


def test_job_loads_model_files_from_path_or_dataset(spark, tmp_path, tiny_dir):
    ort = pytest.importorskip("onnxruntime")
    needs = [row for row in samples.stored(tiny_dir, "needs") if inputs_of(row)]
    ids = [row["id"] for row in needs]
    inputs = np.array([inputs_of(row) for row in needs])

    def compute_scores(**paths) -> dict:
        return dict(
            values(
                score_with_own_model(spark, tiny_dir, **paths), "id", "risk_propensity"
            )
        )

    path = write_file(tmp_path / "model.onnx", build_onnx_matmul(WEIGHTS))
    assert compute_scores(model_path=path) == pytest.approx(
        dict(zip(ids, inputs @ WEIGHTS[:, 0]))
    )
    content_by_role = {
        row["role"]: row["content"] for row in samples.stored(tiny_dir, "model_files")
    }
    for role in ("scaler", "model"):
        session = ort.InferenceSession(content_by_role[role])
        inputs = session.run(None, {session.get_inputs()[0].name: inputs})[0]
    assert compute_scores() == pytest.approx(dict(zip(ids, inputs[:, 0])))
