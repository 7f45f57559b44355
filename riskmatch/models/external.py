"""Scoring with user-supplied scaler and model files."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path, PurePosixPath

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskmatch.functions.features import (
    PRETRAINED_TRANSFORMS,
    FeatureTransforms,
    finite_or_null,
    model_inputs,
)
from riskmatch.sources import files

# Maps an input matrix to an output matrix, both with one row per request.
ArrayTransform = Callable[[np.ndarray], np.ndarray]

# Loads a file as a pipeline step. The second argument is the equivalent scikit-learn method:
# 'transform' for a scaler and 'predict' for a model.
Loader = Callable[[str, str], ArrayTransform]

_BATCH_ROWS = 10_000


def _load_pickle(path: str, method: str) -> ArrayTransform:
    try:
        import joblib
    except ImportError:
        return getattr(pickle.loads(Path(path).read_bytes()), method)
    return getattr(joblib.load(path), method)


def _load_keras(path: str, method: str) -> ArrayTransform:
    import keras

    return keras.models.load_model(path, compile=False).predict_on_batch


def _load_onnx(path: str, method: str) -> ArrayTransform:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        path, options, providers=["CPUExecutionProvider"]
    )
    input_spec = session.get_inputs()[0]
    dtype = np.float64 if input_spec.type == "tensor(double)" else np.float32
    return lambda values: session.run(None, {input_spec.name: values.astype(dtype)})[0]


LOADERS: dict[str, Loader] = {
    ".pkl": _load_pickle,
    ".pickle": _load_pickle,
    ".joblib": _load_pickle,
    ".h5": _load_keras,
    ".keras": _load_keras,
    ".onnx": _load_onnx,
}


class ModelFiles:
    """A `Scorer` backed by a model file and an optional scaler file.

    The model's first output is the risk score. Spark distributes the files to the executors, and
    each Python worker loads them once. The file extension selects the loader, whose library must
    be installed on the executors; pass `loaders` to support other formats. Unpickling can execute
    arbitrary code, so only use trusted files.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        scaler_path: str | None = None,
        loaders: dict[str, Loader] | None = None,
        transforms: FeatureTransforms = PRETRAINED_TRANSFORMS,
    ):
        self.name = PurePosixPath(model_path).stem
        self.transforms = transforms
        loaders = LOADERS | (loaders or {})
        step_specs = []
        for path, method in ((scaler_path, "transform"), (model_path, "predict")):
            if path is not None:
                suffix = PurePosixPath(path).suffix
                if suffix not in loaders:
                    raise ValueError(
                        f"no loader for {path}; known suffixes are {sorted(loaders)}"
                    )
                step_specs.append(
                    (loaders[suffix], _distribute_file(spark, path, suffix), method)
                )
        self._predict = predict_batch_udf(
            lambda: _load_predictor(step_specs),
            return_type=DoubleType(),
            batch_size=_BATCH_ROWS,
        )

    def label(self) -> Column:
        return F.lit(self.name)

    def inputs(self) -> list[Column]:
        return model_inputs(self.transforms)

    def score(self, inputs: Sequence[Column]) -> Column:
        return finite_or_null(
            self._predict(*(column.cast("double") for column in inputs))
        )


def extract_model_files(model_files_df: DataFrame, output_dir: str) -> dict[str, str]:
    """Write the 'scaler' and 'model' rows to files and return their paths, keyed by role.

    Expects the columns `role`, `file_name` and `content`.
    """
    paths = {}
    for row in model_files_df.where(F.col("role").isin("scaler", "model")).take(2):
        paths[row.role] = f"{output_dir}/{row.role}/{PurePosixPath(row.file_name).name}"
        files.write_bytes(
            model_files_df.sparkSession, paths[row.role], bytes(row.content)
        )
    return paths


def _distribute_file(spark: SparkSession, path: str, suffix: str) -> str:
    """Distribute a file to all executors under a unique name, so versions cannot collide."""
    file_name = f"{uuid.uuid4().hex}{suffix}"
    shared_path = f"{files.new_work_folder(spark, 'model-file')}/{file_name}"
    files.copy(spark, path, shared_path)
    spark.sparkContext.addFile(shared_path)
    return file_name


def _load_predictor(step_specs: Sequence[tuple[Loader, str, str]]):
    steps = [
        loader(SparkFiles.get(file_name), method)
        for loader, file_name, method in step_specs
    ]

    # Spark checks the parameter count to decide whether to pass each column as its own argument.
    def predict(
        age, gender, family, education, income, wealth, for_income, for_growth, status
    ):
        inputs = np.column_stack(
            [
                age,
                gender,
                family,
                education,
                income,
                wealth,
                for_income,
                for_growth,
                status,
            ]
        )
        finite_mask = np.isfinite(inputs).all(axis=1)
        scores = np.full(len(inputs), np.nan)
        if finite_mask.any():
            values = inputs[finite_mask]
            for step in steps:
                values = np.asarray(step(values))
            scores[finite_mask] = values.reshape(len(values), -1)[:, 0]
        return scores

    return predict
