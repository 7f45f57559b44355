from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Use only the C1 JIT compiler; the tests are too short for C2 to pay off.
    java_options = (
        f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    return (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{java_options} -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # A large UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_dataset.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_dataset.write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
