"""Test data factories and pure Python reference implementations of the business rules."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmatch.functions.features import INCOME_EXPONENT, WEALTH_EXPONENT
from riskmatch.models.network import Layer, RiskModel, Scaler
from riskmatch.schemas import (
    MESSAGES_SCHEMA,
    NEEDS_SCHEMA,
    PRODUCTS_SCHEMA,
    PROFILE_SCHEMA,
    create_local_df,
)
from riskmatch.sources.dataset import SCHEMAS
from riskmatch.sources.tables import ParquetTable

Record = dict[str, Any]

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 9, 14)

_DEFAULT_PROFILE = {
    "age": 40,
    "gender": 1,
    "family_members": 2,
    "financial_education": 0.5,
    "income": 60.0,
    "wealth": 100.0,
    "income_investment": 1,
    "accumulation_investment": 0,
}


def request(id: int, client_id: int = 1, **values) -> Record:
    derived_defaults = {"risk_propensity": None, "financial_status": 0.0}
    return {
        "id": id,
        "client_id": client_id,
        **_DEFAULT_PROFILE,
        **derived_defaults,
        **values,
    }


def form(form_no: int, client_id: int | None = 1, **values) -> Record:
    return {"form_no": form_no, "client_id": client_id, **_DEFAULT_PROFILE, **values}


def product(
    product_id: int, income: int | None, accumulation: int | None, risk
) -> Record:
    flags = {"income": income, "accumulation": accumulation}
    return {
        "product_id": product_id,
        "product_name": f"Fund {product_id}",
        **flags,
        "risk": risk,
    }


def make_raw_message(seq: int, payload: bytes | None, minute: float = 0) -> Record:
    return {"seq": seq, "sent_at": at(minute), "payload": payload}


def make_message(seq: int, id: int, client_id: int = 1, minute: float = 0) -> Record:
    return make_raw_message(
        seq, json.dumps({"id": id, "client_id": client_id}).encode(), minute
    )


def at(minute: float) -> datetime:
    return START_TIME + timedelta(minutes=minute)


def model(
    name: str = "live",
    widths: Sequence[int] = (4, 1),
    output_activation: str = "sigmoid",
    seed: int = 0,
) -> RiskModel:
    """Build a neural network risk model with random weights."""
    rng = np.random.default_rng(seed)
    scaler = Scaler(
        np.array([50, 0.5, 2.5, 0.45, 7, 6, 0.5, 0.5, 2.0]),
        np.array([20, 0.5, 1.7, 0.25, 3, 2.5, 0.5, 0.5, 1.2]),
    )
    activations = ["relu"] * (len(widths) - 1) + [output_activation]
    layers = tuple(
        Layer(
            activation,
            rng.normal(0, 0.5, (n_units, n_inputs)),
            rng.normal(0, 0.2, n_units),
        )
        for activation, n_units, n_inputs in zip(activations, widths, (9, *widths))
    )
    return RiskModel(name, scaler, layers)


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return create_local_df(spark, list(records), schema)


def messages(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, MESSAGES_SCHEMA, records)


def create_needs_table(
    spark: SparkSession, base_dir: str, records: Iterable[Mapping]
) -> ParquetTable:
    table = ParquetTable(spark, f"{base_dir}/needs", NEEDS_SCHEMA)
    table.create(create_df(spark, NEEDS_SCHEMA, records))
    return table


def create_products_table(
    spark: SparkSession, base_dir: str, records: Iterable[Mapping]
) -> ParquetTable:
    table = ParquetTable(spark, f"{base_dir}/products", PRODUCTS_SCHEMA, ["product_id"])
    table.create(create_df(spark, PRODUCTS_SCHEMA, records))
    return table


def write_dataset(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the records to a dataset directory and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=100)
    return str(data_dir)


def stored(data_dir: str, name: str) -> list[Record]:
    """Read a table from a dataset directory without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = [tuple(row.values()) for row in records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def inputs_of(row: Mapping) -> list[float] | None:
    """Return the nine model features for a request, or None if it cannot be scored."""
    if any(
        row[name] is None or not math.isfinite(row[name])
        for name in PROFILE_SCHEMA.names
    ):
        return None
    if row["wealth"] <= 0 or row["income"] < 0:
        return None
    return [
        row["age"],
        row["gender"],
        row["family_members"],
        row["financial_education"],
        (row["income"] ** INCOME_EXPONENT - 1) / INCOME_EXPONENT,
        (row["wealth"] ** WEALTH_EXPONENT - 1) / WEALTH_EXPONENT,
        row["income_investment"],
        row["accumulation_investment"],
        row["financial_education"] * math.log(row["wealth"]),
    ]


def reference_score(row: Mapping, risk_model: RiskModel) -> float | None:
    if (features := inputs_of(row)) is None:
        return None
    activations = {
        "relu": lambda x: max(x, 0),
        "sigmoid": lambda x: (1 + math.tanh(x / 2)) / 2,
        "linear": lambda x: x,
    }
    outputs = (
        np.array(features) - risk_model.scaler.centers
    ) / risk_model.scaler.scales
    for layer in risk_model.layers:
        outputs = [
            activations[layer.activation](x)
            for x in layer.weights @ outputs + layer.biases
        ]
    return float(outputs[0])


def is_suitable(item: Mapping, row: Mapping, score: float | None) -> bool:
    goal_cols = (
        ("income", "income_investment"),
        ("accumulation", "accumulation_investment"),
    )
    return (
        any(
            item[product_col] is not None and item[product_col] == row[request_col]
            for product_col, request_col in goal_cols
        )
        and None not in (item["risk"], score)
        and math.isfinite(score)
        and item["risk"] <= score
    )
