"""Schemas for all input tables and for the records shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Self-reported client profile. The last two columns are 0/1 investment goal flags.
PROFILE_SCHEMA = build_schema(
    age=INT,
    gender=INT,
    family_members=INT,
    financial_education=DOUBLE,
    income=DOUBLE,
    wealth=DOUBLE,
    income_investment=INT,
    accumulation_investment=INT,
)

# One row per request for advice. Text exports list their fields in this order.
NEEDS_SCHEMA = build_schema(
    id=LONG,
    age=INT,
    gender=INT,
    family_members=INT,
    financial_education=DOUBLE,
    risk_propensity=DOUBLE,
    income=DOUBLE,
    wealth=DOUBLE,
    income_investment=INT,
    accumulation_investment=INT,
    financial_status=DOUBLE,
    client_id=LONG,
)

FORMS_SCHEMA = build_schema(build_schema(form_no=LONG, client_id=LONG), PROFILE_SCHEMA)
DUMP_LINES_SCHEMA = build_schema(line_no=LONG, line=STRING)
MESSAGES_SCHEMA = build_schema(seq=LONG, sent_at=TIMESTAMP_NTZ, payload=BINARY)
EVENTS_SCHEMA = build_schema(seq=LONG, sent_at=TIMESTAMP_NTZ, id=LONG, client_id=LONG)

OUTSIDE_SCORES_SCHEMA = build_schema(
    update_no=LONG,
    id=LONG,
    risk_propensity=DOUBLE,
    financial_status=DOUBLE,
    scored_at=TIMESTAMP_NTZ,
)

# `income` and `accumulation` indicate which goals a product serves; they are flags, not amounts.
PRODUCTS_SCHEMA = build_schema(
    product_id=LONG, product_name=STRING, income=INT, accumulation=INT, risk=DOUBLE
)
PRODUCT_CHANGES_SCHEMA = build_schema(
    PRODUCTS_SCHEMA, change_no=LONG, changed_at=TIMESTAMP_NTZ, withdrawn=BOOLEAN
)

LAYER_SCHEMA = build_schema(
    activation=STRING, weights=ArrayType(ArrayType(DOUBLE)), biases=ArrayType(DOUBLE)
)
# The last four columns are optional; if missing or null, the default transforms apply.
RISK_MODELS_SCHEMA = build_schema(
    model_name=STRING,
    centers=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    layers=ArrayType(LAYER_SCHEMA),
    income_exponent=DOUBLE,
    wealth_exponent=DOUBLE,
    zero_income=DOUBLE,
    input_limit=DOUBLE,
)

# One row per advised request, including the event that triggered the advice.
ADVICE_SCHEMA = build_schema(
    EVENTS_SCHEMA,
    income_investment=INT,
    accumulation_investment=INT,
    financial_status=DOUBLE,
    risk_propensity=DOUBLE,
    model_name=STRING,
    n_products=LONG,
)

REJECTED_MESSAGES_SCHEMA = build_schema(MESSAGES_SCHEMA, reason=STRING)
REJECTED_REQUESTS_SCHEMA = build_schema(EVENTS_SCHEMA, reason=STRING, bad_column=STRING)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to `schema` by column name, raising on missing columns or unsafe casts."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"columns {missing_cols} are missing; found {df.columns}")
    return df.to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as fitted parameters, without a Python worker."""
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
