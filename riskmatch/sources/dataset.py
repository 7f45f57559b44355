"""Access to a directory of the service's tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmatch import schemas
from riskmatch.models.network import RiskModel
from riskmatch.models.store import LIVE, load_model
from riskmatch.sources import files
from riskmatch.sources.folders import stream_parquet
from riskmatch.sources.tables import ParquetTable

SCHEMAS = {
    "needs": schemas.NEEDS_SCHEMA,
    "notifications": schemas.MESSAGES_SCHEMA,
    "new_requests": schemas.FORMS_SCHEMA,
    "needs_dump": schemas.DUMP_LINES_SCHEMA,
    "outside_scores": schemas.OUTSIDE_SCORES_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "product_changes": schemas.PRODUCT_CHANGES_SCHEMA,
    "market_products": schemas.PRODUCTS_SCHEMA,
    "risk_models": schemas.RISK_MODELS_SCHEMA,
}


class Dataset:
    """Read-only access to the tables in a directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that validate it."""
        return self.spark.read.parquet(self.path(name))

    def size(self, name: str) -> int:
        """Return a table's size on disk in bytes."""
        return files.size(self.spark, self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, file by file in no particular order."""
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    def model(self, name: str = LIVE) -> RiskModel:
        return load_model(self["risk_models"], name)

    def working_copy(self, name: str, work_dir: str) -> ParquetTable:
        """Create a writable copy of a table under `work_dir`, keyed by its first column."""
        schema = SCHEMAS[name]
        table = ParquetTable(self.spark, f"{work_dir}/{name}", schema, schema.names[:1])
        return table.start_from(self.path(name))
