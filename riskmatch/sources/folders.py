"""Parquet directories partitioned by batch or by day, with idempotent writes."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmatch.schemas import DATE, STRING, create_empty_df, build_schema
from riskmatch.sources import files

_logger = logging.getLogger(__name__)

_BATCH_BYTES_PER_CORE = 512 << 20


class BatchFolder:
    """An append-only directory of named batches.

    Each batch is published atomically and is immutable afterwards, so retrying a batch after a
    crash does not create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batch_path(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"

    def batches(self) -> list[str]:
        return files.names(self.spark, self.path, "batch=")

    def has(self, batch: str) -> bool:
        return files.exists(self.spark, self.batch_path(batch))

    def publish(self, rows: DataFrame, batch: str) -> DataFrame:
        """Write a batch unless it already exists, and return the stored rows."""
        if not self.has(batch):
            staging_path = self._draft(rows.selectExpr(*self.schema.names))
            files.commit_staging(self.spark, staging_path, self.batch_path(batch))
            _logger.info("published %s", self.batch_path(batch))
        return self.read_batch(batch)

    def is_done(self, batch: str) -> bool:
        return files.exists(self.spark, f"{self.batch_path(batch)}/_done")

    def mark_done(self, batch: str) -> None:
        """Record that all downstream processing of a published batch is complete."""
        files.write_text(self.spark, f"{self.batch_path(batch)}/_done", "")

    def read_batch(self, batch: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.batch_path(batch))

    def read(self) -> DataFrame:
        """Read all published batches."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")

    def read_named(self) -> DataFrame:
        """Read all published batches, including the `batch` partition column."""
        schema = build_schema(self.schema, batch=STRING)
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream batches as they are published. A trigger never sees a partial batch."""
        return stream_parquet(
            self.spark, self.batch_path("*"), self.schema, all_at_once=True
        )

    def _draft(self, rows: DataFrame) -> str:
        return files.write_staging(rows, self.path, tight=True)


class DailyPartitionedFolder:
    """Plain Parquet partitioned by day. Rewriting a day overwrites only that partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str = "sent_on"
    ):
        self.spark, self.path, self.day = spark, path, day
        self.schema = build_schema(schema, **{day: DATE})

    def days(self) -> list[date]:
        return [
            date.fromisoformat(partition_value)
            for partition_value in self._day_names(self.path)
        ]

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions for the days present in `rows`."""
        # Rebalancing avoids small files while still splitting skewed partitions.
        rebalanced_df = rows.select(self.schema.names).hint("rebalance", self.day)
        staging_path = files.write_staging(rebalanced_df, self.path, self.day)
        for partition_value in self._day_names(staging_path):
            self._replace_day(
                f"{staging_path}/{self.day}={partition_value}", partition_value
            )
        files.delete_temp_path(self.spark, staging_path)

    def write_day(self, rows: DataFrame, day: date) -> None:
        """Overwrite one day's partition with the matching `rows`, even if there are none."""
        partition_df = (
            rows.where(F.col(self.day) == day).select(self.schema.names).drop(self.day)
        )
        self._replace_day(files.write_staging(partition_df, self.path), day.isoformat())

    def read(self) -> DataFrame:
        if not self._day_names(self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def _replace_day(self, staging_path: str, partition_value: str) -> None:
        partition_path = f"{self.path}/{self.day}={partition_value}"
        files.replace_with_staging(
            self.spark, staging_path, partition_path, files.get_parent_path(self.path)
        )

    def _day_names(self, directory: str) -> list[str]:
        return files.names(self.spark, directory, f"{self.day}=")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk input size for one micro-batch, in bytes."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, all_at_once: bool = False
) -> DataFrame:
    """Stream the Parquet files at `path`, which may be a directory, a glob or a single file.

    A large backlog is split into micro-batches by modification time, unless `all_at_once` is set.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    # As a glob, the path need not exist yet or be a directory. `maxFileAge` is effectively
    # disabled because a rename preserves the original modification time.
    glob_pattern = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if not all_at_once:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    return reader.parquet(glob_pattern)
