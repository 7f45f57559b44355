"""Parquet tables bucketed by a join key, so joins on that key do not shuffle the table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmatch.session import get_shuffle_partitions
from riskmatch.sources import files

_BUCKET_SPEC_FILE = "_buckets.json"


@dataclass(frozen=True)
class Buckets:
    """A table whose `rows` are hash-bucketed into `n_buckets` files and sorted by `key`.

    The shuffle happens once, at write time, which suits a large table that is joined repeatedly.
    Spark normally keeps the bucket spec in its catalog. Here it is stored in a sidecar file, so any
    session can use it without a metastore, and other readers see plain Parquet.
    """

    rows: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def write(
        cls, df: DataFrame, path: str, key: str = "id", n_buckets: int | None = None
    ):
        """Write uniquely keyed rows to a new path, by default one bucket per shuffle partition."""
        spark = df.sparkSession
        staging_path = files.new_staging_path(files.get_parent_path(path))
        n_buckets = n_buckets or get_shuffle_partitions(spark)
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=files.qualify_path(spark, staging_path),
            )
        bucket_spec = {
            "columns": df.schema.toNullable().toDDL(),
            "key": key,
            "n_buckets": n_buckets,
        }
        files.write_text(
            spark, f"{staging_path}/{_BUCKET_SPEC_FILE}", json.dumps(bucket_spec)
        )
        if not files.commit_staging(spark, staging_path, path):
            files.delete_temp_path(spark, staging_path)
            raise FileExistsError(f"there is something at {path} already")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str):
        bucket_spec = json.loads(files.read_text(spark, f"{path}/{_BUCKET_SPEC_FILE}"))
        key = bucket_spec["key"]
        n_buckets = bucket_spec["n_buckets"]
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({bucket_spec['columns']}) USING parquet"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION :path",
                {"path": files.qualify_path(spark, path)},
            )
            return cls(spark.table(table_name), key, n_buckets)

    def align(self, other_df: DataFrame) -> DataFrame:
        """Co-partition the other side of a join, or Spark might shuffle this table instead."""
        return other_df.repartition(self.n_buckets, self.key)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop it on exit, keeping its files."""
    table_name = f"riskmatch_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
