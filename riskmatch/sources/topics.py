"""Message topics backed by Kafka or a folder. Both carry rows of (seq, sent_at, payload)."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.times import to_utc
from riskmatch.schemas import MESSAGES_SCHEMA
from riskmatch.sources import files
from riskmatch.sources.folders import BatchFolder, stream_parquet

_MAX_KAFKA_PARTITIONS = 1 << 16
_KAFKA_MESSAGES_PER_CORE = 5_000_000


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch_name: str) -> object:
        """Publish messages. `batch_name` identifies the batch so that retries can be detected."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


class FolderTopic(BatchFolder):
    """A file-based topic that needs no broker. Each named batch is delivered exactly once.

    A batch is range-partitioned by `seq` into files with increasing modification times, so a
    stream can consume a large backlog a few files at a time and still read the messages in order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGES_SCHEMA)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.batch_path("*"), self.schema)

    def _draft(self, df: DataFrame) -> str:
        staging_path = super()._draft(df.repartitionByRange("seq"))
        files.set_sequential_mtimes(self.spark, staging_path)
        return staging_path


class KafkaTopic:
    """A Kafka topic accessed through the `spark-sql-kafka` connector. Delivery is at least once.

    Kafka guarantees order only within a partition. With `keyed`, messages are partitioned by
    client, which makes each client's message order deterministic. A single task then sends all of
    a client's messages, so publishing time is bound by the client with the most messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        keyed: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.topic = topic
        self.keyed = keyed
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        writer = to_kafka_records(messages, self.keyed).write.format("kafka")
        writer.options(**self.options, topic=self.topic).save()

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        max_offsets = (
            self.spark.sparkContext.defaultParallelism * _KAFKA_MESSAGES_PER_CORE
        )
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )

    def _load(self, reader) -> DataFrame:
        options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with a unique `seq` that increases within each partition."""
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        to_utc("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, keyed: bool = False) -> DataFrame:
    value = F.col("payload").alias("value")
    if not keyed:
        return messages.select(value)
    client_id = F.get_json_object(F.col("payload").cast("string"), "$.client_id")
    keyed_df = messages.withColumn("key", client_id).repartition("key")
    return keyed_df.sortWithinPartitions("seq").select("key", value)
