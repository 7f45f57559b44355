"""Message transport streams: a relay that publishes inserts, and a raw message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmatch.functions.times import sent_on
from riskmatch.operators.events import requests_to_messages, decode_messages
from riskmatch.schemas import DATE, MESSAGES_SCHEMA, build_schema
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import new_work_folder
from riskmatch.sources.topics import FolderTopic, Topic
from riskmatch.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

ARCHIVE_SCHEMA = build_schema(MESSAGES_SCHEMA, sent_on=DATE)


def start_relay(
    inserts_df: DataFrame, topic: Topic, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Publish one message for each row of a stream of inserted requests."""

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        topic.publish(requests_to_messages(batch_df), batch_name)

    return start_foreach_batch(
        inserts_df.select("id", "client_id"), checkpoint, publish_batch, trigger
    )


def start_archive(
    messages_df: DataFrame, path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Write every raw message to Parquet, partitioned by send date regardless of late arrival.

    Spark's file sink keeps a log of committed files, which gives exactly-once semantics to readers
    that load the root `path`.
    """
    writer = messages_df.withColumn("sent_on", sent_on()).writeStream.partitionBy(
        "sent_on"
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path, format="parquet", checkpointLocation=checkpoint)


def relay_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the whole request table as a stream of inserts, and read the messages back.

    These messages trigger the advice job. Progress is checkpointed, so a restart neither loses nor
    duplicates messages.
    """
    work_dir = new_work_folder(spark, "relay")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    inserts_df = Dataset(spark, data_dir).stream("needs")
    start_relay(
        inserts_df, topic, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return decode_messages(topic.read())


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the message stream in daily partitions, then read it back and summarise each day.

    Brokers have limited retention. The archive stores every raw record, including malformed ones,
    so that advice can be rebuilt later.
    """
    work_dir = new_work_folder(spark, "archive")
    messages_df = Dataset(spark, data_dir).stream("notifications")
    start_archive(
        messages_df, f"{work_dir}/days", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .parquet(f"{work_dir}/days")
        .groupBy("sent_on")
        .agg(
            F.count("*").alias("n_records"),
            F.coalesce(F.sum(F.length("payload")), F.lit(0)).alias("n_bytes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
