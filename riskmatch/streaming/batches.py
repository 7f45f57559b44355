"""Helpers for streaming queries that process micro-batches with `foreachBatch`."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmatch.session import settings, get_shuffle_partitions
from riskmatch.sources.files import scratch_scope

_logger = logging.getLogger(__name__)

# Keyword arguments for `DataStreamWriter.trigger`; None runs micro-batches as data arrives.
Trigger = Mapping[str, Any] | None
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Takes a micro-batch and its name. A batch that is replayed after a crash keeps the same name.
BatchHandler = Callable[[DataFrame, str], None]

# Use RocksDB because state that never expires outgrows the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target minimum and maximum on-disk input size per partition of a bounded stream.
_PARTITION_BYTES_RANGE = (1 << 20, 32 << 20)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler` and saves progress in `checkpoint`.

    Batch names include the query ID that Spark stores in the checkpoint, so they never collide
    between streams that share a sink.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        start_time = time.monotonic()
        with scratch_scope(spark):
            handler(batch_df, f"{batch_id:08d}-{query_id}")
        _logger.info(
            "handled batch %d of %s in %.1f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    default_conf = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with settings(spark, default_conf):
        return writer.start(checkpointLocation=checkpoint)


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for a running query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def scoped_shuffle_partitions(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Limit the shuffle partitions of streams in this context to what `n_bytes` of input needs.

    A stateful stream cannot coalesce small partitions at runtime, and each one writes files on
    every micro-batch.
    """
    max_partitions, min_partitions = (
        math.ceil(n_bytes / size) for size in _PARTITION_BYTES_RANGE
    )
    n_partitions = max(
        min(spark.sparkContext.defaultParallelism, max_partitions), min_partitions, 2
    )
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": min(
                get_shuffle_partitions(spark), n_partitions
            )
        },
    )
