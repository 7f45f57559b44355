"""Replay a stored log to a streaming job in its original order."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmatch.functions.times import utc_literal
from riskmatch.operators.ordered import sample_range_bounds, with_range_id
from riskmatch.sources import files
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.folders import BatchFolder, get_max_batch_bytes
from riskmatch.streaming.batches import scoped_shuffle_partitions


def split_log(log_df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the log by `seq`; the second part starts at the first message sent at or after `cutoff`."""
    split_seq = (
        log_df.where(F.col("sent_at") >= utc_literal(cutoff))
        .agg(F.min("seq"))
        .first()[0]
    )
    is_later = F.lit(False) if split_seq is None else F.col("seq") >= split_seq
    return log_df.where(~is_later), log_df.where(is_later)


class TableReplay:
    """Replays a dataset table as a stream of batches, range-partitioned by its first column.

    Table rows are unordered, and a file stream orders its input by modification time. The table is
    therefore rewritten once, without a shuffle, into ranges of its sequence number.
    """

    def __init__(
        self,
        dataset: Dataset,
        name: str,
        min_batches: int = 2,
        where: Column | None = None,
    ):
        self.spark = dataset.spark
        self.n_bytes = dataset.size(name)
        log_df = dataset[name] if where is None else dataset[name].where(where)
        n_batches = max(
            min_batches, math.ceil(self.n_bytes / get_max_batch_bytes(self.spark))
        )
        order_col = log_df.columns[0]
        self.inbox = BatchFolder(
            self.spark, files.new_scratch_folder(self.spark, "replay"), log_df.schema
        )
        batched_df = with_range_id(
            log_df,
            order_col,
            sample_range_bounds(log_df, order_col, n_batches),
            "batch",
        )
        self._draft = files.write_staging(
            batched_df, self.inbox.path, "batch", tight=True
        )
        self.undelivered = deque(
            sorted(files.names(self.spark, self._draft, "batch="), key=int)
        )

    def stream(self) -> DataFrame:
        return self.inbox.stream()

    def deliver(self) -> None:
        """Publish the next staged batch to the stream's input directory, if any remain."""
        if self.undelivered:
            batch_name = self.undelivered.popleft()
            files.commit_staging(
                self.spark,
                f"{self._draft}/batch={batch_name}",
                self.inbox.batch_path(batch_name),
            )

    @contextmanager
    def running(
        self, *start_fns: Callable[[], StreamingQuery]
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries with shuffle partitions sized for this log, and stop them on exit."""
        queries = []
        with scoped_shuffle_partitions(self.spark, self.n_bytes):
            try:
                for start_fn in start_fns:
                    queries.append(start_fn())
                yield queries
            finally:
                for query in queries:
                    query.stop()

    def play(
        self,
        *start_fns: Callable[[], StreamingQuery],
        alongside: Sequence[TableReplay] = (),
    ) -> None:
        """Deliver all batches, waiting after each one for the queries to process it in turn."""
        replays = [self, *alongside]

        def deliver_next_batches() -> None:
            for replay in replays:
                replay.deliver()

        deliver_next_batches()
        with self.running(*start_fns) as queries:
            while True:
                for query in queries:
                    query.processAllAvailable()
                if not any(replay.undelivered for replay in replays):
                    return
                deliver_next_batches()
