"""Poll a table whose ids can commit out of order and publish its inserts."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.operators.events import requests_to_messages, decode
from riskmatch.schemas import (
    LONG,
    MESSAGES_SCHEMA,
    STRING,
    create_local_df,
    build_schema,
)
from riskmatch.sources import files
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.id_sets import IdSet
from riskmatch.sources.marks import HighWaterMark
from riskmatch.sources.tables import ParquetTable, Table
from riskmatch.sources.topics import FolderTopic, Topic

_POLLED_ROWS_SCHEMA = build_schema(id=LONG, client_id=LONG)
_FILE_DIGESTS_SCHEMA = build_schema(digest=STRING)


class PollingRelay:
    """A relay that tracks the full set of published ids rather than only the highest.

    With concurrent writers, a transaction can commit after one that was assigned a higher id, and
    a high-water mark would skip it. This relay rechecks id gaps in later polls without blocking on
    them. Gaps that never fill make polls read more data; if `max_lag` is set, gaps more than that
    many ids below a published id are abandoned. Progress is checkpointed in `checkpoint_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint_dir: str,
        max_lag: int | None = None,
    ):
        self.spark = spark
        self.topic = topic
        self.max_lag = max_lag
        self.announced = IdSet(spark, f"{checkpoint_dir}/announced")
        self.polls = HighWaterMark(spark, f"{checkpoint_dir}/polls")
        self.finds = BatchFolder(spark, f"{checkpoint_dir}/finds", _POLLED_ROWS_SCHEMA)
        self.files_read = ParquetTable(
            spark, f"{checkpoint_dir}/files_read", _FILE_DIGESTS_SCHEMA, ["digest"]
        )
        self._digests: set[str] | None = None

    def start_after(self, last_id: int) -> None:
        """Mark all ids up to `last_id` as published on first use. Later calls are no-ops."""
        if not self.announced.edges.exists():
            self.announced.add_up_to(last_id)

    def was_cut_short(self) -> bool:
        """Return whether the next poll will resume one that was interrupted in an earlier run."""
        return self.finds.has(str(self._next_number()))

    def poll_table(self, needs: Table | BatchFolder) -> int:
        """Poll a table incrementally, reading only files that no earlier poll has processed.

        Data files are immutable, so a late commit is always in a new file, however low its id.
        The cost therefore scales with newly written data regardless of id gaps, and nothing is
        scanned if there is none. Databases are queried for ids outside the widest published ranges.
        """
        needs_df = needs.read()
        paths_by_digest = {_hash_path(path): path for path in needs_df.inputFiles()}
        if not paths_by_digest or self.was_cut_short():
            return self.poll(needs_df)
        if self._digests is None:
            # One digest per file, so this is comparable to Spark's own file listing for the table.
            self._digests = set(self.files_read.read().toArrow()["digest"].to_pylist())
        new_paths = [
            unquote(paths_by_digest[digest])
            for digest in paths_by_digest.keys() - self._digests
        ]
        if not new_paths:
            self.polls.reach(self._next_number())
            return 0
        if len(new_paths) < len(paths_by_digest):
            needs_df = self.spark.read.schema(_POLLED_ROWS_SCHEMA).parquet(*new_paths)
        n_published = self.poll(
            needs_df, needs_df.agg(F.min("id")).first()[0] if self._digests else None
        )
        self.files_read.replace(
            create_local_df(
                self.spark,
                [{"digest": d} for d in paths_by_digest],
                _FILE_DIGESTS_SCHEMA,
            )
        )
        self._digests = set(paths_by_digest)
        return n_published

    def poll(self, needs: DataFrame, min_id: int | None = None) -> int:
        """Publish the requests that have not been published yet and return their count.

        Each batch is persisted before it is sent. The first poll after an interruption therefore
        replays the same rows under the same batch name and leaves newer rows for the next poll.
        Passing `min_id`, the lowest id in `needs`, reduces the work.
        """
        poll_no = self._next_number()
        is_retry = self.was_cut_short()
        batch_name = str(poll_no)
        with files.scratch_scope(self.spark):
            unpublished_df = self.announced.others(
                needs.select(_POLLED_ROWS_SCHEMA.names), min_id
            )
            batch_df = self.finds.publish(unpublished_df, batch_name)
            n_rows, batch_min_id, batch_max_id = batch_df.agg(
                F.count("*"), F.min("id"), F.max("id")
            ).first()
            if n_rows:
                self.topic.publish(
                    requests_to_messages(batch_df),
                    f"poll-{poll_no}-from-{batch_min_id}",
                )
                self.announced.add(batch_df, tag=batch_name)
                if self.max_lag is not None:
                    self.announced.add_up_to(batch_max_id - self.max_lag - 1)
        self.polls.reach(poll_no)
        if not is_retry:
            files.delete_temp_path(self.spark, self.finds.batch_path(batch_name))
        return n_rows

    def _next_number(self) -> int:
        return (self.polls.reached or 0) + 1


def _hash_path(path: str) -> str:
    return hashlib.blake2b(path.encode(), digest_size=16).hexdigest()


def read_polled_messages(topic: FolderTopic) -> DataFrame:
    """Read the messages published by a `PollingRelay` as (id, client_id, poll_no, late).

    A request is `late` if an earlier poll published a higher id, so a high-water mark would have
    missed it.
    """
    poll_no = F.regexp_extract(
        F.input_file_name(), r"/batch=poll-(\d+)-[^/]*/[^/]*$", 1
    )
    messages_df = topic.read().select(
        *MESSAGES_SCHEMA.names, poll_no.try_cast("int").alias("poll_no")
    )
    published_df = decode(messages_df.where("poll_no IS NOT NULL")).select(
        "id", "client_id", "poll_no"
    )
    published_df = files.stage(published_df)
    # The unpartitioned window only sees one row per poll.
    prev_max_id_sql = "max(max(id)) OVER (ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    watermarks_df = files.stage(
        published_df.groupBy("poll_no").agg(F.expr(prev_max_id_sql).alias("mark"))
    )
    return published_df.join(watermarks_df, "poll_no").selectExpr(
        *published_df.columns, "(mark > id) IS TRUE AS late"
    )
