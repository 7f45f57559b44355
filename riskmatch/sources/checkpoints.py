"""Read offsets and state from a Structured Streaming checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmatch.sources import files


class Checkpoint:
    """A stream's checkpoint, with its latest `planned` and `committed` batch ids (None if absent)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.planned, self.committed = map(self._last_in, ("offsets", "commits"))

    def offsets(self) -> tuple[list[str], list[str]]:
        """Return the latest offset log entry as (version and metadata lines, source offset lines)."""
        if self.planned is None:
            return [], []
        lines = files.read_text(
            self.spark, f"{self.path}/offsets/{self.planned}"
        ).split("\n")
        if lines[0] != "v1":
            raise ValueError(
                f"{self.path} has offsets in the unknown format {lines[0]}"
            )
        return lines[:2], lines[2:]

    def state(self) -> DataFrame:
        """Read the state store (`key`, `value`, `partition_id`) as of the last committed batch."""
        return self.spark.read.load(self.path, "statestore", batchId=self.committed)

    def _last_in(self, log_name: str) -> int | None:
        batch_ids = filter(
            str.isdigit, files.names(self.spark, f"{self.path}/{log_name}")
        )
        return max(map(int, batch_ids), default=None)
