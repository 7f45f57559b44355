"""High-water mark tracking for incremental table reads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskmatch.sources import files


class HighWaterMark:
    """The highest id processed by one relay, persisted as empty marker files in a directory.

    A new mark is recorded as `planned` before its rows are sent and as `reached` afterwards, so a
    run that restarts after a crash resends the same rows under the same batch name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.reached, planned = (
            max(map(int, files.names(spark, path, prefix)), default=None)
            for prefix in ("reached=", "planned=")
        )
        is_pending = planned is not None and (
            self.reached is None or planned > self.reached
        )
        self.planned = planned if is_pending else None
        self._own_markers: list[str] = []

    def start_at(self, mark: int | None) -> None:
        """On first use, record the ids up to `mark` as processed. Later calls are no-ops."""
        if files.exists(self.spark, self.path):
            return
        if mark is None:
            self._leave("started")
        else:
            self.reach(mark)

    def plan(self, mark: int) -> None:
        self._leave(f"planned={mark}")
        self.planned = mark

    def reach(self, mark: int) -> None:
        stale_markers, self._own_markers = self._own_markers, []
        self._leave(f"reached={mark}")
        for marker_path in stale_markers:
            files.delete_temp_path(self.spark, marker_path)
        self.reached, self.planned = mark, None

    def _leave(self, marker_name: str) -> None:
        files.write_text(self.spark, f"{self.path}/{marker_name}", "")
        self._own_markers.append(f"{self.path}/{marker_name}")
