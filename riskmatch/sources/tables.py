"""Keyed Parquet tables with atomic writes."""

from __future__ import annotations

import json
import logging
import math
import time
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmatch.operators.bloom import BloomFilter
from riskmatch.operators.joins import KeyPushdownFilter
from riskmatch.operators.ordered import sample_range_bounds, with_range_id
from riskmatch.schemas import BOOLEAN, conform_to_schema, create_empty_df, build_schema
from riskmatch.session import run_concurrently
from riskmatch.sources import files

_logger = logging.getLogger(__name__)

DELETED_COL = "deleted"

# Target size of a key range. A range that exceeds twice this size is split on its next write.
RANGE_BYTES = 32 << 20

# Up to this many stored bytes, pre-filtering the affected rows is no faster than shuffling all rows.
_SHUFFLED_WHOLE_BYTES = 8 << 20

# A range is repartitioned if its unchanged rows would be written to more files than this.
_FILES_PER_RANGE = 16

# An update allocates one task, and therefore one file, per this many changes in a range.
_CHANGES_PER_TASK = 250_000

# Minimum time in seconds that a job retains its superseded files, so that slow readers can finish.
GRACE_PERIOD_CONF_KEY = "spark.riskmatch.table.graceSeconds"

# Only a job's latest write is ever retried, so old tags can be discarded.
_MAX_RETAINED_TAGS = 100
_MANIFEST_FILE = "_table.json"
_VACUUMED_MARKER = "_freed"


class Table(Protocol):
    """Keyed table interface used by the jobs. Writes with the same `tag` are idempotent."""

    schema: StructType

    def create(self, rows: DataFrame) -> None:
        """Create the table with its initial rows; it must not exist yet."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def lookup(self, keys: KeyPushdownFilter) -> DataFrame:
        """Return the rows with the selected keys, possibly including false positives."""

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert rows whose keys are not in the table yet."""

    def update(self, changes: DataFrame, tag: str | None = None) -> None:
        """Set the columns of `changes` on the rows with matching keys; never insert."""

    def merge(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert whole rows, and delete those whose `deleted` column is true."""


@dataclass(frozen=True)
class _TableVersion:
    """Snapshot that maps key ranges to folders.

    `cuts` holds the range bounds. `folders` has one more entry than `cuts`, with None for an
    empty range.
    """

    number: int = 0
    cuts: list[float] = field(default_factory=list)
    folders: list[str | None] = field(default_factory=lambda: [None])
    tags: list[str] = field(default_factory=list)
    # Path of the plain Parquet data that a working copy reads until it is first modified.
    source: str | None = None


class ParquetTable:
    """A `Table` range-partitioned by its numeric first key, with one Parquet folder per range.

    Writes are copy-on-write. The rewritten ranges are committed in a single rename, together with
    a manifest that lists the folder of every range, so readers never see a partial write.
    A read is a plain scan whose cost does not depend on the number of earlier writes. Only rows
    that a write may change are shuffled; the others are copied by the tasks that read them. An
    update is applied in the tasks that write each range, so it shuffles its rows only once.

    A write without changes is a no-op. Files written by this instance are vacuumed on its second
    write after them, so a stream uses at most twice the table's size on disk. Readers must finish
    by then, or within the grace period set by `GRACE_PERIOD_CONF_KEY`. Use `superseded` to list
    files left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = ("id",),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._seen = _TableVersion()
        # Folders written by this instance and not yet vacuumed, by version number.
        self._written: dict[int, set[str]] = {}
        # Superseded versions that readers may still use, each with its grace period deadline.
        self._in_grace: list[tuple[_TableVersion, float]] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ParquetTable | None:
        """Open the table at `path` with its stored schema and keys; return None if there is none."""
        version_numbers = files.names(spark, path, "version=")
        if not version_numbers:
            return None
        manifest = _read_manifest(
            spark, f"{path}/version={max(version_numbers, key=int)}"
        )
        return cls(
            spark, path, StructType.fromJson(manifest["schema"]), manifest["keys"]
        )

    def start_from(self, source: str) -> ParquetTable:
        """Initialize a new table as a working copy of plain Parquet data, which is never modified."""
        if not self.exists():
            self._commit(
                files.new_staging_path(self.path),
                _TableVersion(),
                _TableVersion(1, source=source),
            )
        return self

    def create(self, rows: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        self.replace(rows)

    def version(self) -> int:
        """Return the current version number, which is the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def has(self, tag: str) -> bool:
        """Return whether a recent write was committed with this tag."""
        return tag in self._current().tags

    def read(self) -> DataFrame:
        snapshot = self._current()
        return self._scan(snapshot, range(len(snapshot.folders)))

    def read_from(self, min_key: int) -> DataFrame:
        """Return the rows whose first key is at least `min_key`, pruning lower ranges."""
        snapshot = self._current()
        range_ids = range(
            bisect_right(snapshot.cuts, float(min_key)), len(snapshot.folders)
        )
        return self._scan(snapshot, range_ids).where(F.col(self.keys[0]) >= min_key)

    def lookup(self, keys: KeyPushdownFilter) -> DataFrame:
        if keys.ranges is None:
            return keys.prune(self.read())
        snapshot = self._current()
        id_spans = (
            [bisect_right(snapshot.cuts, float(key)) for key in span]
            for span in keys.ranges
        )
        range_ids = {
            range_id for low, high in id_spans for range_id in range(low, high + 1)
        }
        return keys.prune(self._scan(snapshot, sorted(range_ids)))

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the whole table with `rows`."""
        while tag not in (snapshot := self._current()).tags:
            staging_path = files.write_staging(
                conform_to_schema(rows, self.schema), self.path
            )
            next_number = snapshot.number + 1
            version = _TableVersion(
                next_number, [], [f"version={next_number}"], _append_tag(snapshot, tag)
            )
            if self._commit(staging_path, snapshot, version):
                return

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        def insert_new(target_df: DataFrame, rows: DataFrame) -> DataFrame:
            return target_df.unionByName(
                rows.join(target_df.select(self.keys), self.keys, "left_anti")
            )

        self._change(conform_to_schema(rows, self.schema), insert_new, tag)

    def update(self, changes: DataFrame, tag: str | None = None) -> None:
        if unknown_cols := set(changes.columns) - set(self.schema.names):
            raise ValueError(f"{self.path} has no columns {sorted(unknown_cols)}")
        value_cols = [name for name in changes.columns if name not in self.keys]
        if not value_cols:
            raise ValueError("an update needs a column besides the key")

        def set_columns(target_df: DataFrame, changes: DataFrame) -> DataFrame:
            agg_exprs = (F.expr(f"first({name}) AS _new_{name}") for name in value_cols)
            updates_df = changes.groupBy(self.keys).agg(
                F.lit(True).alias("_changed"), *agg_exprs
            )
            assignments = {
                name: F.expr(f"if(_changed, _new_{name}, {name})")
                for name in value_cols
            }
            return target_df.join(updates_df, self.keys, "left").withColumns(
                assignments
            )

        update_schema = StructType(
            [self.schema[name] for name in [*self.keys, *value_cols]]
        )
        self._change(
            conform_to_schema(changes, update_schema), set_columns, tag, is_update=True
        )

    def merge(self, rows: DataFrame, tag: str | None = None) -> None:
        def upsert(target_df: DataFrame, rows: DataFrame) -> DataFrame:
            upserts_df = (
                rows.where(f"NOT {DELETED_COL}")
                .drop(DELETED_COL)
                .dropDuplicates(self.keys)
            )
            return target_df.join(rows, self.keys, "left_anti").unionByName(upserts_df)

        if DELETED_COL not in rows.columns:
            rows = rows.withColumn(DELETED_COL, F.lit(False))
        self._change(
            conform_to_schema(
                rows, build_schema(self.schema, **{DELETED_COL: BOOLEAN})
            ),
            upsert,
            tag,
        )

    def free_superseded(self) -> None:
        """Vacuum this instance's superseded files immediately, even if they are still being read."""
        self._free([self._current()])

    def superseded(self) -> list[str]:
        """List folders with superseded or uncommitted data. Delete them only while no job runs."""
        active_folders, stale_folders = set(self._current().folders), []
        for name in files.names(self.spark, self.path):
            if not name.startswith(("version=", files.STAGING_PREFIX)):
                continue
            entries = files.names(self.spark, f"{self.path}/{name}")
            range_folders = {
                f"{name}/{entry}" for entry in entries if entry.startswith("range=")
            }
            if range_folders & active_folders:
                stale_folders += sorted(range_folders - active_folders)
            elif name not in active_folders and set(entries) - {
                _MANIFEST_FILE,
                _VACUUMED_MARKER,
                "_SUCCESS",
            }:
                stale_folders.append(name)
        return [f"{self.path}/{name}" for name in stale_folders]

    def _change(
        self,
        changes: DataFrame,
        apply_changes: Callable,
        tag: str | None,
        is_update: bool = False,
    ) -> None:
        with files.scratch_scope(self.spark):
            retry_on_stale_read(
                self, partial(self._rewrite, changes, apply_changes, tag, is_update)
            )

    def _rewrite(
        self,
        changes: DataFrame,
        apply_changes: Callable,
        tag: str | None,
        is_update: bool,
    ) -> None:
        """Rewrite the affected ranges, retrying if another job commits first."""
        range_key = self.keys[0]
        while tag not in (snapshot := self._current()).tags:
            if snapshot.cuts:
                range_ids = with_range_id(
                    changes.select(range_key), range_key, snapshot.cuts, "range"
                ).select("range")
                affected_ranges = [
                    row.range for row in range_ids.fillna(0).distinct().collect()
                ]
            else:
                affected_ranges = [] if snapshot.number and changes.isEmpty() else [0]
            if not affected_ranges:
                return
            range_sizes = self._sizes(snapshot, affected_ranges)
            bounds = sorted(
                {*snapshot.cuts, *self._further_cuts(snapshot, range_sizes)}
            )
            target_df = self._scan(snapshot, affected_ranges)
            unchanged_df = None
            if sum(range_sizes.values()) > _SHUFFLED_WHOLE_BYTES:
                bloom_filter = BloomFilter(changes.select(range_key), range_key)
                target_df, unchanged_df = bloom_filter.sift(
                    target_df
                ), bloom_filter.sift_out(target_df)

            next_number = snapshot.number + 1
            if bounds:
                if is_update and (
                    task_counts := self._tasks_per_range(changes, bounds)
                ):
                    rows = self._update_by_range(
                        target_df, changes, bounds, task_counts
                    )
                else:
                    rows = apply_changes(target_df, changes).select(self.schema.names)
                    rows = self._ranged(rows, bounds).hint("rebalance", "range")
                if unchanged_df is not None:
                    rows = rows.unionByName(
                        _repartition_scattered_ranges(
                            self._ranged(unchanged_df, bounds)
                        )
                    )
                rows = rows.sortWithinPartitions("range", range_key)
                staging_path = files.write_staging(rows, self.path, "range", tight=True)
                range_ids = files.names(self.spark, staging_path, "range=")
                new_folders = {
                    int(range_id): f"version={next_number}/range={range_id}"
                    for range_id in range_ids
                }
            else:
                rows = apply_changes(target_df, changes).select(self.schema.names)
                rows = rows if unchanged_df is None else rows.unionByName(unchanged_df)
                staging_path = files.write_staging(rows, self.path, tight=True)
                new_folders = {0: f"version={next_number}"}

            lower_bounds = [-math.inf, *snapshot.cuts]
            retained = dict(zip(lower_bounds, snapshot.folders)) | {
                lower_bounds[i]: None for i in affected_ranges
            }
            folders = [
                new_folders.get(i, retained.get(low))
                for i, low in enumerate([-math.inf, *bounds])
            ]
            if self._commit(
                staging_path,
                snapshot,
                _TableVersion(next_number, bounds, folders, _append_tag(snapshot, tag)),
            ):
                return

    def _ranged(self, rows: DataFrame, bounds: Sequence[float]) -> DataFrame:
        return with_range_id(rows, self.keys[0], bounds, "range").fillna(0, ["range"])

    def _tasks_per_range(
        self, changes: DataFrame, bounds: Sequence[float]
    ) -> list[int] | None:
        """Return the task count per range, or None if one needs too many, e.g. due to a hot key."""
        task_counts = [1] * (len(bounds) + 1)
        change_counts = (
            self._ranged(changes.select(self.keys[0]), bounds).groupBy("range").count()
        )
        for range_id, n_changes in change_counts.collect():
            task_counts[range_id] = math.ceil(n_changes / _CHANGES_PER_TASK)
        return task_counts if max(task_counts) <= _FILES_PER_RANGE else None

    def _update_by_range(
        self,
        target_df: DataFrame,
        changes: DataFrame,
        bounds: Sequence[float],
        task_counts: Sequence[int],
    ) -> DataFrame:
        """Return the updated rows with their `range`, partitioned for writing per `task_counts`.

        A join would shuffle the rows by key and then need a second shuffle by range. Instead, both
        sides are unioned and partitioned by range, and a window sorts each change before its row.
        """
        flagged_changes = changes.dropna(subset=self.keys).withColumn(
            "_is_change", F.lit(True)
        )
        combined_df = target_df.unionByName(flagged_changes, allowMissingColumns=True)
        n_buckets_sql = f"get(array({', '.join(map(str, task_counts))}), range)"
        bucket = F.pmod(F.xxhash64(*self.keys), F.expr(n_buckets_sql))
        partitioned_df = (
            self._ranged(combined_df, bounds)
            .withColumn("_piece", bucket)
            .repartition("range", "_piece")
        )
        key_window = Window.partitionBy("range", "_piece", *self.keys).orderBy(
            F.desc("_is_change")
        )
        running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        has_change = F.first("_is_change").over(running_window)
        assignments = {
            name: F.when(has_change, F.first(name).over(running_window)).otherwise(
                F.col(name)
            )
            for name in changes.columns
            if name not in self.keys
        }
        updated_df = partitioned_df.withColumns(assignments).where("_is_change IS NULL")
        return updated_df.select(*self.schema.names, "range")

    def _sizes(
        self, snapshot: _TableVersion, range_ids: Iterable[int]
    ) -> dict[int, int]:
        return {
            range_id: sum(
                files.size(self.spark, path)
                for path in self._paths(snapshot, [range_id])
            )
            for range_id in range_ids
        }

    def _further_cuts(
        self, snapshot: _TableVersion, range_sizes: Mapping[int, int]
    ) -> list[float]:
        oversized = {
            range_id: size
            for range_id, size in range_sizes.items()
            if size > 2 * RANGE_BYTES
        }
        if not oversized:
            return []
        return sample_range_bounds(
            self._scan(snapshot, oversized),
            self.keys[0],
            sum(oversized.values()) // RANGE_BYTES,
        )

    def _paths(self, snapshot: _TableVersion, range_ids: Iterable[int]) -> list[str]:
        if snapshot.source:
            return [snapshot.source for _ in range_ids]
        return [
            f"{self.path}/{snapshot.folders[i]}"
            for i in range_ids
            if snapshot.folders[i]
        ]

    def _scan(self, snapshot: _TableVersion, range_ids: Iterable[int]) -> DataFrame:
        paths = self._paths(snapshot, range_ids)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def _commit(
        self, staging_path: str, previous: _TableVersion, version: _TableVersion
    ) -> bool:
        manifest = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "version": asdict(version),
        }
        files.write_text(
            self.spark, f"{staging_path}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        version_folder = f"{self.path}/version={version.number}"
        if not files.commit_staging(self.spark, staging_path, version_folder):
            files.delete_temp_path(self.spark, staging_path)
            return False
        self._seen = version
        _logger.info("wrote %s", version_folder)
        self._written[version.number] = set(version.folders) - {None, *previous.folders}
        now = time.monotonic()
        grace_seconds = float(self.spark.conf.get(GRACE_PERIOD_CONF_KEY, "0"))
        self._in_grace = [
            *(entry for entry in self._in_grace if entry[1] > now),
            (previous, now + grace_seconds),
        ]
        self._free([*(old_version for old_version, _ in self._in_grace), version])
        return True

    def _free(self, kept: Sequence[_TableVersion]) -> None:
        """Vacuum folders this instance wrote before the `kept` versions, unless those reference them."""
        referenced = {folder for version in kept for folder in version.folders}
        for number in [number for number in self._written if number < kept[0].number]:
            version_folder, folders = (
                f"{self.path}/version={number}",
                self._written[number],
            )
            if folders & referenced:
                unused_paths = [
                    f"{self.path}/{folder}" for folder in folders - referenced
                ]
                folders &= referenced
            else:
                unused_paths = [
                    f"{version_folder}/{name}"
                    for name in files.names(self.spark, version_folder)
                ]
                # Reserve the version number, or a slow writer could commit it without a conflict.
                files.write_text(self.spark, f"{version_folder}/{_VACUUMED_MARKER}", "")
                del self._written[number]
            for path in unused_paths:
                files.delete_temp_path(self.spark, path)

    def _current(self) -> _TableVersion:
        """Return the latest version, listing the table folder only if the cached one is stale."""
        snapshot = self._seen
        cached_path, next_path = (
            f"{self.path}/version={snapshot.number + offset}" for offset in (0, 1)
        )
        if not files.exists(self.spark, next_path) and files.exists(
            self.spark, cached_path
        ):
            return snapshot
        if latest_number := max(
            map(int, files.names(self.spark, self.path, "version=")), default=0
        ):
            snapshot = _TableVersion(
                **_read_manifest(self.spark, f"{self.path}/version={latest_number}")[
                    "version"
                ]
            )
            self._seen = snapshot
        return snapshot


def _repartition_scattered_ranges(rows: DataFrame) -> DataFrame:
    """Rebalance the ranges that span too many partitions, without shuffling the other rows."""
    scattered_ranges = _find_scattered_ranges(rows)
    if not scattered_ranges:
        return rows
    is_scattered = F.col("range").isin(scattered_ranges)
    return (
        rows.where(is_scattered)
        .hint("rebalance", "range")
        .unionByName(rows.where(~is_scattered))
    )


def _find_scattered_ranges(rows: DataFrame) -> list[int]:
    """Return the ranges that span too many partitions, each of which would write a file."""
    partition_counts = (
        rows.select("range", F.spark_partition_id()).distinct().groupBy("range").count()
    )
    return [
        row.range
        for row in partition_counts.where(F.col("count") > _FILES_PER_RANGE).collect()
    ]


def _append_tag(version: _TableVersion, tag: str | None) -> list[str]:
    return version.tags if tag is None else [*version.tags, tag][-_MAX_RETAINED_TAGS:]


def _read_manifest(spark: SparkSession, version_folder: str) -> dict:
    return json.loads(files.read_text(spark, f"{version_folder}/{_MANIFEST_FILE}"))


def retry_on_stale_read(table: Table, action: Callable[[], object]) -> None:
    """Run an idempotent action on a table, retrying if a concurrent job vacuumed its input files."""
    while True:
        start_version = table.version() if isinstance(table, ParquetTable) else None
        try:
            action()
            return
        except (Py4JJavaError, PySparkException):
            if start_version is None or table.version() <= start_version + 1:
                raise
            _logger.info("%s has moved on twice; reading it again", table.path)


def delete_keys(table: Table, keys: DataFrame, tag: str | None = None) -> None:
    """Delete every row whose key is in `keys`, in a single write."""
    tombstones = create_empty_df(keys.sparkSession, table.schema).unionByName(
        keys, allowMissingColumns=True
    )
    table.merge(tombstones.withColumn(DELETED_COL, F.lit(True)), tag)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows at `path`, which holds either a `ParquetTable` or plain Parquet data."""
    table = ParquetTable.open(spark, path)
    return spark.read.parquet(path) if table is None else table.read()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` as plain Parquet, and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    parent_path = files.get_parent_path(path)
    files.replace_with_staging(
        spark, files.write_staging(rows, parent_path), path, parent_path
    )
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> tuple[DataFrame, ...]:
    """Run `write_table` concurrently for several tables, each under its name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return tuple(run_concurrently(spark, *writes))
