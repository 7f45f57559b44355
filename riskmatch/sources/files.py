"""File operations used by the sinks, on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
STAGING_PREFIX = "_draft-"

# A row group is the smallest unit that a task can read or a lookup can skip. Rows here are narrow,
# so even this size holds hundreds of thousands of them.
_ROW_GROUP_BYTES = 4 << 20

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_TIGHT_CODEC = "zstd"

# A Spark local property, inherited by all threads working on the same batch.
_SCOPE_PROPERTY = "riskmatch.scratchFolder"


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers would resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """List the directory entries that start with `prefix`, sorted and with the prefix removed."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in entries if name.startswith(prefix)
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    src_fs, src_path = _get_fs_and_path(spark, source)
    dst_fs, dst_path = _get_fs_and_path(spark, target)
    _get_hadoop_class(spark, "fs.FileUtil").copy(
        src_fs, src_path, dst_fs, dst_path, False, dst_fs.getConf()
    )


def get_parent_path(path: str) -> str:
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return parent if separator else "."


def delete_temp_path(spark: SparkSession, path: str) -> None:
    """Delete a staging directory, marker file or scratch directory created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def set_sequential_mtimes(spark: SparkSession, directory: str) -> None:
    """Set increasing modification times on a directory's part files in name order, ending now."""
    for name in names(spark, directory, "part-"):
        time.sleep(0.002)
        fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/part-{name}")
        fs.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)


def new_staging_path(directory: str) -> str:
    """Return a hidden staging path that readers of `directory` ignore until it is committed."""
    return f"{directory}/{STAGING_PREFIX}{uuid.uuid4().hex}"


def write_staging(
    df: DataFrame, directory: str, *partition_by: str, tight: bool = False
) -> str:
    """Write `df` to a new staging path. `tight` selects zstd, unless the session sets a codec."""
    staging_path = new_staging_path(directory)
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    codec = df.sparkSession.conf.get(_CODEC_SETTING, _TIGHT_CODEC) if tight else None
    writer.parquet(
        staging_path, partitionBy=list(partition_by) or None, compression=codec
    )
    return staging_path


def commit_staging(spark: SparkSession, staging_path: str, target: str) -> bool:
    """Atomically rename a staging directory to `target`; return False if `target` exists."""
    fs, src_path = _get_fs_and_path(spark, staging_path)
    _, dst_path = _get_fs_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    try:
        _rename(spark, fs, src_path, dst_path)
    except (OSError, Py4JJavaError):
        if fs.exists(src_path) and fs.exists(dst_path):
            return False
        raise
    return True


def replace_with_staging(
    spark: SparkSession, staging_path: str, target: str, backup_root: str
) -> None:
    """Commit a staging directory, moving any existing `target` to `backup_root`/_replaced.

    The swap is not atomic: `target` is briefly missing. After a crash in that window, rewrite it.
    """
    while not commit_staging(spark, staging_path, target):
        backup_name = target.rstrip("/").rpartition("/")[2].replace("=", "-")
        commit_staging(
            spark, target, f"{backup_root}/_replaced/{backup_name}-{uuid.uuid4().hex}"
        )


def _rename(spark: SparkSession, fs, src_path, dst_path) -> None:
    """Rename a directory, failing if the destination exists."""
    if fs.getUri().getScheme() == "file":
        # In a race, Hadoop's local rename would copy into the existing target and report success.
        os.rename(
            *(fs.makeQualified(path).toUri().getPath() for path in (src_path, dst_path))
        )
        return
    file_context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    no_overwrite = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, "fs.Options$Rename"), 0
    )
    file_context.rename(src_path, dst_path, no_overwrite)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path below the folder that the cluster shares, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskmatch-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new work directory that is deleted when its `scratch_scope` or the application ends."""
    if scope_dir := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
    path = new_work_folder(spark, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside a `with` block, such as a micro-batch, on exit."""
    sc = spark.sparkContext
    scope_dir = new_work_folder(spark, "scratch")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        delete_temp_path(spark, scope_dir)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a scratch directory and read it back.

    Unlike a cache, the copy survives executor loss, and it gives the planner accurate size
    statistics.
    """
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
