"""Directory operations and shared scratch space on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import is_local_mode

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Scratch directories created inside the innermost ``temporary_scratch`` block, if any.
_scoped_scratch_dirs: ContextVar[list | None] = ContextVar(
    "made_in_block", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt a path for the streaming file source: a directory is unchanged, and a single file becomes a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if fs.isFile(hadoop_path) else path


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subdirectory names, or an empty list if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def infer_partition_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Infer partition columns, outermost first, from the first ``name=value`` directory at each level."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    partition_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("*=*")
    columns = []
    while len(statuses := fs.listStatus(hadoop_path, partition_filter)):
        hadoop_path = statuses[0].getPath()
        columns.append(hadoop_path.getName().partition("=")[0].lower())
    return tuple(columns)


def list_partition_dirs(spark: SparkSession, path: str, levels: int) -> list[str]:
    """Return the relative paths of the ``name=value`` partition directories at depth ``levels``."""
    fs, pattern = _resolve_hadoop_path(spark, path + "/*=*" * levels)
    return [
        "/".join(status.getPath().toString().split("/")[-levels:])
        for status in fs.globStatus(pattern)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_DIR_CONFIG_KEY} to a folder that the whole cluster shares"
    )


def create_scratch_dir(
    spark: SparkSession, label: str, within: str | None = None
) -> str:
    """Create an empty directory, by default under the shared directory. It is deleted when the application exits."""
    path = f"{within or get_shared_dir(spark)}/kerbside-{label}-{uuid.uuid4().hex}"
    ensure_dir(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    if (scratch_dirs := _scoped_scratch_dirs.get()) is not None:
        scratch_dirs.append((fs, hadoop_path))
    return path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so they don't accumulate in long-running jobs.

    DataFrames that read from these directories must not be used after the block exits.
    """
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for fs, hadoop_path in scratch_dirs:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts it only if it is small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Like ``materialize``, but partitioned by ``column`` so that filters on it use partition pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.partitionBy(column).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
