"""Directories on the cluster's shared storage, for intermediate tables and default output."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallydesk.settings import Settings


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallydesk-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tallydesk/{prefix}-{uuid4().hex}"


def get_output_dir(spark: SparkSession, settings: Settings) -> str:
    """Return the configured report output directory, or a new scratch directory if none is set."""
    return settings.output_dir or new_scratch_dir(spark, "output")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once and store it as a scratch table that survives executor loss.

    Downstream steps get a truncated lineage, column pruning and accurate size statistics. The directory is
    new, and is deleted when the application exits. ``compression`` defaults to the session's codec.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "scratch")
    rows.write.parquet(scratch_dir, compression=compression)
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up when the block exits, so long-running jobs do not leak scratch tables."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "scratch")
    rows.write.parquet(scratch_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        file_system, path = hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, for reuse across several outputs. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location, for any scheme that Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one against its warehouse directory."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def rename_path(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    file_system, new_path = hadoop_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(
        hadoop_path(spark, location)[1], new_path
    ):
        raise OSError(f"Could not rename {location} to {new_location}")
