"""Manage the shared directory used for checkpoints and as the default output location."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matinee-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/matinee-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert `path` to a Hadoop `Path` for use with the file system from `get_file_system`."""
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop `FileSystem` for `path`, using the session's credentials."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, as resolved by Spark's readers and writers."""
    return (
        get_file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()
    )


def prepare_overwrite(
    rows: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrameWriter:
    """Return a writer whose `save()` writes `rows` to `path`, overwriting any previous output.

    To avoid deleting unrelated data, a hidden marker file next to `path` records that this library
    owns it. An existing file or non-empty directory without that marker raises FileExistsError.
    """
    spark = rows.sparkSession
    parent, _, name = absolute_path(spark, path).rpartition("/")
    fs = get_file_system(spark, path)
    target = hadoop_path(spark, path)
    marker = hadoop_path(spark, f"{parent}/.{name}.matinee")
    if not fs.exists(marker):
        if fs.exists(target) and fs.listStatusIterator(target).hasNext():
            raise FileExistsError(f"{path} exists and is not an output of this library")
        fs.create(marker).close()
    return rows.write.format(file_format).mode("overwrite").option("path", path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        _temporary_folders.get([]).append(checkpoint_file.get())
    return checkpointed_df


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for large tables that are read many times.

    Unlike a checkpoint from `materialize`, Parquet allows column pruning and row group skipping.
    Each table gets a new directory, which is deleted no later than application exit.
    """
    return ScratchTables(rows.sparkSession).store(rows)


class ScratchTables:
    """Temporary Parquet tables, as in `materialize_columnar`, that the caller can delete early."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new scratch directory and return a DataFrame that reads from it."""
        spark = self._spark
        path = f"{get_checkpoint_dir(spark)}/matinee-scratch-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        self._folders.append(path)
        if (temp_dirs := _temporary_folders.get(None)) is None:
            get_file_system(spark, path).deleteOnExit(hadoop_path(spark, path))
        else:
            temp_dirs.append(path)
        return spark.read.schema(rows.schema).parquet(path)

    def free(self) -> None:
        """Delete the directories created by `store`. Their tables must not be read afterwards."""
        while self._folders:
            path = self._folders.pop()
            get_file_system(self._spark, path).delete(
                hadoop_path(self._spark, path), True
            )


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. It must not be read afterwards."""
    temp_dirs: list[str] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_dirs:
            get_file_system(spark, path).delete(hadoop_path(spark, path), True)
