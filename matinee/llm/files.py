"""Streaming binary file I/O between tasks and shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

from matinee.workspace import absolute_path, get_file_system, hadoop_path

_WRITE_BUFFER_BYTES = 1 << 20


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory, or reuse an empty one, and return its fully qualified path for tasks."""
    fs = get_file_system(spark, folder)
    path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    if fs.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    return absolute_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. `path` must have a scheme that PyArrow supports."""
    fs, file_path = _resolve_path(path)
    return fs.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `path` on success.

    Each task attempt writes its own hidden temporary file, so a retried or speculative task can
    only replace a complete file with an equivalent one.
    """
    fs, file_path = _resolve_path(path)
    temp_path = f"{file_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, file_path)


def _resolve_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop path for PyArrow, percent-encoding it and mapping `s3a` to `s3`."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
