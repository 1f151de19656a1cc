"""Read and write small JSON files on any file system configured for Spark."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from matinee.workspace import get_file_system, hadoop_path


class RecordFolder:
    """A directory of named JSON records, such as table schemas or load completion markers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._files = get_file_system(spark, folder)

    def has(self, name: str) -> bool:
        """Return whether the record exists."""
        return self._files.exists(self._path(name))

    def read(self, name: str) -> dict:
        """Read and parse a record."""
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, name: str, record: dict) -> None:
        """Create a record atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"another writer has added {name} to {self.folder}")

    def _path(self, name: str) -> JavaObject:
        return hadoop_path(self._spark, f"{self.folder}/{name}.json")
