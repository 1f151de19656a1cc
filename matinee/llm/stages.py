"""Stage checkpoints that let an interrupted pipeline run resume."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from matinee.sources.records import RecordFolder
from matinee.workspace import get_file_system, hadoop_path


class StageCheckpoints:
    """Stores one Parquet table per stage, committed by writing a completion record.

    The folder is tied to a fingerprint of `input_paths`: opening it raises ValueError if any input
    file has been added, removed or changed since it was first opened. Nothing is ever deleted or
    renamed, so it is safe to use on object stores. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, input_paths: Sequence[str]):
        self._spark, self._folder = spark, folder
        self._finished = RecordFolder(spark, f"{folder}/finished")
        records = RecordFolder(spark, folder)
        fingerprint = _fingerprint_files(spark, input_paths)
        if not records.has("inputs"):
            records.add("inputs", fingerprint)
        elif records.read("inputs") != fingerprint:
            raise ValueError(
                f"{folder} was made from other input files; name a new folder"
            )

    def has(self, stage: str) -> bool:
        """Return whether the stage has a committed checkpoint."""
        return self._finished.has(stage)

    def add(self, stage: str, df: DataFrame) -> None:
        """Checkpoint a stage's output under its name, with a numeric suffix after a failed attempt."""
        table = self._unused_name(stage)
        df.write.parquet(f"{self._folder}/{table}")
        self._finished.add(stage, {"table": table, "schema": df.schema.jsonValue()})

    def read(self, stage: str) -> DataFrame:
        """Read the checkpoint of a completed stage."""
        record = self._finished.read(stage)
        reader = self._spark.read.schema(StructType.fromJson(record["schema"]))
        return reader.parquet(f"{self._folder}/{record['table']}")

    def _unused_name(self, stage: str) -> str:
        fs = get_file_system(self._spark, self._folder)
        names = chain([stage], (f"{stage}-{attempt}" for attempt in count(2)))
        paths = (hadoop_path(self._spark, f"{self._folder}/{name}") for name in names)
        return next(path.getName() for path in paths if not fs.exists(path))


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> dict:
    """Return the file count, total size, and a hash of file paths, sizes and modification times."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    listing_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    totals = files.agg(F.count("*"), F.sum("length"), listing_hash)
    return totals.toDF("files", "bytes", "listing_hash").first().asDict()
