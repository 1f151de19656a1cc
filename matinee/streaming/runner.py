"""Helpers for reading streaming sources and starting and awaiting streaming queries."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.operators.joins import MAX_BATCH_KEYS
from matinee.session import (
    STATE_PARTITIONS_KEY,
    session_settings,
    get_state_partition_count,
)
from matinee.sources.commits import CommitLog
from matinee.sources.tables import SCHEMAS, read_table, table_path
from matinee.workspace import absolute_path, temporary_results

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Use RocksDB to keep state on disk rather than on the heap, since it grows with the stream.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


@contextmanager
def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    min_batches: int = 3,
    batch_rows: int = MAX_BATCH_KEYS // 2,
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream for a backfill, in batches of up to about `batch_rows`.

    Streams and stored tables started inside the block get enough partitions for the whole table.
    Batches consist of whole files. A table with enough files is streamed in place; otherwise it is
    first rewritten as several files under `folder`. Restarts reuse the first run's replay plan.
    """
    log = CommitLog(spark, f"{folder}/replay/commits")
    if not log.has(0):
        df = read_table(spark, data_dir, table)
        path = table_path(data_dir, table)
        row_count = df.count()
        num_batches = max(min_batches, math.ceil(row_count / batch_rows))
        if len(df.inputFiles()) < num_batches:
            path = f"{folder}/replay/{table}"
            rows_per_file = math.ceil(row_count / (2 * num_batches))
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
        log.commit(
            0,
            {
                "path": absolute_path(spark, path),
                "files_per_batch": files_per_batch,
                "rows": row_count,
            },
        )
    plan = log.read(0)
    with session_settings(
        spark,
        {STATE_PARTITIONS_KEY: str(get_state_partition_count(spark, plan["rows"]))},
    ):
        yield read_parquet_stream(spark, plan["path"], table, plan["files_per_batch"])


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for initializing a job's tables."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, or with `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `handler(batch_df, version)` for each batch; version 0 is reserved for initialization.

    An interrupted batch is retried with the same version and rows, and anything a batch materializes
    is deleted when it ends. The state partition count is fixed on the first run by
    `get_state_partition_count`, because the session's shuffle partition count is sized for whole
    tables and would slow down every batch.
    """
    spark = stream.sparkSession
    num_partitions = str(get_state_partition_count(spark))
    # Streaming disables AQE, but each foreachBatch call runs as a regular batch job and can use it.
    batch_settings = {
        "spark.sql.adaptive.enabled": "true",
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, batch_settings), temporary_results(
            spark
        ):
            # Consume the whole batch, even if already processed, so its state can be committed.
            batch_df.persist().count()
            try:
                handler(batch_df, batch_id + 1)
            finally:
                batch_df.unpersist()

    with session_settings(
        spark, {**_STATE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: num_partitions}
    ):
        return start(
            stream.writeStream.foreachBatch(process_batch),
            f"{folder}/checkpoint",
            every,
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
