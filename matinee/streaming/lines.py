"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from matinee.ingest.layouts import LAYOUTS
from matinee.ingest.lines import get_all_rejected_lines, parse_valid_rows
from matinee.operators.joins import union_all
from matinee.sources.tables import table_path
from matinee.streaming.runner import start


def start_ingest(
    lines: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid lines to five typed tables and rejected lines to quarantine, exactly once.

    Each output is a file sink, whose metadata log hides uncommitted files from interrupted batches.
    """
    outputs = {layout.table: parse_valid_rows(lines, layout) for layout in LAYOUTS}
    outputs["quarantine"] = get_all_rejected_lines(lines)
    return [
        start(
            df.writeStream.format("parquet").option("path", table_path(folder, name)),
            f"{folder}/checkpoint/{name}",
            every,
        )
        for name, df in outputs.items()
    ]


def count_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded and rejected lines in the output tables per delivery and file kind."""
    reader = spark.read.schema("delivery_no int, file_kind string")
    loaded_dfs = [
        reader.parquet(table_path(folder, layout.table)).withColumns(
            {"file_kind": lit(layout.kind), "loaded": lit(True)}
        )
        for layout in LAYOUTS
    ]
    return (
        union_all([*loaded_dfs, reader.parquet(table_path(folder, "quarantine"))])
        .groupBy("delivery_no", "file_kind")
        .agg(
            count("loaded").alias("loaded_count"),
            count_if(isnull("loaded")).alias("rejected_count"),
        )
    )
