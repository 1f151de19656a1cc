"""Ingestion jobs: CSV deliveries, the Avro warehouse, incremental updates and the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from matinee.ingest import layouts, upsert
from matinee.ingest.changes import diff_deliveries
from matinee.ingest.lines import parse_leniently
from matinee.ingest.loading import PublishedTables, load_with_quarantine
from matinee.operators.constraints import has_null
from matinee.operators.joins import union_all
from matinee.pipeline import DATABASE, run_pipeline
from matinee.plans import job
from matinee.sources.tables import read_base_tables, read_table
from matinee.sources.warehouse import register_warehouse, write_warehouse
from matinee.workspace import resolve_output_dir


@job
def full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the load, warehouse, report, model and summary stages on the latest valid delivery."""
    return run_pipeline(
        read_table(spark, data_dir, "csv_lines"), resolve_output_dir(spark, out_dir)
    )


@job
def validated_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each delivery's types and keys, and publish the latest one with no errors."""
    target = PublishedTables(spark, f"{resolve_output_dir(spark, out_dir)}/load")
    return target.load(read_table(spark, data_dir, "csv_lines"))


@job
def csv_load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the rating files into typed rows, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "csv_lines")
    return load_with_quarantine(
        lines, layouts.RATING, f"{resolve_output_dir(spark, out_dir)}/typed"
    )


@job
def csv_load_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tag files into typed rows with their text intact, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "csv_lines")
    return load_with_quarantine(
        lines, layouts.TAG, f"{resolve_output_dir(spark, out_dir)}/typed"
    )


@job
def lenient_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie files for display, skipping lines with extra fields and padding short ones."""
    return parse_leniently(read_table(spark, data_dir, "csv_lines"), layouts.MOVIE)


@job
def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that each delivery added, removed or changed since the previous one."""
    return diff_deliveries(read_table(spark, data_dir, "csv_lines"))


@job
def warehouse_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the base tables as Avro, recreate their database and query it for row counts."""
    warehouse_dir = f"{resolve_output_dir(spark, out_dir)}/warehouse"
    folders = write_warehouse(spark, read_base_tables(spark, data_dir), warehouse_dir)
    register_warehouse(spark, DATABASE, folders)
    # Counting after a second registration verifies that dropping the database preserves the files.
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            count_if(~has_null(df.columns)).alias("complete_rows"),
        )
        for name, df in register_warehouse(spark, DATABASE, folders).items()
    )


@job
def avro_table_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the free-text tags as Avro in a separate database and read them by table name."""
    tables = {"movie_tags": read_table(spark, data_dir, "movie_tags")}
    folders = write_warehouse(
        spark, tables, f"{resolve_output_dir(spark, out_dir)}/tag_warehouse"
    )
    return register_warehouse(spark, f"{DATABASE}_tags", folders)["movie_tags"]


@job
def ratings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge rating inserts, updates and deletes into the stored table instead of reloading it."""
    table = upsert.rating_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/stored_ratings"
    )
    ratings = read_table(spark, data_dir, "ratings")
    table.replace(0, upsert.loaded_versions(ratings), ratings.count())
    upsert.merge_events(table, read_table(spark, data_dir, "rating_events"))
    return upsert.current_ratings(table.read()).drop("event_id")
