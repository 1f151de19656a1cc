"""Table schemas and readers. A dataset holds one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "userid bigint, movieid bigint, rating double, ts timestamp_ntz",
    "movies": "movieid bigint, title string, genres string",
    "movie_tags": "userid bigint, movieid bigint, tag string, ts timestamp_ntz",
    "genome_scores": "movieid bigint, tagid bigint, relevance double",
    "genome_tags": "tagid bigint, tag string",
    "holdout_ratings": "userid bigint, movieid bigint, rating double, ts timestamp_ntz",
    "model_scores": "userid bigint, movieid bigint, model_name string, prediction double",
    "rating_events": (
        "event_id bigint, userid bigint, movieid bigint, rating double, withdrawn boolean, "
        "ts timestamp_ntz, received_at timestamp_ntz"
    ),
    "csv_lines": (
        "file_name string, delivery_no int, file_kind string, line_no bigint, line_text string"
    ),
}

BASE_TABLES = ("ratings", "movies", "movie_tags", "genome_scores", "genome_tags")

PRIMARY_KEYS = {
    "ratings": ("userid", "movieid"),
    "movies": ("movieid",),
    "movie_tags": ("userid", "movieid", "tag"),
    "genome_tags": ("tagid",),
}

# Maps each foreign key column of genome_scores to the table it references.
GENOME_FOREIGN_KEYS = {"movieid": "movies", "tagid": "genome_tags"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five base warehouse tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in BASE_TABLES}
