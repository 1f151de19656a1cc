"""Data quality checks for keys, nulls and types. Each returns its results rather than raising."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from matinee.ingest.lines import get_all_rejected_lines
from matinee.operators.constraints import key_violations, missing_parents, null_counts
from matinee.operators.joins import union_all
from matinee.plans import job
from matinee.sources.tables import (
    GENOME_FOREIGN_KEYS,
    PRIMARY_KEYS,
    read_base_tables,
    read_table,
)


@job
def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value of the four primary keys that is duplicated or contains a null."""
    violations = union_all(
        key_violations(read_table(spark, data_dir, name), key).withColumn(
            "table_name", lit(name)
        )
        for name, key in PRIMARY_KEYS.items()
    )
    return violations.select(
        "table_name", "userid", "movieid", "tagid", "tag", "row_count", "has_null"
    )


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the base tables; key columns must have none."""
    counts = union_all(
        null_counts(df).select(
            lit(name).alias("table_name"),
            "column_name",
            "null_count",
            col("column_name").isin(*PRIMARY_KEYS.get(name, ())).alias("required"),
        )
        for name, df in read_base_tables(spark, data_dir).items()
    )
    return counts.withColumn("passed", ~col("required") | (col("null_count") == 0))


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movie and tag IDs in the genome scores that have no parent row."""
    scores = read_table(spark, data_dir, "genome_scores")
    return union_all(
        missing_parents(
            scores, read_table(spark, data_dir, parent_table), column
        ).select(
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "row_count",
        )
        for column, parent_table in GENOME_FOREIGN_KEYS.items()
    )


@job
def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line and field of the raw CSV files that fails schema validation."""
    rejected_lines = get_all_rejected_lines(read_table(spark, data_dir, "csv_lines"))
    return rejected_lines.select("*", inline("faults")).select(
        "file_name", "line_no", "field_no", "delivery_no", "file_kind", "fault"
    )
