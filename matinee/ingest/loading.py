"""Load deliveries, either quarantining invalid lines or publishing all five tables atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from matinee.ingest.files import read_delivery
from matinee.ingest.layouts import GENOME_SCORES, LAYOUTS, Layout
from matinee.ingest.lines import get_rejected_lines, parse_valid_rows
from matinee.operators.constraints import has_null
from matinee.operators.joins import lookup_join, union_all
from matinee.operators.labels import explode_labels
from matinee.session import run_concurrently
from matinee.sources.commits import CommitLog, version_name
from matinee.sources.tables import GENOME_FOREIGN_KEYS, table_path
from matinee.workspace import materialize, materialize_columnar, prepare_overwrite

_FILE_GROUP_KEY = ["delivery_no", "file_kind"]


def load_with_quarantine(lines: DataFrame, layout: Layout, out_dir: str) -> DataFrame:
    """Write one file kind's valid lines to a table, quarantine the rest and return the table."""
    spark = lines.sparkSession
    valid_df = parse_valid_rows(lines, layout)
    path = table_path(out_dir, layout.table)
    outputs = {
        path: valid_df,
        f"{out_dir}/quarantine/{layout.kind}": get_rejected_lines(lines, layout),
    }
    run_concurrently(
        spark,
        lambda out_path: prepare_overwrite(outputs[out_path], out_path).save(),
        outputs,
    )
    return spark.read.schema(valid_df.schema).parquet(path)


def load_folder(
    spark: SparkSession, csv_dir: str, out_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Load the files in `csv_dir` into a table and quarantine per kind, without validating keys.

    Returns the union of all tables, tagged with `file_kind`. Columns missing from a table are null.
    """
    records = materialize_columnar(read_delivery(spark, csv_dir))
    return union_all(
        load_with_quarantine(records, layout, out_dir).select(
            lit(layout.kind).alias("file_kind"), *layout.fields
        )
        for layout in layouts
    )


class PublishedTables:
    """The five target tables, replaced in a single atomic commit.

    Each load writes a new version directory and then commits it. Until the commit, and after a
    rejected or interrupted load, `data_dir` still points to the previous version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, f"{folder}/commits")
        self._spark = spark
        self._folder = folder

    def data_dir(self) -> str | None:
        """Return the directory to pass to `read_table`, or None before the first accepted load."""
        version = self.log.latest()
        return None if version is None else self._version_dir(version)

    def load(self, lines: DataFrame) -> DataFrame:
        """Validate all deliveries, publish the latest valid one and return the report."""
        parsed_dfs = run_concurrently(
            self._spark,
            lambda layout: materialize_columnar(parse_valid_rows(lines, layout)),
            LAYOUTS,
        )
        tables = dict(zip(LAYOUTS, parsed_dfs))
        report = materialize(_build_validation_report(lines, tables))
        latest_valid = (
            report.filter("accepted")
            .groupBy("delivery_no")
            .agg(bit_xor("checksum").alias("checksum"))
            .orderBy(desc("delivery_no"))
            .first()
        )
        if latest_valid:
            self._publish(tables, latest_valid.asDict())
        is_published = (
            col("delivery_no") == latest_valid.delivery_no
            if latest_valid
            else lit(False)
        )
        return report.drop("checksum").withColumn("published", is_published)

    def _publish(self, tables: dict[Layout, DataFrame], delivery: dict) -> None:
        version = self.log.next_version()
        if version and self.log.read(version - 1) == delivery:
            return

        def write_table(layout: Layout) -> None:
            df = tables[layout].filter(col("delivery_no") == delivery["delivery_no"])
            path = table_path(self._version_dir(version), layout.table)
            prepare_overwrite(df.drop("delivery_no"), path).save()

        run_concurrently(self._spark, write_table, tables)
        self.log.commit(version, delivery)

    def _version_dir(self, version: int) -> str:
        return f"{self._folder}/{version_name(version)}"


def _build_validation_report(
    lines: DataFrame, tables: dict[Layout, DataFrame]
) -> DataFrame:
    """Report line counts, error counts, acceptance and a checksum per delivery and file kind."""
    kinds = [layout.kind for layout in LAYOUTS]
    input_stats = materialize(
        lines.filter(col("file_kind").isin(kinds))
        .groupBy(_FILE_GROUP_KEY)
        .agg(
            count_if(col("line_no") > 1).alias("line_count"),
            bit_xor(xxhash64("file_name", "line_no", "line_text")).alias("checksum"),
        )
    )
    expected_groups = input_stats.select(
        "delivery_no", explode_labels(kinds, "string").alias("file_kind")
    )
    key_stats = [_count_duplicate_keys(df, layout) for layout, df in tables.items()]
    counts = (
        union_all([expected_groups, input_stats, *key_stats, _count_orphans(tables)])
        .fillna(0)
        .groupBy(_FILE_GROUP_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(col("line_count") - col("valid_count")).alias("invalid_count"),
            F.sum("key_faults").alias("key_faults"),
            F.sum("orphan_count").alias("orphan_count"),
            bit_xor("checksum").alias("checksum"),
        )
    )
    error_count = F.sum(col("invalid_count") + col("key_faults") + col("orphan_count"))
    return counts.withColumn(
        "accepted", error_count.over(Window.partitionBy("delivery_no")) == 0
    )


def _count_duplicate_keys(df: DataFrame, layout: Layout) -> DataFrame:
    """Count rows and primary key violations (null keys and extra copies of a key) per delivery."""
    valid_count = compliant_count = count("*")
    if layout.key:
        df = df.groupBy("delivery_no", *layout.key).agg(count("*").alias("copies"))
        valid_count = F.sum("copies")
        compliant_count = count_if(~has_null(layout.key))
    return df.groupBy("delivery_no").agg(
        lit(layout.kind).alias("file_kind"),
        valid_count.alias("valid_count"),
        (valid_count - compliant_count).alias("key_faults"),
    )


def _count_orphans(tables: dict[Layout, DataFrame]) -> DataFrame:
    tables_by_name = {layout.table: df for layout, df in tables.items()}
    scores = tables[GENOME_SCORES]
    is_orphan = lit(False)
    for foreign_key, parent_table in GENOME_FOREIGN_KEYS.items():
        join_keys = ["delivery_no", foreign_key]
        match_col = f"{foreign_key}_found"
        parent_keys = (
            tables_by_name[parent_table]
            .select(join_keys)
            .distinct()
            .withColumn(match_col, lit(True))
        )
        scores = lookup_join(scores, parent_keys, join_keys, "left")
        is_orphan = is_orphan | (isnotnull(foreign_key) & isnull(match_col))
    return scores.groupBy("delivery_no").agg(
        lit(GENOME_SCORES.kind).alias("file_kind"),
        count_if(is_orphan).alias("orphan_count"),
    )
