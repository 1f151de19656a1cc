"""Read a directory of CSV files into a DataFrame of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    url_decode,
)

from matinee.functions.fields import ends_inside_quotes
from matinee.ingest.layouts import LAYOUTS
from matinee.operators.joins import broadcast_if_small
from matinee.operators.ordering import (
    add_row_numbers_without_shuffle,
    add_running_totals,
)
from matinee.workspace import absolute_path, materialize

# Treat a quote still open after this many lines as unterminated, to avoid merging an entire
# file into one row. No valid record comes near this length.
_MAX_LINE_BREAKS = 100_000


def read_delivery(spark: SparkSession, csv_dir: str, delivery_no: int = 1) -> DataFrame:
    """Recursively read the CSV files in `csv_dir` as numbered lines; `file_name` is their path.

    File names start with the file kind, as in `rating.csv` or `rating_0001.csv.gz`. Large files are
    read in parallel splits, which are ordered by offset. A record with line breaks inside quotes is
    preserved as a single row with the number of its first line. Both LF and CRLF record terminators
    are supported.
    """
    kind_pattern = "|".join(layout.kind for layout in LAYOUTS)
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    raw_df = spark.read.text(
        csv_dir, lineSep="\n", pathGlobFilter="*.csv*", recursiveFileLookup=True
    )
    text_df = raw_df.select(
        replace(path, lit(f"{absolute_path(spark, csv_dir)}/")).alias("file_name"),
        regexp_extract("_metadata.file_name", rf"^({kind_pattern})[-_.]", 1).alias(
            "file_kind"
        ),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line_text"),
    )
    lines = add_row_numbers_without_shuffle(
        text_df, "line_no", group=["file_name"], piece=["offset"]
    ).drop("offset")
    line_text = regexp_replace("line_text", r"\r\z", "").alias("line_text")
    return _merge_multiline_records(lines).select(
        "file_name",
        lit(delivery_no).alias("delivery_no"),
        "file_kind",
        "line_no",
        line_text,
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, regrouping only the lines of those records.

    Lines with an odd quote count alternately open and close a record. The pairing resets after any
    such line that cannot open a record, so a stray quote invalidates only its own line.
    """
    quote_count = length("line_text") - length(replace("line_text", lit('"')))
    reset_flag = (~ends_inside_quotes(col("line_text"))).cast("int").alias("resets")
    odd_quote_lines = materialize(
        lines.filter(quote_count % 2 == 1).select("file_name", "line_no", reset_flag)
    )
    if odd_quote_lines.isEmpty():
        return lines
    reset_counts = add_running_totals(
        odd_quote_lines, ["file_name"], ["line_no"], {"so_far": col("resets")}
    )
    segments = materialize(
        reset_counts.withColumn("stretch", col("so_far") - col("resets"))
    )
    line_to_record = broadcast_if_small(
        add_running_totals(
            segments, ["file_name", "stretch"], ["line_no"], {"turn": lit(1)}
        )
        .groupBy("file_name", "stretch", ceil(col("turn") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .filter(col("last") - col("first") <= _MAX_LINE_BREAKS)
        .select(
            "file_name", explode(sequence("first", "last")).alias("line_no"), "first"
        )
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_records = (
        lines.join(line_to_record, ["file_name", "line_no"])
        .groupBy("file_name", "file_kind", "first")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("first", "line_no")
    )
    return lines.join(
        line_to_record, ["file_name", "line_no"], "left_anti"
    ).unionByName(merged_records)
