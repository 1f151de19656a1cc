"""Parse CSV lines into typed rows. All steps are row-wise, so they stream and need no shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    expr,
    get,
    inline,
    isnull,
    size,
    struct,
    when,
)

from matinee.functions import fields
from matinee.ingest.layouts import LAYOUTS, Layout
from matinee.operators.joins import union_all

_CONVERSIONS = {
    "bigint": fields.as_id,
    "double": fields.as_number,
    "timestamp_ntz": fields.as_day,
    "string": fields.as_text,
}


def parse_valid_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the valid data lines of one file kind into `delivery_no` and typed columns.

    Only an unquoted `null` is parsed as null. Timestamps are truncated to midnight.
    """
    return (
        _parse(lines, layout).filter("is_valid").select("delivery_no", *layout.fields)
    )


def get_rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid data lines of one file kind, unchanged, with their errors in `faults`.

    Each error has a `field_no` (0 for line-level errors) and a code: `quoting`, `field_count`,
    `type` or `length`.
    """
    error_codes = [
        "length" if data_type == "string" else "type"
        for data_type in layout.fields.values()
    ]
    field_errors = [
        when(failed, _fault_struct(i + 1, error_codes[i]))
        for i, failed in enumerate(_conversion_failures(layout))
    ]
    errors = (
        when(~_has_valid_quoting(), array(_fault_struct(0, "quoting")))
        .when(
            size("fields") != len(field_errors), array(_fault_struct(0, "field_count"))
        )
        .otherwise(array_compact(array(*field_errors)))
    )
    rejected = (
        _parse(lines, layout).filter(~col("is_valid")).withColumn("faults", errors)
    )
    return rejected.drop("fields", "is_valid", *layout.fields)


def get_all_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the union of `get_rejected_lines` for all five file kinds."""
    return union_all(get_rejected_lines(lines, layout) for layout in LAYOUTS)


def parse_leniently(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into typed rows for display, without failing on malformed input.

    Lines that are empty, have invalid quoting or have too many fields are skipped. Missing, empty
    and unparsable fields and the literal `null` become null. Strings have no length limit.
    """
    columns = []
    for index, (name, data_type) in enumerate(layout.fields.items()):
        content = fields.unquote(get("fields", index))
        value = content if data_type == "string" else _CONVERSIONS[data_type](content)
        columns.append(when(~content.isin("", "null"), value).alias(name))
    return (
        _split_fields(lines.filter(col("line_text") != ""), layout)
        .filter(_has_valid_quoting() & (size("fields") <= len(columns)))
        .select("delivery_no", *columns)
    )


def _parse(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the data lines of one file kind with raw `fields`, typed columns and `is_valid`."""
    columns = {}
    for index, (name, data_type) in enumerate(layout.fields.items()):
        field = get("fields", index)
        columns[name] = when(
            field != "null", _CONVERSIONS[data_type](fields.unquote(field))
        )
    well_formed = _has_valid_quoting() & (size("fields") == len(columns))
    is_valid = reduce(
        lambda acc, failed: acc & ~failed, _conversion_failures(layout), well_formed
    )
    return _with_columns_evaluated_once(
        _split_fields(lines, layout), columns
    ).withColumn("is_valid", is_valid)


def _split_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    data_lines = lines.filter((col("file_kind") == layout.kind) & (col("line_no") > 1))
    return _with_columns_evaluated_once(
        data_lines, {"fields": fields.extract_leading_fields("line_text")}
    )


def _has_valid_quoting() -> Column:
    return array_join("fields", ",") == col("line_text")


def _conversion_failures(layout: Layout) -> list[Column]:
    """Return one Boolean column per field indicating whether its type conversion failed."""
    return [
        (get("fields", i) != "null") & isnull(name)
        for i, name in enumerate(layout.fields)
    ]


def _fault_struct(field_no: int, error_code: str) -> Column:
    return expr(f"named_struct('field_no', {field_no}, 'fault', '{error_code}')")


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns through a single-row generator so that each is evaluated only once.

    With a plain projection, Spark would inline the regular expressions into every downstream filter
    that references the columns and re-evaluate them for each reference.
    """
    struct_col = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(struct_col)))
