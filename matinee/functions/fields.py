"""Strict CSV field parsing.

Spark's CSV reader repairs malformed quoting, cannot tell `null` from `"null"` and accepts numbers
such as `4.5d`. Loads that must reject or quarantine such lines use these expressions instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from matinee.functions.numbers import finite_or_null

MAX_TEXT_LENGTH = 255

# Field formats: fully quoted with inner quotes doubled, integer ID, decimal and timestamp.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_ID_PATTERN = r"\A *+[+-]?[0-9]++ *\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def extract_leading_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line into raw fields, quotes included, stopping at the first with invalid quoting.

    The line's quoting is valid if and only if joining the fields reproduces the line.
    """
    escaped_sep = re.escape(sep)
    field_pattern = rf'\G({_QUOTED_PATTERN}|[^"{escaped_sep}]*+){escaped_sep}'
    matches = regexp_extract_all(concat(line, lit(sep)), lit(field_pattern), 1)
    return when(contains(line, lit('"')), matches).otherwise(split(line, escaped_sep))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends in an unclosed quoted field, with valid quoting before it."""
    return line.rlike(rf'\A(?:(?:{_QUOTED_PATTERN}|[^",]*+),)*+"[^"]*+(?:""[^"]*+)*+\z')


def unquote(field: Column) -> Column:
    """Strip and unescape the quotes of a well-formed field. Unquoted fields are unchanged."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def as_id(content: Column) -> Column:
    """Parse a signed 64-bit integer written in ASCII digits, or return null."""
    return when(content.rlike(_ID_PATTERN), content.try_cast("bigint"))


def as_number(content: Column) -> Column:
    """Parse a finite decimal number, or return null."""
    return when(
        content.rlike(_NUMBER_PATTERN), finite_or_null(content.try_cast("double"))
    )


def as_day(content: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp and truncate it to midnight, or return null."""
    timestamp = when(
        content.rlike(_TIMESTAMP_PATTERN), content.try_cast("timestamp_ntz")
    )
    return timestamp.cast("date").cast("timestamp_ntz")


def as_text(content: Column) -> Column:
    """Return the text, or null if it exceeds `MAX_TEXT_LENGTH` code points."""
    return when(length(content) <= MAX_TEXT_LENGTH, content)
