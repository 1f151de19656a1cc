"""Column expressions for genre strings, tags and titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    trim,
)


def split_genres(genres: Column | str) -> Column:
    """Split a pipe-delimited genre string into distinct, non-empty, trimmed names."""
    names = split(trim(genres), r" *\| *")
    return array_distinct(array_remove(names, ""))


def extract_release_year(title: Column | str) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or return null."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase and trim a tag, collapsing consecutive whitespace to a single space."""
    return lower(trim(regexp_replace(tag, r"[ \t\r\n]+", " ")))
