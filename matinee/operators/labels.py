"""Helpers for small label lists used to build queries, such as model names or a tag vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit

MAX_LABELS = 10_000


def collect_distinct_labels(
    df: DataFrame, column: str, limit: int = MAX_LABELS
) -> list:
    """Collect a column's distinct non-null values into a sorted list.

    Raises ValueError instead of truncating if there are more than `limit` values.
    """
    rows = df.select(column).dropna().distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(row[0] for row in rows)


def explode_labels(labels: Sequence, data_type: str) -> Column:
    """Return a generator column that expands each row into one row per label."""
    return explode(lit(list(labels)).cast(f"array<{data_type}>"))
