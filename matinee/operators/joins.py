"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from matinee.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BATCH_KEYS = 4_000_000

_ALL_PARTITIONS = 2**31 - 1


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup with about one row per key.

    Spark broadcasts the lookup if it is small; otherwise adaptive query execution (AQE) splits the
    skewed partitions. Two conditions would prevent that split, and both are avoided: a lookup that
    is already partitioned by the join key, such as an aggregate, and a downstream step that could
    reuse the join's partitioning. Avoiding the second relies on config set by `prepare_session`.
    """
    unpartitioned = lookup.coalesce(_ALL_PARTITIONS)
    return facts.join(unpartitioned, on if isinstance(on, str) else list(on), how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Intended for narrow tables of keys and numbers. Deciding before the join avoids shuffling the
    other side, which AQE would already have done by the time it knows the size.
    """
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to a batch of keys on all columns of `keys`.

    The broadcast limit is high because shuffling the table for each batch would cost far more.
    """
    distinct_keys = broadcast_if_small(keys.distinct(), MAX_BATCH_KEYS)
    return lookup_join(table, distinct_keys, keys.columns, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
