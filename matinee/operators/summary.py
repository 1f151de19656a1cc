"""Summary statistics with exact quartiles, for columns of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from matinee.functions.numbers import finite_or_null
from matinee.operators.joins import union_all
from matinee.operators.ordering import add_running_totals
from matinee.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# An approximate quantile has a rank error of at most 1 / accuracy; the margin is five times that.
_ACCURACY = 1_000
_MARGIN = 5 / _ACCURACY

_COLUMN_KEY = ["table_name", "column_name"]


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and quartiles of each numeric column.

    Only finite values are included. Spark's exact `percentile` collects a column's distinct values
    in one task. Instead, a first scan finds a narrow bracket around each quartile. A second counts
    each distinct value inside the brackets and clamps the rest to their bounds, which keeps the
    shuffle small. Cumulative counts are computed in parallel, and each quartile is interpolated
    between the two values adjacent to its rank.
    """
    numeric_dfs = {name: _select_finite_numbers(df) for name, df in tables.items()}
    numeric_dfs = {name: df for name, df in numeric_dfs.items() if df.columns}
    if not numeric_dfs:
        raise ValueError("there is no numeric column to describe")
    # Safe to collect: one row per numeric column, regardless of the data size.
    moments = materialize(
        union_all(_moments(name, df) for name, df in numeric_dfs.items())
    )
    column_stats = moments.collect()
    counts = materialize(
        union_all(
            _value_counts(
                name, df, [stats for stats in column_stats if stats.table_name == name]
            )
            for name, df in numeric_dfs.items()
        )
    )
    quartiles = (
        add_running_totals(counts, _COLUMN_KEY, ["value"], {"up_to": col("copies")})
        .join(broadcast(moments.select(*_COLUMN_KEY, "n")), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY, "n")
        .agg(*[_quantile(p).alias(name) for name, p in QUARTILES.items()])
    )
    return moments.join(quartiles, [*_COLUMN_KEY, "n"], "left").select(
        *_COLUMN_KEY, "n", "mean", "std", "min", *QUARTILES, "max"
    )


def _select_finite_numbers(df: DataFrame) -> DataFrame:
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(
        *[finite_or_null(col(name).cast("double")).alias(name) for name in columns]
    )


def _moments(table_name: str, df: DataFrame) -> DataFrame:
    percentiles = lit(
        [bound for p in QUARTILES.values() for bound in (p - _MARGIN, p + _MARGIN)]
    )
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("min"),
            F.max(name).alias("max"),
            percentile_approx(name, percentiles, _ACCURACY).alias("bracket_ends"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _value_counts(
    table_name: str, df: DataFrame, column_stats: Sequence[Row]
) -> DataFrame:
    column_names = lit([stats.column_name for stats in column_stats])
    return (
        df.select(
            posexplode(array(*map(_clamp_to_brackets, column_stats))).alias(
                "slot", "value"
            )
        )
        .filter(isnotnull("value"))
        .groupBy("slot", "value")
        .agg(count("*").alias("copies"))
        .select(lit(table_name), column_names[col("slot")], "value", "copies")
        .toDF(*_COLUMN_KEY, "value", "copies")
    )


def _clamp_to_brackets(column: Row) -> Column:
    """Clamp values outside the quartile brackets to a bracket bound, preserving sort order."""
    value = col(column.column_name)
    if column.n < _ACCURACY:
        return value
    bounds = column.bracket_ends
    clamped = [
        when(value <= high, greatest(value, lit(low)))
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return coalesce(*clamped, when(value > bounds[-1], bounds[-1]))


def _quantile(p: float) -> Column:
    position = (col("n") - 1) * p

    def value_at(index: Column) -> Column:
        return F.min(when(col("up_to") > index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
