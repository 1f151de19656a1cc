"""Top-k lists, row numbers and running totals that never sort a whole large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from matinee.operators.joins import broadcast_if_small
from matinee.session import get_max_group_rows
from matinee.workspace import materialize, materialize_columnar

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank as `pos`.

    Spark pushes the limit down to each map task, so a group of any size shuffles at most `k` rows
    per task. This applies only up to `windowGroupLimitThreshold`; for larger `k`, all rows are
    ranked.
    """
    pushdown_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= pushdown_limit:
        window = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn("pos", row_number().over(window)).filter(col("pos") <= k)
    ranked = add_running_totals(df, group, order, {"pos": lit(1)})
    return ranked.filter(col("pos") <= k).withColumn("pos", col("pos").cast("int"))


def add_running_totals(
    df: DataFrame, group: Sequence[str], order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in `totals`.

    Summing `lit(1)` gives the row number. The group columns must not be null, and `order` must have
    no ties. Regular groups use a single window. Groups larger than `get_max_group_rows` are
    range-partitioned; each range is summed separately, then offset by the preceding ranges' totals.
    """
    group_sizes = df.groupBy(*group).agg(count("*").alias("_size"))
    skewed_keys = materialize(
        group_sizes.filter(col("_size") > get_max_group_rows(df.sparkSession)).drop(
            "_size"
        )
    )
    if skewed_keys.isEmpty():
        return _add_window_totals(df, group, order, totals)

    skewed_keys = broadcast_if_small(skewed_keys)
    regular_rows = df.join(skewed_keys, list(group), "left_anti")
    skewed_rows = materialize(
        df.join(skewed_keys, list(group), "left_semi")
        .repartitionByRange(*group, *order)
        .withColumn("_range", spark_partition_id())
    )
    range_sums = skewed_rows.groupBy(*group, "_range").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets = range_sums.select(
        *group,
        "_range",
        *[
            _sum_preceding(name, group, ["_range"]).alias(f"_before_{name}")
            for name in totals
        ],
    )
    skewed_totals = (
        _add_window_totals(skewed_rows, [*group, "_range"], order, totals)
        .join(offsets, [*group, "_range"])
        .withColumns({name: col(name) + col(f"_before_{name}") for name in totals})
        .select(*df.columns, *totals)
    )
    return skewed_totals.unionByName(
        _add_window_totals(regular_rows, group, order, totals)
    )


def add_sorted_row_numbers(
    df: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order, sorting them in parallel."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return add_row_numbers_without_shuffle(sorted_df, name, start=start)


def add_row_numbers_without_shuffle(
    df: DataFrame,
    name: str,
    group: Sequence[str] = (),
    piece: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Number each group's rows consecutively in their existing order, without a shuffle.

    Rows are ordered by the `piece` columns (such as a file and an offset), then by partition id,
    then by position in the partition. Within a partition, rows with the same `group` and `piece`
    values must be contiguous. Only one summary row per such run is shuffled to compute its offset.
    """
    run_key = [*piece, "_partition"]
    indexed = materialize_columnar(
        df.withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    runs = indexed.groupBy(*group, *run_key).agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = _sum_preceding("_size", group, run_key) + start - col("_first")
    offsets = broadcast_if_small(runs.select(*group, *run_key, offset.alias("_shift")))
    return indexed.join(offsets, [*group, *run_key]).select(
        *df.columns, (col("_place") + col("_shift")).alias(name)
    )


def _add_window_totals(
    df: DataFrame, group: Sequence[str], order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def _sum_preceding(column: str, group: Sequence[str], order: Order) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))
