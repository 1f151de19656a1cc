"""Change detection between consecutive rating deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lag, lead

from matinee.ingest.layouts import RATING
from matinee.ingest.lines import parse_valid_rows
from matinee.operators.joins import broadcast_if_small
from matinee.ratings import PAIR_KEY


def diff_deliveries(lines: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged user-movie pairs in each delivery.

    A pair's state is its set of (rating, day) values. To avoid collecting these sets, each value is
    flagged with the deliveries it occurs in. A pair is unchanged if all its values are in both.
    """
    # The unpartitioned window is safe because there is only one row per delivery.
    delivery_window = Window.orderBy("delivery_no")
    deliveries = broadcast_if_small(
        lines.filter(col("file_kind") == RATING.kind)
        .select("delivery_no")
        .distinct()
        .withColumn("previous_no", lag("delivery_no").over(delivery_window))
        .withColumn("next_no", lead("delivery_no").over(delivery_window))
    )
    # Each row is on the new side of its own delivery's diff and the old side of the next one.
    value_presence = (
        parse_valid_rows(lines, RATING)
        .dropna(subset=PAIR_KEY)
        .join(deliveries, "delivery_no")
        .unpivot(list(RATING.fields), ["delivery_no", "next_no"], "role", "compared_in")
        .dropna(subset=["compared_in"])
        .groupBy(col("compared_in").alias("delivery_no"), *RATING.fields)
        .agg(
            bool_or(col("role") == "delivery_no").alias("new"),
            bool_or(col("role") == "next_no").alias("old"),
        )
    )
    in_new = col("new")
    in_old = col("old")
    is_unchanged = col("same")
    counts = (
        value_presence.groupBy("delivery_no", *PAIR_KEY)
        .agg(
            bool_or(in_new).alias("new"),
            bool_or(in_old).alias("old"),
            bool_and(in_new & in_old).alias("same"),
        )
        .groupBy("delivery_no")
        .agg(
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("removed"),
            count_if(in_new & in_old & ~is_unchanged).alias("changed"),
            count_if(is_unchanged).alias("unchanged"),
        )
    )
    return (
        counts.unionByName(deliveries.drop("next_no"), allowMissingColumns=True)
        .fillna(0, counts.columns[1:])
        .groupBy("delivery_no")
        .agg(
            *[F.max(name).alias(name) for name in ("previous_no", *counts.columns[1:])]
        )
    )
