"""Ground truth as per-user lists, for tools that expect that format.

The metrics in this package use the long-format table and do not need these lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct

from matinee.functions.numbers import nan_to_null
from matinee.operators.ordering import add_running_totals
from matinee.ratings import deduplicate_pairs


def collect_truth_lists(truth: DataFrame) -> DataFrame:
    """Collect each user's movie IDs in ascending order, with a parallel array of ratings.

    A user's arrays can be as long as the catalogue. Use `paginate_truth_lists` to bound row size.
    """
    return _collect_aligned_lists(deduplicate_pairs(truth), ["userid"])


def paginate_truth_lists(truth: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return the per-user lists in zero-indexed pages of at most `page_size` movies."""
    numbered = add_running_totals(
        deduplicate_pairs(truth), ["userid"], ["movieid"], {"place": lit(1)}
    )
    paged = numbered.withColumn("page", floor((col("place") - 1) / page_size))
    return _collect_aligned_lists(paged, ["userid", "page"])


def _collect_aligned_lists(df: DataFrame, group_cols: list[str]) -> DataFrame:
    entry = struct("movieid", nan_to_null("rating").alias("rating"))
    return (
        df.groupBy(group_cols)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *group_cols,
            col("entries.movieid").alias("movieids"),
            col("entries.rating").alias("rating_values"),
        )
    )
