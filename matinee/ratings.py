"""Transformations of the ratings table shared by most jobs.

Rows with the same (user, movie) pair are assumed to be exact duplicates. Deduplicating on that key
alone is therefore enough, and lets Spark prune the columns that a job does not use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit

from matinee.functions.numbers import finite_or_null, is_finite
from matinee.operators.joins import lookup_join
from matinee.operators.ordering import add_running_totals
from matinee.operators.spreading import Spread
from matinee.session import tasks_for
from matinee.workspace import materialize

PAIR_KEY = ["userid", "movieid"]
ID_COLUMN_BY_SIDE = {"user": "userid", "movie": "movieid"}
OTHER_ID_COLUMN = {"userid": "movieid", "movieid": "userid"}
MIN_LIKED_RATING = 4.0


def repartition_by_pair(*dfs: DataFrame) -> list[DataFrame]:
    """Co-partition DataFrames by (user, movie), running a count on each to size the partitions.

    Later operations on that key need no further shuffle, and the partitions are small enough not to
    spill. Otherwise Spark would first hash-aggregate each input split to remove only a few duplicates.
    """
    num_partitions = tasks_for(dfs[0].sparkSession, sum(df.count() for df in dfs))
    # Use at least two partitions, since Spark would reshuffle a single partition before a join.
    return [df.repartition(max(2, num_partitions), *PAIR_KEY) for df in dfs]


def deduplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Keep one row per (user, movie) pair, regardless of its rating."""
    return ratings.dropDuplicates(PAIR_KEY)


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to finite ratings and deduplicate by (user, movie)."""
    return deduplicate_pairs(ratings.filter(is_finite("rating")))


def get_training_ratings(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the usable ratings, excluding pairs in the holdout set."""
    return usable_ratings(ratings).join(
        holdout.select(PAIR_KEY).distinct(), PAIR_KEY, "left_anti"
    )


def get_liked_pairs(
    ratings: DataFrame, movies: DataFrame, min_rating: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return distinct pairs with a finite rating of at least `min_rating` for a movie in `movies`."""
    liked = usable_ratings(ratings.filter(col("rating") >= min_rating))
    return join_movies(liked.select(PAIR_KEY), movies.select("movieid"))


def mark_latest_ratings(ratings: DataFrame, test_percent: int = 30) -> DataFrame:
    """Deduplicate by pair and flag the latest `test_percent` of each user's ratings as `is_test`.

    The test row count is rounded down, so every user keeps a training row. A user's training rows
    are never later than their test rows. Null timestamps sort as oldest, and on a tie the higher
    movieid counts as later.
    """
    pairs = materialize(deduplicate_pairs(ratings))
    newest_first = [desc_nulls_last("ts"), desc("movieid")]
    ranked = add_running_totals(pairs, ["userid"], newest_first, {"place": lit(1)})
    is_test = col("place") * 100 <= col("count") * test_percent
    return lookup_join(ranked, pairs.groupBy("userid").count(), "userid").select(
        *ratings.columns, is_test.alias("is_test")
    )


def join_movies(
    ratings: DataFrame,
    movies: DataFrame,
    how: str = "inner",
    by_movie: Spread | None = None,
) -> DataFrame:
    """Join the movie columns onto each rating. By default, unmatched ratings are dropped.

    Passing the ratings' `Spread` as `by_movie` keeps partitions small, but scans the ratings twice.
    """
    movie_cols = [name for name in movies.columns if name != "movieid"]
    if by_movie:
        joined = by_movie.join(ratings, movies, how)
    else:
        joined = lookup_join(ratings, movies, "movieid", how)
    return joined.select(*ratings.columns, *movie_cols)


def aggregate_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Compute `rating_count` and `rating_sum` over finite ratings for every movie in `ratings`.

    Reports aggregate before joining, so a hot movie key shuffles only one row per task.
    """
    rating = finite_or_null("rating")
    return ratings.groupBy("movieid").agg(
        count(rating).alias("rating_count"), F.sum(rating).alias("rating_sum")
    )
