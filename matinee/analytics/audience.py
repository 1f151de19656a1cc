"""Audience analytics: user profiles, genre preferences and rating activity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    stddev_samp,
    trunc,
    year,
)

from matinee.functions.numbers import is_finite
from matinee.functions.text import split_genres
from matinee.operators.components import aggregate_components
from matinee.operators.joins import lookup_join, union_all
from matinee.operators.ordering import top_k_per_group
from matinee.operators.spreading import Spread
from matinee.ratings import PAIR_KEY, usable_ratings, join_movies
from matinee.workspace import materialize, materialize_columnar

# 2^14 registers give a standard error below 1% and use at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def build_user_profiles(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return rating statistics and the activity period for each user with a rating or tag."""
    by_user = Spread.of(
        union_all(df.select("userid") for df in (ratings, tags)), "userid"
    )
    return by_user.apply(_aggregate_profiles, ratings, tags)


def _aggregate_profiles(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    rating_stats = (
        usable_ratings(ratings)
        .groupBy("userid")
        .agg(
            count("*").alias("rating_count"),
            avg("rating").alias("avg_rating"),
            stddev_samp("rating").alias("std_rating"),
        )
    )
    tag_stats = tags.groupBy("userid").agg(
        count_distinct("movieid").alias("tagged_movies")
    )
    activity = (
        union_all(df.select("userid", "ts") for df in (ratings, tags))
        .groupBy("userid")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_distinct(col("ts").cast("date")).alias("active_days"),
        )
    )
    return (
        activity.join(rating_stats, "userid", "left")
        .join(tag_stats, "userid", "left")
        .fillna(0, ["rating_count", "tagged_movies"])
        .select(
            *rating_stats.columns, "tagged_movies", "first_ts", "last_ts", "active_days"
        )
    )


def get_favourite_genres(
    ratings: DataFrame, movies: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's top `n` genres by mean rating, breaking ties by higher rating count."""
    sort_order = [desc("avg_rating"), desc("rating_count"), "genre"]

    def get_top_genres(df: DataFrame) -> DataFrame:
        genre_stats = (
            df.withColumn("genre", explode("genres"))
            .groupBy("userid", "genre")
            .agg(count("*").alias("rating_count"), avg("rating").alias("avg_rating"))
        )
        top_genres = top_k_per_group(genre_stats, ["userid"], sort_order, n)
        return top_genres.select("userid", "pos", "genre", "rating_count", "avg_rating")

    # Keep genres as an array so that ratings are only exploded after partitioning by user.
    genres = movies.select("movieid", split_genres("genres").alias("genres"))
    by_user = Spread.of(ratings, "userid")
    valid_ratings = materialize_columnar(
        by_user.apply(usable_ratings, ratings.select(*PAIR_KEY, "rating"))
    )
    ratings_with_genres = join_movies(
        valid_ratings, genres, by_movie=Spread.of(valid_ratings, "movieid")
    )
    return by_user.apply(get_top_genres, ratings_with_genres.drop("movieid"))


def estimate_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user count per genre and year.

    A null year marks the all-time total. It merges the yearly HyperLogLog sketches, so the ratings
    are scanned only once.
    """
    yearly_sketches = (
        _join_exploded_genres(ratings.filter(is_finite("rating")), movies)
        .groupBy("genre", year(col("ts").cast("date")).alias("year"))
        .agg(
            count("*").alias("ratings"),
            hll_sketch_agg("userid", _HLL_LG_CONFIG_K).alias("users"),
        )
    )
    rollup_years = array_distinct(array("year", lit(None)))
    return (
        yearly_sketches.withColumn("rating_year", explode(rollup_years))
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("ratings").alias("rating_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating count, its running total, mean rating, and active and new users per month."""
    user_months = materialize(
        usable_ratings(ratings.filter(isnotnull("ts")))
        .groupBy("userid", trunc(col("ts").cast("date"), "month").alias("month_start"))
        .agg(count("*").alias("ratings"), F.sum("rating").alias("total"))
    )
    monthly_stats = user_months.groupBy("month_start").agg(
        F.sum("ratings").alias("rating_count"),
        (F.sum("total") / F.sum("ratings")).alias("avg_rating"),
        count("*").alias("active_users"),
    )
    new_users = (
        user_months.groupBy("userid")
        .agg(F.min("month_start").alias("month_start"))
        .groupBy("month_start")
        .agg(count("*").alias("new_users"))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    running_count = F.sum("rating_count").over(Window.orderBy("month_start"))
    trend = monthly_stats.join(new_users, "month_start", "left").fillna(
        0, ["new_users"]
    )
    return trend.withColumn("running_count", running_count)


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Find the connected components of the user-movie graph, identified by their lowest movieid.

    Each user node is first contracted into the user's lowest movieid. This leaves a movie-only
    graph with at most one edge per rating, rather than one per pair of movies a user rated.
    """
    rated_pairs = materialize_columnar(usable_ratings(ratings).select(PAIR_KEY))
    user_nodes = materialize(
        rated_pairs.groupBy("userid").agg(F.min("movieid").alias("node"))
    )
    edges = lookup_join(rated_pairs, user_nodes, "userid").select(
        "node", col("movieid").alias("other")
    )
    movie_stats = rated_pairs.groupBy(col("movieid").alias("node")).agg(
        F.min("movieid").alias("component_id"),
        lit(1).alias("movie_count"),
        count("*").alias("rating_count"),
    )
    user_counts = user_nodes.groupBy("node").agg(count("*").alias("user_count"))
    agg_exprs = [
        F.min("component_id").alias("component_id"),
        *[
            F.sum(name).alias(name)
            for name in ("user_count", "movie_count", "rating_count")
        ],
    ]
    return aggregate_components(union_all([movie_stats, user_counts]), edges, agg_exprs)


def _join_exploded_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    genres = movies.select("movieid", explode(split_genres("genres")).alias("genre"))
    return join_movies(ratings, genres)
