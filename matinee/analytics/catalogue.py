"""Catalogue statistics by genre, release year and popularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, lit, try_divide

from matinee.analytics.reports import MIN_RATINGS, rated_movies
from matinee.functions.numbers import stable_descending
from matinee.functions.text import extract_release_year, split_genres
from matinee.operators.ordering import add_sorted_row_numbers, top_k_per_group
from matinee.ratings import aggregate_movie_ratings
from matinee.workspace import materialize


def aggregate_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every movie with its `rating_count` and `rating_sum`, both 0 for unrated movies."""
    totals = movies.join(aggregate_movie_ratings(ratings), "movieid", "left")
    return totals.fillna(0, ["rating_count", "rating_sum"])


def aggregate_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, rating count and mean rating per genre.

    A movie is counted under each of its genres.
    """
    return _aggregate_by_category(
        "genre", explode(split_genres("genres")), ratings, movies
    )


def aggregate_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the movie count, rating count and mean rating per release year.

    Titles without a year are grouped under null.
    """
    return _aggregate_by_category(
        "release_year", extract_release_year("title"), ratings, movies
    )


def compute_popularity_deciles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each popularity decile's share of all ratings; decile 1 has the most-rated movies."""
    totals = materialize(aggregate_by_movie(ratings, movies.select("movieid")))
    movie_count, rating_count = (
        totals.agg(count("*"), F.sum("rating_count")).fillna(0).first()
    )
    ranked = add_sorted_row_numbers(
        totals, [desc("rating_count"), "movieid"], "place", start=0
    )
    decile = floor(col("place") * 10 / movie_count).cast("int") + 1
    return ranked.groupBy(decile.alias("decile")).agg(
        *_rating_aggregates(),
        try_divide(F.sum("rating_count"), lit(rating_count)).alias("share")
    )


def get_top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS, n: int = 10
) -> DataFrame:
    """Return the `n` highest-rated movies per genre that have at least `min_ratings` ratings."""
    candidates = (
        rated_movies(ratings, movies)
        .filter(col("rating_count") >= min_ratings)
        .withColumn("genre", explode(split_genres("genres")))
    )
    top_movies = top_k_per_group(
        candidates, ["genre"], [desc("avg_rating"), "movieid"], n
    )
    return top_movies.select(
        "genre", "pos", "movieid", "title", "avg_rating", "rating_count"
    )


def rank_by_damped_mean(
    ratings: DataFrame, movies: DataFrame, damping: int = MIN_RATINGS
) -> DataFrame:
    """Rank all movies by Bayesian average, giving each `damping` pseudo-ratings at the global mean."""
    totals = materialize(aggregate_by_movie(ratings, movies.select("movieid", "title")))
    global_mean = totals.agg(
        try_divide(F.sum("rating_sum"), F.sum("rating_count"))
    ).scalar()
    damped_mean = try_divide(
        col("rating_sum") + damping * global_mean, col("rating_count") + damping
    )
    scored = totals.select(
        "movieid", "title", "rating_count", damped_mean.alias("damped_rating")
    )
    return add_sorted_row_numbers(
        scored, [stable_descending("damped_rating"), "movieid"], "pos"
    )


def _aggregate_by_category(
    col_name: str, category: Column, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    totals = aggregate_by_movie(ratings, movies)
    return (
        totals.withColumn(col_name, category)
        .groupBy(col_name)
        .agg(*_rating_aggregates())
    )


def _rating_aggregates() -> list[Column]:
    return [
        count("*").alias("movie_count"),
        F.sum("rating_count").alias("rating_count"),
        try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
    ]
