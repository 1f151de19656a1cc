"""Jobs for the standard rating reports and other catalogue analytics."""

from pyspark.sql import DataFrame, SparkSession

from matinee.analytics import catalogue, reports
from matinee.operators.spreading import Spread
from matinee.plans import job
from matinee.ratings import join_movies
from matinee.sources.tables import read_table, read_tables
from matinee.workspace import resolve_output_dir


@job
def genre_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the movies per genre combination, and export the counts as report q1."""
    movies = read_table(spark, data_dir, "movies")
    return reports.GENRE_COUNTS.export(movies, resolve_output_dir(spark, out_dir))


@job
def movie_avg_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean rating per rated movie, and export it in descending order as report q2."""
    return reports.MOVIE_MEANS.export(
        _read_rated_movies(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


@job
def movie_rating_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the ratings per rated movie, and export the counts in descending order as report q3."""
    return reports.MOVIE_COUNTS.export(
        _read_rated_movies(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


@job
def genre_avg_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean rating per genre combination, and export it in descending order as report q4."""
    return reports.GENRE_MEANS.export(
        _read_rated_movies(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


@job
def top_rated_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the ten top-rated movies with at least 100 ratings, and export them as report q5."""
    return reports.TOP_RATED.export(
        _read_rated_movies(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


@job
def export_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all five reports in one job and return their records as read from the files."""
    reports_dir = resolve_output_dir(spark, out_dir)
    reports.export_all(*read_tables(spark, data_dir, "ratings", "movies"), reports_dir)
    return reports.read_all(spark, reports_dir)


@job
def dashboard_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the five reports and return the dashboard summary statistics for each."""
    reports_dir = resolve_output_dir(spark, out_dir)
    reports.export_all(*read_tables(spark, data_dir, "ratings", "movies"), reports_dir)
    return reports.summarize_all(spark, reports_dir)


@job
def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings with movies to add the title and genres."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return join_movies(ratings, movies, by_movie=Spread.of(ratings, "movieid"))


@job
def single_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency and rating statistics for each individual genre."""
    return catalogue.aggregate_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


@job
def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten top-rated movies with at least 100 ratings in each individual genre."""
    return catalogue.get_top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


@job
def damped_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue by damped mean rating, which discounts movies with few ratings."""
    return catalogue.rank_by_damped_mean(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


@job
def release_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating count and mean rating per release year."""
    return catalogue.aggregate_by_release_year(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


@job
def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalogue's long tail as the share of ratings in each popularity decile."""
    return catalogue.compute_popularity_deciles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def _read_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rated_movies(*read_tables(spark, data_dir, "ratings", "movies"))
