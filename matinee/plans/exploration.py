"""Exploratory analysis jobs: dataset size, user behaviour, rating trends and tags."""

from pyspark.sql import DataFrame, SparkSession

from matinee.analytics import audience, tags
from matinee.analytics.profile import profile_dataset
from matinee.operators.summary import describe
from matinee.plans import job
from matinee.sources.tables import read_base_tables, read_table, read_tables


@job
def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes, users, time span, low-activity users and orphan ratings in one row."""
    return profile_dataset(read_base_tables(spark, data_dir))


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the three large tables, with exact quartiles."""
    table_names = ("ratings", "genome_scores", "model_scores")
    return describe({name: read_table(spark, data_dir, name) for name in table_names})


@job
def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity and rating behaviour."""
    return audience.build_user_profiles(
        *read_tables(spark, data_dir, "ratings", "movie_tags")
    )


@job
def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three individual genres that each user rates highest."""
    return audience.get_favourite_genres(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


@job
def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users rating each individual genre, per year and overall."""
    return audience.estimate_genre_audience(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


@job
def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rating volume, mean rating, and active and new user counts."""
    return audience.compute_monthly_trend(read_table(spark, data_dir, "ratings"))


@job
def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-movie connected components; collaborative scores across them are meaningless."""
    return audience.find_rating_components(read_table(spark, data_dir, "ratings"))


@job
def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five free-text tags by user count."""
    return tags.get_top_user_tags(*read_tables(spark, data_dir, "movie_tags", "movies"))


@job
def genome_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most relevant genome tags."""
    tables = read_tables(spark, data_dir, "genome_scores", "genome_tags", "movies")
    return tags.get_top_genome_tags(*tables)


@job
def genome_tag_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relevance-weighted movie rating for each genome tag."""
    tables = read_tables(
        spark, data_dir, "genome_scores", "genome_tags", "movies", "ratings"
    )
    return tags.compute_relevance_weighted_ratings(*tables)
