"""Movie tag analytics based on free-text user tags and tag genome relevance scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    try_divide,
)

from matinee.functions.numbers import is_finite
from matinee.functions.text import normalize_tag
from matinee.operators.joins import lookup_join
from matinee.operators.ordering import top_k_per_group
from matinee.ratings import aggregate_movie_ratings


def get_top_user_tags(tags: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` normalised tags by distinct user count for each movie in the catalogue."""
    tag_counts = (
        tags.withColumn("tag", normalize_tag("tag"))
        .filter(col("tag") != "")
        .groupBy("movieid", "tag")
        .agg(count_distinct("userid").alias("user_count"))
    )
    top_tags = top_k_per_group(tag_counts, ["movieid"], [desc("user_count"), "tag"], n)
    return top_tags.join(movies, "movieid", "left_semi").select(
        "movieid", "pos", "tag", "user_count"
    )


def get_genome_relevance(scores: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the maximum finite `relevance` per movie and vocabulary tag.

    The result has at most one row per (movie, tag) and includes movies missing from the catalogue.
    """
    max_relevance = (
        scores.filter(is_finite("relevance") & isnotnull("movieid"))
        .groupBy("movieid", "tagid")
        .agg(F.max("relevance").alias("relevance"))
    )
    return lookup_join(max_relevance, vocabulary.select("tagid"), "tagid")


def get_top_genome_tags(
    scores: DataFrame, vocabulary: DataFrame, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most relevant vocabulary tags for each movie in the catalogue."""
    relevance_scores = get_genome_relevance(scores, vocabulary)
    top_tags = top_k_per_group(
        relevance_scores, ["movieid"], [desc("relevance"), "tagid"], n
    )
    with_tag_names = lookup_join(
        top_tags.join(movies, "movieid", "left_semi"), vocabulary, "tagid"
    )
    return with_tag_names.select("movieid", "pos", "tagid", "tag", "relevance")


def compute_relevance_weighted_ratings(
    scores: DataFrame, vocabulary: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the relevance-weighted mean rating of catalogue movies for each vocabulary tag."""
    relevance = col("relevance")
    tag_stats = (
        get_genome_relevance(scores, vocabulary)
        .filter(relevance > 0)
        .join(movies.select("movieid"), "movieid")
        .join(aggregate_movie_ratings(ratings), "movieid", "left")
        .groupBy("tagid")
        .agg(
            count("*").alias("movie_count"),
            F.sum("rating_count").alias("rating_count"),
            try_divide(
                F.sum(relevance * col("rating_sum")),
                F.sum(relevance * col("rating_count")),
            ).alias("weighted_rating"),
        )
    )
    return vocabulary.join(tag_stats, "tagid", "left").fillna(
        0, ["movie_count", "rating_count"]
    )
