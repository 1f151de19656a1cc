"""Audits for problems that accuracy metrics miss: test set leakage and low catalogue coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    try_divide,
    when,
)

from matinee.evaluation.ranking import DEFAULT_K, get_top_k
from matinee.evaluation.scores import add_missing_models
from matinee.functions.numbers import is_finite
from matinee.operators.joins import lookup_join
from matinee.operators.labels import explode_labels
from matinee.ratings import PAIR_KEY, usable_ratings, join_movies
from matinee.workspace import materialize

STATUSES = ("leaked", "cold_both", "cold_user", "cold_movie", "warm")


def audit_holdout(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count held-out pairs by status: leaked into training, cold-start (user, movie or both) or warm."""
    train = ratings.filter(is_finite("rating"))
    pairs = holdout.select(PAIR_KEY).distinct()
    for flag_col, join_key in {
        "has_pair": PAIR_KEY,
        "has_user": ["userid"],
        "has_movie": ["movieid"],
    }.items():
        train_keys = train.select(join_key).distinct().withColumn(flag_col, lit(True))
        pairs = lookup_join(pairs, train_keys, join_key, "left")

    status = (
        when(col("has_pair"), "leaked")
        .when(isnull("has_user") & isnull("has_movie"), "cold_both")
        .when(isnull("has_user"), "cold_user")
        .when(isnull("has_movie"), "cold_movie")
        .otherwise("warm")
    )
    counts = materialize(
        pairs.groupBy(status.alias("status")).agg(
            count("*").alias("pair_count"),
            count_distinct("userid").alias("user_count"),
            count_distinct("movieid").alias("movie_count"),
        )
    )
    return (
        ratings.sparkSession.range(1)
        .select(explode_labels(STATUSES, "string").alias("status"))
        .join(counts, "status", "left")
        .fillna(0)
        .withColumn(
            "share", try_divide("pair_count", counts.agg(F.sum("pair_count")).scalar())
        )
    )


def compute_catalogue_coverage(
    scores: DataFrame, movies: DataFrame, ratings: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the catalogue coverage and average popularity of each model's top-k recommendations."""
    eligible_scores = join_movies(
        scores.filter(is_finite("prediction")), movies.select("movieid")
    )
    popularity = (
        usable_ratings(ratings).groupBy("movieid").agg(count("*").alias("popularity"))
    )
    slots = col("slots")
    metrics = (
        get_top_k(eligible_scores, k)
        .groupBy("model_name", "movieid")
        .agg(count("*").alias("slots"))
        .join(popularity, "movieid", "left")
        .fillna(0, ["popularity"])
        .groupBy("model_name")
        .agg(
            F.sum(slots).alias("slot_count"),
            count("*").alias("movie_count"),
            F.sum(slots.cast("double") * col("popularity")).alias("popularity"),
            F.max(slots).alias("top_slots"),
        )
    )
    return (
        add_missing_models(metrics, scores)
        .fillna(0, ["slot_count", "movie_count"])
        .select(
            "model_name",
            "slot_count",
            "movie_count",
            try_divide("movie_count", movies.agg(count("*")).scalar()).alias(
                "coverage"
            ),
            try_divide("popularity", "slot_count").alias("avg_popularity"),
            try_divide("top_slots", "slot_count").alias("top_movie_share"),
        )
    )
