"""Helpers to deduplicate model scores, join them to the ground truth and blend two models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from matinee.functions.numbers import is_finite, nan_to_null
from matinee.ratings import PAIR_KEY, deduplicate_pairs, usable_ratings, join_movies

COLLABORATIVE = "collab"
CONTENT = "content"

HYBRID_COLUMNS = ["ts", "userid", "movieid", "title", "genres", "rating", "prediction"]


def deduplicate_scores(raw_scores: DataFrame) -> DataFrame:
    """Keep one row per model, user and movie. Convert NaN to null so that both tie for last rank."""
    scores = raw_scores.dropDuplicates(["model_name", *PAIR_KEY])
    return scores.select(
        "model_name", *PAIR_KEY, nan_to_null("prediction").alias("prediction")
    )


def ranking_order() -> list[Column | str]:
    """Return the ranking sort order: prediction descending with nulls last, then movieid ascending."""
    return [desc_nulls_last("prediction"), "movieid"]


def join_ground_truth(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Add the ground-truth `rating` to `scores`, dropping pairs without a finite rating."""
    return scores.join(usable_ratings(truth).select(*PAIR_KEY, "rating"), PAIR_KEY)


def get_scored_pairs(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the rows from `join_ground_truth` that also have a finite prediction."""
    return join_ground_truth(scores.filter(is_finite("prediction")), truth)


def pivot_predictions(
    scores: DataFrame, first_model: str = COLLABORATIVE, second_model: str = CONTENT
) -> DataFrame:
    """Pivot two models' predictions into `first` and `second` columns per (user, movie) pair.

    Missing predictions are null. Duplicate rows do not affect the result, so raw scores do not need
    to be deduplicated first.
    """
    model = col("model_name")
    prediction = col("prediction")
    return (
        scores.filter(model.isin(first_model, second_model))
        .groupBy(PAIR_KEY)
        .agg(
            F.max(when(model == first_model, prediction)).alias("first"),
            F.max(when(model == second_model, prediction)).alias("second"),
        )
    )


def blend(first_col: str, second_col: str, weight: Column | float = 0.5) -> Column:
    """Return `weight * first_col + (1 - weight) * second_col`, not clipped to the rating scale."""
    return weight * col(first_col) + (1 - weight) * col(second_col)


def build_hybrid_table(
    scores: DataFrame, truth: DataFrame, movies: DataFrame
) -> DataFrame:
    """Blend collaborative and content predictions with equal weights, dropping incomplete rows."""
    blended = pivot_predictions(scores).withColumn(
        "prediction", blend("first", "second")
    )
    enriched = join_movies(blended.join(deduplicate_pairs(truth), PAIR_KEY), movies)
    return enriched.select(HYBRID_COLUMNS).dropna()


def add_missing_models(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Add a row of nulls for each model in `scores` that is missing from `metrics`."""
    return scores.select("model_name").distinct().join(metrics, "model_name", "left")
