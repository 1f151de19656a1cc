"""Tag relevance vectors for movies and a content-based model trained on them."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    arrays_zip,
    avg,
    collect_list,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
)

from matinee.analytics.tags import get_genome_relevance
from matinee.operators.labels import collect_distinct_labels
from matinee.workspace import materialize


def build_tag_profiles(scores: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a `profile` for each scored movie: one relevance per vocabulary tag, 0 if missing."""
    tag_ids = lit(collect_distinct_labels(vocabulary, "tagid")).cast("array<bigint>")
    dense_scores = sort_array(concat("cells", arrays_zip("tagid", "relevance")))
    return (
        get_genome_relevance(scores, vocabulary)
        .groupBy("movieid")
        .agg(collect_list(struct("tagid", "relevance")).alias("cells"))
        .withColumn("tagid", array_except(tag_ids, "cells.tagid"))
        .withColumn("relevance", array_repeat(lit(0.0), size("tagid")))
        .select("movieid", dense_scores["relevance"].alias("profile"))
    )


def predict_from_profiles(
    train: DataFrame, profiles: DataFrame, reg: float = 0.05
) -> DataFrame:
    """Fit a ridge regression and return a `prediction` for each movie with a profile, rated or not.

    Least squares on individual ratings is equivalent to least squares on movie means weighted by
    rating count, so the model trains on one row per movie. Falls back to the global mean rating if
    there are no training examples.
    """
    vectors = materialize(profiles).select(
        "movieid", array_to_vector("profile").alias("features")
    )
    movie_means = train.groupBy("movieid").agg(
        avg("rating").alias("label"), count("*").alias("weight")
    )
    examples = materialize(movie_means.join(vectors, "movieid"))
    if examples.isEmpty():
        return vectors.select(
            "movieid", train.agg(avg("rating")).scalar().alias("prediction")
        )
    model = LinearRegression(weightCol="weight", regParam=reg).fit(examples)
    return model.transform(vectors).select("movieid", "prediction")
