"""Mean-rating baselines for benchmarking trained models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from matinee.evaluation.errors import mae, rmse
from matinee.operators.joins import lookup_join
from matinee.ratings import (
    PAIR_KEY,
    aggregate_movie_ratings,
    get_training_ratings,
    usable_ratings,
)
from matinee.workspace import materialize

BASELINES = ("global", "user", "movie", "genres")


def evaluate_mean_baselines(
    ratings: DataFrame, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return holdout RMSE and MAE for the global, user, movie and genres means of the training set.

    Predictions fall back to the global mean when a more specific mean is missing.
    """
    train = materialize(
        get_training_ratings(ratings, holdout).select(*PAIR_KEY, "rating")
    )
    totals = materialize(aggregate_movie_ratings(train))
    pooled_mean = F.sum("rating_sum") / F.sum("rating_count")
    genres = movies.select("movieid", "genres")
    genre_means = (
        totals.join(genres, "movieid").groupBy("genres").agg(pooled_mean.alias("mean"))
    )
    movie_means = (
        lookup_join(genres, genre_means, "genres")
        .join(totals, "movieid", "full")
        .select(
            "movieid",
            (col("rating_sum") / col("rating_count")).alias("movie"),
            col("mean").alias("genres"),
        )
    )
    user_means = train.groupBy("userid").agg(avg("rating").alias("user"))

    test = usable_ratings(holdout).withColumn(
        "global", totals.agg(pooled_mean).scalar()
    )
    test = lookup_join(
        lookup_join(test, user_means, "userid", "left"), movie_means, "movieid", "left"
    )
    predictions = test.withColumns(
        {name: coalesce(name, "global") for name in BASELINES}
    )
    metrics = [
        struct(
            lit(name).alias("baseline"),
            count("*").alias("pair_count"),
            rmse(name).alias("rmse"),
            mae(name).alias("mae"),
        )
        for name in BASELINES
    ]
    return predictions.agg(array(*metrics).alias("figures")).select(inline("figures"))


def backtest_by_year(ratings: DataFrame) -> DataFrame:
    """Return the yearly RMSE of predicting each rating as the movie's mean over all prior years.

    The prediction is constant within a (movie, year) group, so the squared error can be derived
    from the group's count, mean and variance without joining back to the ratings.
    """
    movie_year_stats = (
        usable_ratings(ratings.filter(isnotnull("ts")))
        .groupBy("movieid", year(col("ts").cast("date")).alias("rating_year"))
        .agg(
            count("*").alias("n"),
            F.sum("rating").alias("total"),
            var_pop("rating").alias("variance"),
        )
    )
    prior_years_window = (
        Window.partitionBy("movieid")
        .orderBy("rating_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n, mean_residual = col("n"), col("shift")
    prediction = F.sum("total").over(prior_years_window) / F.sum(n).over(
        prior_years_window
    )
    scored_count = F.sum(when(mean_residual.isNotNull(), n).otherwise(0))
    squared_error = F.sum(n * (col("variance") + mean_residual * mean_residual))
    return (
        movie_year_stats.withColumn("shift", col("total") / n - prediction)
        .groupBy("rating_year")
        .agg(
            F.sum(n).alias("rating_count"),
            scored_count.alias("scored_count"),
            sqrt(try_divide(squared_error, scored_count)).alias("rmse"),
        )
    )
