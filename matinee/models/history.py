"""Rating prediction from point-in-time user and movie features as of the previous day."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    try_divide,
    unix_date,
    when,
)

from matinee.operators.joins import broadcast_if_small, lookup_join, union_all
from matinee.operators.spreading import Spread
from matinee.ratings import PAIR_KEY, join_movies
from matinee.workspace import materialize_columnar

# Grouping keys for each pair of history features (count and mean of prior ratings).
HISTORY_KEYS = {
    "user": ["userid"],
    "movie": ["movieid"],
    "genres": ["userid", "genres"],
}
FEATURES = [f"{name}_{stat}" for name in HISTORY_KEYS for stat in ("count", "mean")]

# Each mean gets one term per damping factor, so the model learns how to weight it by sample size.
_DAMPING_FACTORS = (1, 10)


def build_history_features(
    train: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each timestamped rating with `is_test` and a count and mean per history key.

    `train` and `test` must have one finite rating per user-movie pair. Features use only training
    rows from prior days; an empty history has a count of 0 and a null mean. Null genres never match.
    """
    day = unix_date(col("ts").cast("date")).alias("day")
    all_ratings = union_all(
        df.dropna(subset="ts").select(
            *PAIR_KEY, "rating", lit(is_test).alias("is_test"), day
        )
        for df, is_test in ((train, False), (test, True))
    )
    ratings = materialize_columnar(
        join_movies(all_ratings, movies.select("movieid", "genres"), "left")
    )
    user_skew, movie_skew = (Spread.of(ratings, side) for side in PAIR_KEY)

    # Windows need one shuffle by user and one by movie. Only hot keys join to daily aggregates.
    features_df = ratings.filter(~user_skew.is_hot).repartition(
        user_skew.tasks, "userid"
    )
    features_df = features_df.withColumns(
        {**_window_features("user"), **_window_features("genres")}
    )
    if user_skew.hot:
        joined_df = hot_ratings = ratings.filter(user_skew.is_hot)
        for name in ("user", "genres"):
            daily_stats = _aggregate_prior_days(hot_ratings, name)
            joined_df = lookup_join(
                joined_df, daily_stats, [*HISTORY_KEYS[name], "day"], "left"
            )
        features_df = features_df.unionByName(joined_df)

    # Salt hot movies by user to distribute their rows and leave their window frames empty.
    features_df = (
        features_df.withColumn("salt", when(movie_skew.is_hot, col("userid")))
        .repartition(movie_skew.tasks, "movieid", "salt")
        .withColumns(_window_features("movie", "salt"))
    )
    if movie_skew.hot:
        daily_stats = _aggregate_prior_days(ratings.filter(movie_skew.is_hot), "movie")
        daily_stats = broadcast_if_small(
            daily_stats.toDF("movieid", "day", "count", "mean")
        )
        features_df = lookup_join(
            features_df, daily_stats, ["movieid", "day"], "left"
        ).withColumns(
            {
                f"movie_{name}": coalesce(name, f"movie_{name}")
                for name in ("count", "mean")
            }
        )
    count_columns = [f"{name}_count" for name in HISTORY_KEYS]
    return features_df.select(*PAIR_KEY, "rating", "is_test", *FEATURES).fillna(
        0, count_columns
    )


def predict_from_history(features_df: DataFrame, reg: float = 1e-3) -> DataFrame:
    """Fit a ridge regression on all training rows and add a `prediction` for the test rows."""
    df = materialize_columnar(features_df)
    train = df.filter(~col("is_test"))
    global_mean, rating_range = train.agg(
        avg("rating"), F.max("rating") - F.min("rating")
    ).first()
    prediction = lit(global_mean).cast("double")
    if rating_range:
        terms = [
            _damped_bias(name, global_mean, damping)
            for name in HISTORY_KEYS
            for damping in _DAMPING_FACTORS
        ]
        examples = train.select(
            "rating", array_to_vector(array(*terms)).alias("features")
        )
        model = LinearRegression(labelCol="rating", regParam=reg).fit(examples)
        weighted_terms = [
            term * float(weight) for term, weight in zip(terms, model.coefficients)
        ]
        prediction = sum(weighted_terms, lit(model.intercept))
    return df.withColumn("prediction", when(col("is_test"), prediction))


def _window_features(name: str, *salt_columns: str) -> dict[str, Column]:
    """Return window expressions for a history's count and mean, for keys that fit in one task."""
    is_eligible = least(~col("is_test"), *map(isnotnull, HISTORY_KEYS[name]))
    train_rating = when(is_eligible, col("rating"))
    window = Window.partitionBy(*HISTORY_KEYS[name], *salt_columns).orderBy("day")
    prior_days = window.rangeBetween(Window.unboundedPreceding, -1)
    count = F.count(train_rating).over(prior_days)
    mean = avg(train_rating).over(prior_days)
    return {f"{name}_count": count, f"{name}_mean": mean}


def _aggregate_prior_days(ratings: DataFrame, name: str) -> DataFrame:
    """Compute the count and mean of prior days' training ratings for each key and day.

    Pre-aggregates by day, so even the hottest key's window has only one row per day.
    """
    keys = HISTORY_KEYS[name]
    train_rating = when(~col("is_test"), col("rating"))
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count = F.sum("count").over(prior_days)
    total = F.sum("total").over(prior_days)
    mean = try_divide(total, count)
    return (
        ratings.dropna(subset=keys)
        .groupBy(*keys, "day")
        .agg(F.count(train_rating).alias("count"), F.sum(train_rating).alias("total"))
        .select(*keys, "day", count.alias(f"{name}_count"), mean.alias(f"{name}_mean"))
    )


def _damped_bias(name: str, global_mean: float, damping: int) -> Column:
    count = col(f"{name}_count")
    mean = col(f"{name}_mean")
    return coalesce((mean - global_mean) * count / (count + damping), lit(0.0))
