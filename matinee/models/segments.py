"""User segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from matinee.functions.numbers import dot
from matinee.functions.text import split_genres
from matinee.operators.joins import lookup_join
from matinee.operators.labels import collect_distinct_labels
from matinee.operators.sampling import SEED
from matinee.ratings import join_movies
from matinee.workspace import materialize

NUM_SEGMENTS = 10

# Sentinel key for a user's total like count. Genre names are never empty, so it cannot collide.
_ANY_GENRE = ""


def build_taste_profiles(likes: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's `liked_count` and `profile`, the share of their liked movies per genre.

    Movies without a genre are ignored. Profile entries are ordered by genre name.
    """
    movie_genres = movies.select("movieid", split_genres("genres").alias("names"))
    movie_genres = movie_genres.filter(size("names") > 0)
    genres = collect_distinct_labels(
        movie_genres.select(explode("names").alias("genre")), "genre"
    )
    liked_count = col("counts")[_ANY_GENRE]
    shares = transform(
        lit(genres).cast("array<string>"),
        lambda genre: coalesce(try_element_at("counts", genre), lit(0)) / liked_count,
    )
    return (
        join_movies(likes, movie_genres)
        .select("userid", explode(array_append("names", _ANY_GENRE)).alias("genre"))
        .groupBy("userid", "genre")
        .count()
        .groupBy("userid")
        .agg(map_from_entries(collect_list(struct("genre", "count"))).alias("counts"))
        .select("userid", liked_count.alias("liked_count"), shares.alias("profile"))
    )


def segment_users(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Replace each `profile` with its k-means `segment` and `squared_distance` to the centroid.

    No segment is empty, and there are fewer than `num_segments` only if there are fewer distinct
    profiles. Identical profiles are clustered as one weighted point, so they always share a segment.
    """
    profiles = materialize(profiles)
    points = materialize(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    k = min(num_segments, points.count())
    assignments = _with_distances(_cluster(points, k, seed))
    # K-means may leave a segment empty. Reseed it with the profile farthest from its own centroid.
    for empty_segment in sorted(
        set(range(k)) - set(collect_distinct_labels(assignments, "segment"))
    ):
        farthest = (
            assignments.orderBy(desc("squared_distance"), "profile").first().profile
        )
        new_segment = when(col("profile") == lit(farthest), empty_segment).otherwise(
            col("segment")
        )
        assignments = _with_distances(assignments.withColumn("segment", new_segment))
    return lookup_join(profiles, assignments.drop("count"), "profile").drop("profile")


def _cluster(points: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return points.withColumn("segment", lit(0))
    vectors = points.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=k,
        seed=seed,
        initSteps=5,
        maxIter=50,
        weightCol="count",
        predictionCol="segment",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _with_distances(points: DataFrame) -> DataFrame:
    centroids = (
        points.select("segment", "count", posexplode("profile").alias("place", "share"))
        .groupBy("segment", "place")
        .agg((F.sum(col("share") * col("count")) / F.sum("count")).alias("mean"))
        .groupBy("segment")
        .agg(sort_array(collect_list(struct("place", "mean")))["mean"].alias("centre"))
    )
    return materialize(
        points.join(broadcast(centroids), "segment")
        .withColumn(
            "gap", zip_with("profile", "centre", lambda share, mean: share - mean)
        )
        .select(
            "profile", "count", "segment", dot("gap", "gap").alias("squared_distance")
        )
    )
