"""Item-based collaborative filtering using exact cosine similarity of rating vectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    row_number,
    sqrt,
    struct,
)

from matinee.functions.numbers import stable_descending
from matinee.operators.joins import lookup_join, union_all
from matinee.operators.ordering import add_sorted_row_numbers, top_k_per_group
from matinee.operators.pairs import aggregate_item_pairs
from matinee.operators.spreading import Spread
from matinee.ratings import PAIR_KEY
from matinee.session import get_max_group_rows, tasks_for
from matinee.workspace import materialize, materialize_columnar

MIN_COMMON_USERS = 5
SHARD_SIZE = 512

# Each heavy user takes one bit of a per-movie 64-bit mask.
_MAX_HEAVY_USERS = 64


def find_similar_movies(
    ratings: DataFrame,
    k: int = 10,
    min_common: int = MIN_COMMON_USERS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each movie's top `k` neighbours by cosine similarity.

    Neighbours must share at least `min_common` users. `ratings` must have one finite rating per
    (user, movie) pair, and all ratings are used. A user who rates much of the catalogue would
    generate nearly every movie pair, so heavy users (the most active of those with more than
    `shard_size` ratings) are excluded from full pair expansion. They are counted with a per-movie
    bitmask instead, and their ratings are added to the pairs that have enough common users.

    No qualifying pair is lost. If such a pair shares only heavy users, it shares at least
    `min_common` of them, so the least active one ranks behind at least `min_common - 1` others on
    both movies. Ratings at those ranks are included with a null value, only to generate the
    candidate pair.
    """
    ratings = materialize_columnar(ratings.select(*PAIR_KEY, "rating"))
    norms = materialize(
        ratings.groupBy("movieid")
        .agg(count("*").alias("raters"), sqrt(F.sum(F.pow("rating", 2))).alias("norm"))
        .filter((col("raters") >= min_common) & (col("norm") > 0))
    )
    indexed_movies = add_sorted_row_numbers(
        norms, ["raters", "movieid"], "place", start=0
    )

    regular_ratings, heavy_ratings = _split_heavy_users(ratings, shard_size)
    activity_rank = row_number().over(Window.partitionBy("movieid").orderBy("account"))
    placeholders = (
        heavy_ratings.withColumn("depth", activity_rank)
        .filter(col("depth") >= min_common)
        .select(PAIR_KEY)
    )
    movies = materialize_columnar(_with_heavy_ratings(indexed_movies, heavy_ratings))
    # Two movies cannot share more heavy users than the less-rated movie has.
    thresholds = movies.select(
        "movieid", "place", (min_common - bit_count("mask")).alias("needed")
    )
    rating_values = union_all([regular_ratings, placeholders]).withColumnRenamed(
        "rating", "value"
    )
    entries = (
        Spread.of(ratings, "movieid").join(rating_values, thresholds).drop("movieid")
    )
    similarities = _compute_cosine_similarities(
        aggregate_item_pairs(materialize_columnar(entries)), movies, min_common
    )
    symmetric_pairs = similarities.selectExpr(
        "stack(2, movieid_a, movieid_b, movieid_b, movieid_a) AS (movieid, similar_movieid)",
        "common_users",
        "similarity",
    )
    top_neighbours = top_k_per_group(
        symmetric_pairs,
        ["movieid"],
        [stable_descending("similarity"), "similar_movieid"],
        k,
    )
    return top_neighbours.select(
        "movieid", "pos", "similar_movieid", "common_users", "similarity"
    )


def predict_from_neighbours(
    train: DataFrame, pairs: DataFrame, k: int = 20
) -> DataFrame:
    """Predict ratings for distinct (user, movie) pairs from each movie's `k` nearest neighbours.

    The prediction is the movie's mean rating plus the similarity-weighted average of the user's
    ratings of its neighbours, each centred on that neighbour's mean. Movies with no training rows
    are dropped.
    """
    train = materialize_columnar(train.select(*PAIR_KEY, "rating"))
    movie_means = materialize(train.groupBy("movieid").agg(avg("rating").alias("mean")))
    neighbours = materialize_columnar(
        lookup_join(
            find_similar_movies(train, k).filter(col("similarity") > 0),
            movie_means.toDF("similar_movieid", "mean"),
            "similar_movieid",
        ).drop("pos", "common_users")
    )
    pairs = materialize_columnar(pairs.select(PAIR_KEY))
    movie_spread = Spread.of(pairs, "movieid")
    neighbour_key = ["movieid", "similar_movieid"]

    # Users rate few of the neighbours, so shuffle only IDs until the rated ones are known.
    neighbour_ids = neighbours.groupBy("movieid").agg(
        collect_list("similar_movieid").alias("similar")
    )
    candidates = movie_spread.join(pairs, neighbour_ids).select(
        *PAIR_KEY, explode("similar").alias(neighbour_key[1])
    )
    join_key = ["userid", neighbour_key[1]]
    num_partitions = tasks_for(train.sparkSession, train.count() + pairs.count())
    user_ratings = (
        train.toDF(*join_key, "rating")
        .repartition(num_partitions, *join_key)
        .hint("shuffle_hash")
    )
    weight = col("similarity")
    adjustments = (
        lookup_join(
            candidates.repartition(num_partitions, *join_key).join(
                user_ratings, join_key
            ),
            neighbours,
            neighbour_key,
        )
        .groupBy(PAIR_KEY)
        .agg(
            count("*").cast("int").alias("neighbours_used"),
            (F.sum(weight * (col("rating") - col("mean"))) / F.sum(weight)).alias(
                "adjustment"
            ),
        )
    )
    adjusted = pairs.join(adjustments, PAIR_KEY, "left").fillna(0)
    return lookup_join(adjusted, movie_means, "movieid").select(
        *PAIR_KEY,
        "neighbours_used",
        (col("mean") + col("adjustment")).alias("prediction"),
    )


def _split_heavy_users(
    ratings: DataFrame, count_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those from regular users and those from heavy users.

    Heavy users' rows get an `account` column with their activity rank, where 0 is the most active.
    """
    user_counts = (
        ratings.groupBy("userid").count().filter(col("count") > count_threshold)
    )
    heavy_users = user_counts.orderBy(desc("count"), "userid").take(_MAX_HEAVY_USERS)
    heavy_ids = [row.userid for row in heavy_users]
    user_rank = (
        array_position(lit(heavy_ids).cast("array<bigint>"), col("userid")).cast("int")
        - 1
    )
    is_heavy = col("userid").isin(heavy_ids)
    return ratings.filter(~is_heavy), ratings.filter(is_heavy).withColumn(
        "account", user_rank
    )


def _with_heavy_ratings(movies: DataFrame, heavy_ratings: DataFrame) -> DataFrame:
    """Add a bitmask of each movie's heavy users (`mask`) and a map of their ratings (`heavy`)."""
    heavy_by_movie = heavy_ratings.groupBy("movieid").agg(
        bit_or(expr("shiftleft(1L, account)")).alias("mask"),
        map_from_entries(collect_list(struct("account", "rating"))).alias("heavy"),
    )
    return movies.join(heavy_by_movie, "movieid", "left").fillna(0, ["mask"])


def _compute_cosine_similarities(
    links: DataFrame, movies: DataFrame, min_common: int
) -> DataFrame:
    """Compute cosine similarity for movie pairs with at least `min_common` common users.

    Heavy users are added back into both the user counts and the dot products.
    """
    links = _join_movie_stats(materialize_columnar(links), movies)
    common_users = col("users") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    links = links.withColumn("common_users", common_users).filter(
        common_users >= min_common
    )
    dot_product = col("product") + coalesce(_heavy_user_dot_product(), lit(0.0))
    return links.withColumn("similarity", dot_product / (col("norm_a") * col("norm_b")))


def _join_movie_stats(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Join both movies' stats onto each pair, using one shuffle of narrow rows for most pairs.

    Pairs are partitioned by the less-rated movie. The other is usually among the most-rated movies,
    a bounded number of which are broadcast. Only the remaining pairs need a second shuffle.
    """
    spark = links.sparkSession
    num_movies = movies.count()
    num_partitions = tasks_for(spark, links.count() + num_movies)
    min_broadcast_index = num_movies - get_max_group_rows(spark)

    def select_stats(side: str) -> DataFrame:
        columns = ("movieid", "norm", "mask", "heavy")
        # Match the join key's integer type in `links`, or Spark would shuffle the pairs again.
        join_key = col("place").cast("int").alias(side)
        return movies.select(
            join_key, *[col(name).alias(f"{name}_{side}") for name in columns]
        )

    def shuffle_join_stats(df: DataFrame, side: str) -> DataFrame:
        lookup = (
            select_stats(side).repartition(num_partitions, side).hint("shuffle_hash")
        )
        return df.repartition(num_partitions, side).join(lookup, side)

    is_broadcast = col("b") >= min_broadcast_index
    broadcast_stats = broadcast(select_stats("b").filter(is_broadcast))
    joined = shuffle_join_stats(links.filter(is_broadcast), "a").join(
        broadcast_stats, "b"
    )
    if min_broadcast_index <= 0:
        return joined
    return joined.unionByName(
        shuffle_join_stats(shuffle_join_stats(links.filter(~is_broadcast), "b"), "a")
    )


def _heavy_user_dot_product() -> Column:
    products = map_zip_with(
        "heavy_a", "heavy_b", lambda _, a, b: coalesce(a * b, lit(0.0))
    )
    return aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)
