"""Tests that task and shuffle sizes stay bounded on large tables. All ratings are synthetic."""

import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from matinee.analytics import audience, profile
from matinee.models import bias, blocks, history, neighbours, rules
from matinee.operators import arrays, pairs, spreading
from matinee.plans import reports
from matinee.session import session_settings
from matinee.sources.tables import BASE_TABLES
from tests.helpers import (
    assert_same_rows,
    frame,
    generate_ratings,
    shuffled_rows,
    write_tables,
)


def test_pack_unpack_round_trip_preserves_arrays():
    inputs = [
        np.array([-(2**63), 2**40]),
        np.empty((0, 3), np.float32),
        np.eye(3)[:, :2],
    ]
    for before, after in zip(
        inputs, arrays.unpack(pa.scalar(arrays.pack(*inputs))), strict=True
    ):
        assert before.dtype == after.dtype and np.array_equal(before, after)


def test_pairs_keep_all_users_or_are_dropped_below_min_support(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_PAIRS_PER_TASK", 300)
    rated = np.random.default_rng(0).random((40, 20)) < 0.3
    rows = [
        (user, item, 2.0, 3 + item % 2) for user, item in np.argwhere(rated).tolist()
    ]
    df = frame(spark, "userid bigint, place int, value double, needed int", rows)
    item_lists = [np.flatnonzero(row).tolist() for row in rated]
    pair_users = [
        (*pair, user)
        for user, items in enumerate(item_lists)
        for pair in combinations(items, 2)
    ]
    frequent_pairs = {
        pair: n
        for pair, n in Counter(row[:2] for row in pair_users).items()
        if n >= 3 + pair[0] % 2
    }
    assert_same_rows(
        pairs.aggregate_item_pairs(df),
        [(*pair, n, 4.0 * n) for pair, n in frequent_pairs.items()],
    )
    assert_same_rows(
        pairs.find_pair_users(df),
        [row for row in pair_users if row[:2] in frequent_pairs],
    )


def test_neighbour_predictions_do_not_shuffle_every_co_rating(spark):
    """100 users with 200 movies each have two million co-ratings."""
    ratings = generate_ratings(spark, users=100, each=200, movies=3000)
    with shuffled_rows(spark) as rows_per_stage:
        assert neighbours.predict_from_neighbours(
            ratings, ratings.filter("userid = 0")
        ).collect()
    assert sum(rows_per_stage) < 400_000


@pytest.fixture
def scattered(spark):
    """Return 4,000 timestamped ratings, with at most one per user in each partition."""
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "id % 1000 AS userid", "id DIV 50 AS movieid"
    )
    timestamp = timestamp_seconds(col("movieid") * 86_400).cast("timestamp_ntz")
    return df.withColumns({"rating": lit(4.0), "ts": timestamp})


def test_favourite_genres_do_not_shuffle_a_row_per_rating_and_genre(spark, scattered):
    movie_rows = [
        (movie, None, "|".join(f"g{movie}-{i}" for i in range(8)))
        for movie in range(80)
    ]
    movies = frame(spark, "movies", movie_rows)
    with shuffled_rows(spark) as rows_per_stage:
        assert len(audience.get_favourite_genres(scattered, movies).collect()) == 3000
    assert max(rows_per_stage) <= 4000


def test_biases_are_not_joined_to_ratings_in_every_iteration(spark):
    ratings = generate_ratings(spark, users=2000, each=2, movies=20)
    with shuffled_rows(spark) as two_iteration_counts:
        bias.fit_biases(ratings, sweeps=2).collect()
    with shuffled_rows(spark) as three_iteration_counts:
        bias.fit_biases(ratings, sweeps=3).collect()
    assert sum(three_iteration_counts) - sum(two_iteration_counts) < 100


def test_history_features_shuffle_once_by_user_and_once_by_movie(spark, scattered):
    movies = frame(spark, "movies", [(movie, None, "Drama") for movie in range(80)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_rows(spark) as rows_per_stage:
            rows = history.build_history_features(
                scattered, scattered.limit(0), movies
            ).collect()
    assert Counter(row.genres_count for row in rows) == dict.fromkeys(range(4), 1000)
    assert sum(rows_per_stage) < 3.5 * 4000


def test_infrequent_pairs_of_frequent_movies_are_not_shuffled(spark):
    """600 users with 50 likes each produce 735,000 pairs, none of which meets minimum support."""
    likes = generate_ratings(spark, users=600, each=50, movies=1000).drop("rating")
    with shuffled_rows(spark) as rows_per_stage:
        assert rules.mine_association_rules(likes).isEmpty()
    assert sum(rows_per_stage) < 200_000


def test_user_profile_partition_count_scales_with_row_count(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(spreading, "tasks_for", lambda _, rows: rows // 400)
    profiles = audience.build_user_profiles(scattered, frame(spark, "movie_tags", []))
    partition_sizes = Counter(
        row[0] for row in profiles.select(spark_partition_id(), "*").collect()
    )
    assert len(partition_sizes) == 10 and partition_sizes.total() == 1000


def test_dataset_profile_counts_movies_per_user_with_single_shuffle(spark, scattered):
    tables = {name: frame(spark, name, []) for name in BASE_TABLES} | {
        "ratings": scattered
    }
    with shuffled_rows(spark) as rows_per_stage:
        assert profile.profile_dataset(tables).first().users_under_20 == 1000
    assert [count for count in rows_per_stage if count >= 1000] == [4000]


def test_movie_join_does_not_shuffle_hot_key_ratings(spark, like_a_cluster, tmp_path):
    ratings = [(user, 0 if user >= 100 else user, 3.0, None) for user in range(1000)]
    write_tables(
        tmp_path, ratings=ratings * 2, movies=[(m, f"t{m}", None) for m in range(50)]
    )
    expected = [(*row, f"t{row[1]}", None) for row in ratings * 2 if row[1] < 50]
    with shuffled_rows(spark) as rows_per_stage:
        assert_same_rows(reports.ratings_with_movies(spark, str(tmp_path)), expected)
    assert max(rows_per_stage) <= 200


def test_movie_pairs_with_too_few_common_users_are_not_shuffled(spark):
    ratings = generate_ratings(spark, users=300, each=50, movies=2000)
    with shuffled_rows(spark) as rows_per_stage:
        neighbours.find_similar_movies(ratings).collect()
    assert max(rows_per_stage) <= 15_000
