import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, lit

from matinee.models import neighbours
from matinee.models.genome import build_tag_profiles
from matinee.models.nearest import find_nearest_movies
from tests.helpers import assert_same_rows, frame, collect_rows, sql, make_ratings_df


def brute_force_recommendations(user_factors, movie_factors, seen, n):
    recommendations = []
    for user, user_vector in user_factors.items():
        unseen = [movie for movie in movie_factors if (user, movie) not in seen]
        ranked = sorted(
            (-float(np.dot(user_vector, movie_factors[movie])), movie)
            for movie in unseen
        )
        recommendations += [
            (user, rank, movie, -score)
            for rank, (score, movie) in enumerate(ranked[:n], 1)
        ]
    return recommendations


@pytest.mark.parametrize("busy_users", [2, 9, 80])
def test_cosine_similarity_is_exact_for_any_number_of_heavy_users(
    spark, like_a_cluster, busy_users
):
    rng = np.random.default_rng(busy_users)
    density = np.where(np.arange(120) < busy_users, 0.7, 0.1)
    rated = rng.random((120, 30)) < density[:, None]
    matrix = np.where(rated, rng.integers(-1, 6, rated.shape), 0).astype(float)
    matrix[:, 3] = 0
    common_users = rated.T.astype(int) @ rated
    norms = np.linalg.norm(matrix, axis=0)

    expected = []
    for a in np.flatnonzero(norms).tolist():
        candidates = [
            b for b in range(30) if b != a and norms[b] and common_users[a, b] >= 5
        ]
        cosine = {
            b: float(matrix[:, a] @ matrix[:, b] / norms[a] / norms[b])
            for b in candidates
        }
        ranked = sorted(candidates, key=lambda b: (-round(cosine[b], 9), b))
        expected += [
            (a, rank, b, int(common_users[a, b]), cosine[b])
            for rank, b in enumerate(ranked, 1)
        ]
    ratings = make_ratings_df(
        spark, [(u, m, matrix[u, m]) for u, m in np.argwhere(rated).tolist()]
    )
    assert_same_rows(
        neighbours.find_similar_movies(ratings, k=30, shard_size=8), expected
    )


def test_users_who_rate_every_movie_do_not_cause_pair_explosion(spark):
    """Enumerating all pairs of 50,000 movies for four users would produce five billion rows."""
    movies = spark.range(50_000).toDF("movieid")
    user_ids = array(*map(lit, (-1, -2, -3, -4)), floor(col("movieid") / 2))
    ratings = movies.withColumn("userid", explode(user_ids)).withColumn(
        "rating", lit(3.0)
    )
    grouped = neighbours.find_similar_movies(ratings).groupBy(
        expr("movieid ^ similar_movieid"), "common_users", F.round("similarity", 9)
    )
    assert collect_rows(grouped.count()) == [(1, 5, 1.0, 50_000)]


def assert_neighbour_recall(result, profiles, k=10):
    ids = [movie for movie, profile in profiles.items() if any(profile)]
    unit_vectors = np.array(
        [profiles[movie] / np.linalg.norm(profiles[movie]) for movie in ids]
    )
    cosines = unit_vectors @ unit_vectors.T
    index_by_id = {movie: index for index, movie in enumerate(ids)}
    np.fill_diagonal(cosines, -np.inf)
    k = min(k, len(ids) - 1)
    top_k_thresholds = np.sort(cosines, axis=1)[:, -k]

    rows = sorted(collect_rows(result))
    assert rows == sorted(rows, key=lambda row: (row[0], -round(row[3], 9), row[2]))
    assert len({(movie, neighbour) for movie, _, neighbour, _ in rows}) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [cosines[index_by_id[r[0]], index_by_id[r[2]]] for r in rows]
    )
    assert sum(
        row[3] >= top_k_thresholds[index_by_id[row[0]]] - 1e-9 for row in rows
    ) >= 0.9 * k * len(ids)


def test_recall_on_unclustered_profiles_with_one_third_duplicates(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    profiles = {
        i: rng.normal(size=24).tolist() if i % 3 else [1.0] * 24 for i in range(1500)
    }
    profiles[-1] = [0.0] * 24
    df = spark.createDataFrame(
        list(profiles.items()), "movieid long, profile array<double>"
    )
    assert_neighbour_recall(find_nearest_movies(df, tile_size=200), profiles)


def test_rejects_centroids_too_large_to_broadcast(spark):
    df = spark.range(100).selectExpr("id AS movieid", "array(1D, id) AS profile")
    with pytest.raises(ValueError, match="ask for fewer"):
        find_nearest_movies(df, cells=50, max_centre_bytes=100)


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_nearest_neighbours_with_few_identical_movies(spark, count):
    df = spark.range(count).selectExpr("id AS movieid", "array(1D, 2D) AS profile")
    assert find_nearest_movies(df).count() == count * (count - 1)
