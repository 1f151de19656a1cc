import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from matinee.models import blocks
from matinee.plans import training
from matinee.ratings import usable_ratings
from matinee.sources.tables import read_table
from tests.helpers import (
    TRAINING_RATINGS_SQL,
    USABLE_RATINGS_SQL,
    root_mean_square,
    sql,
)


def collect_factors(factors_df):
    """Return the factor vectors and rating counts, each keyed by side (user or movie) and ID."""
    vectors = defaultdict(dict)
    counts = defaultdict(dict)
    for side, key, count, features in factors_df.collect():
        vectors[side][key], counts[side][key] = np.array(features), count
    return vectors, counts


def assert_least_squares(vectors, fixed_vectors, ratings, reg=0.1):
    """Assert that `vectors` are the regularized least-squares solution given `fixed_vectors`.

    `ratings` holds (solved-side ID, fixed-side ID, rating) rows.
    """
    assert set(vectors) == {solved_id for solved_id, _, _ in ratings}
    for key, vector in vectors.items():
        x, y = map(
            np.array,
            zip(
                *[
                    (fixed_vectors[fixed_id], r)
                    for solved_id, fixed_id, r in ratings
                    if solved_id == key
                ]
            ),
        )
        expected = np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(len(vector)), x.T @ y
        )
        assert vector == pytest.approx(expected, abs=1e-4)


@pytest.fixture
def ratings(spark, awkward_dir):
    return usable_ratings(read_table(spark, awkward_dir, "ratings"))


def test_movie_factors_are_optimal_given_user_factors(spark, awkward_dir):
    vectors, counts = collect_factors(training.als_factors(spark, awkward_dir))
    rows = sql(
        awkward_dir, f"SELECT movieid, userid, rating FROM ({USABLE_RATINGS_SQL})"
    ).fetchall()
    assert_least_squares(vectors["movie"], vectors["user"], rows)
    assert {1, 2**32 + 1} <= set(vectors["user"]) & set(vectors["movie"])
    for side in ("user", "movie"):
        expected_counts = sql(
            awkward_dir,
            f"SELECT {side}id, count(*) FROM ({USABLE_RATINGS_SQL}) GROUP BY ALL",
        )
        assert counts[side] == dict(expected_counts.fetchall())


def test_fold_in_fits_new_user_factors_to_latest_events(
    spark, awkward_dir, like_a_cluster
):
    vectors, counts = collect_factors(training.als_fold_in_users(spark, awkward_dir))
    latest_events_sql = f"""
        SELECT userid, movieid, rating FROM (
            FROM rating_events WHERE ts IS NOT NULL QUALIFY row_number() OVER (
                PARTITION BY userid, movieid ORDER BY ts DESC, event_id DESC) = 1
        ) ANTI JOIN ({USABLE_RATINGS_SQL}) a USING (userid) SEMI JOIN ({USABLE_RATINGS_SQL}) b USING (movieid)
        WHERE NOT withdrawn AND isfinite(rating)"""
    events = sql(awkward_dir, latest_events_sql).fetchall()
    assert sum(counts["user"].values()) == len(events) > 0
    assert_least_squares(vectors["user"], vectors["movie"], events)


def test_loss_decreases_along_learning_curve(spark, data_dir):
    curve = sorted(training.als_learning_curve(spark, data_dir).collect())
    assert [point.iterations for point in curve] == [1, 2, 5, 10, 20]
    assert all(later.loss < earlier.loss for earlier, later in zip(curve, curve[1:]))
    assert curve[-1].holdout_rmse < curve[0].holdout_rmse
    assert {point.train_count for point in curve} == {
        len(sql(data_dir, TRAINING_RATINGS_SQL).fetchall())
    }

    predictions = training.als_predict(spark, data_dir).toPandas()
    holdout_rmse = root_mean_square(predictions.prediction - predictions.rating)
    assert math.isclose(curve[2].holdout_rmse, holdout_rmse, rel_tol=1e-5)
