"""Tests for point-in-time features built from prior days and the regression trained on them."""

from datetime import datetime

import pytest

from matinee.plans.training import history_feature_model
from tests.helpers import assert_same_rows, root_mean_square, collect_rows, write_tables


def make_timestamp(day, hour=12):
    return datetime(2020, 1, day, hour)


def test_history_features_use_only_training_rows_from_prior_days(
    spark, tmp_path, like_a_cluster
):
    write_tables(
        tmp_path,
        movies=[
            (10, "A", "Drama"),
            (11, "B", "Drama"),
            (12, "C", None),
            (13, "D", "Drama"),
        ],
        ratings=[
            *[(1, 10, 4.0, make_timestamp(1, 0))] * 2,
            (1, 12, 1.0, make_timestamp(1, 23)),
            (1, 11, 0.5, make_timestamp(1)),
            (1, 13, 3.0, make_timestamp(3)),
            (1, 99, 2.0, make_timestamp(4)),
            (2, 10, 2.0, make_timestamp(2)),
            (2, 12, 5.0, None),
            (2, 11, float("nan"), make_timestamp(1)),
        ],
        holdout_ratings=[
            (1, 11, 5.0, make_timestamp(2)),
            (3, 10, 1.0, make_timestamp(5)),
        ],
    )
    actual = collect_rows(history_feature_model(spark, str(tmp_path)))
    expected = [
        (1, 10, 4.0, False, 0, None, 0, None, 0, None),
        (1, 12, 1.0, False, 0, None, 0, None, 0, None),
        (1, 11, 5.0, True, 2, 2.5, 0, None, 1, 4.0),
        (1, 13, 3.0, False, 2, 2.5, 0, None, 1, 4.0),
        (1, 99, 2.0, False, 3, 8 / 3, 0, None, 0, None),
        (2, 10, 2.0, False, 0, None, 1, 4.0, 0, None),
        (3, 10, 1.0, True, 0, None, 2, 3.0, 0, None),
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all((row[-1] is not None) == row[3] for row in actual)


def test_history_model_outperforms_mean_baseline(spark, data_dir):
    rows = history_feature_model(spark, data_dir).toPandas()
    test = rows[rows.is_test]
    train_mean = rows.rating[~rows.is_test].mean()
    assert test.prediction.notna().all()
    assert root_mean_square(test.prediction - test.rating) < root_mean_square(
        train_mean - test.rating
    )


@pytest.mark.parametrize(
    ("stars", "expected"), [([], None), ([3.0], 3.0), ([2.0, 5.0], 3.5)]
)
def test_falls_back_to_training_mean_without_history(spark, tmp_path, stars, expected):
    ratings = [
        (user, 10, rating, make_timestamp(1)) for user, rating in enumerate(stars)
    ]
    write_tables(
        tmp_path, ratings=ratings, holdout_ratings=[(7, 10, 1.0, make_timestamp(2))]
    )
    test_df = history_feature_model(spark, str(tmp_path)).where("is_test")
    assert_same_rows(test_df.select("prediction"), [(expected,)], 1e-6)
