"""Check that training shuffle volume is proportional to the rating count, using synthetic data."""

from datetime import datetime

from matinee.models import blocks
from matinee.plans import training
from tests.helpers import assert_same_rows, shuffled_rows, write_tables

RATINGS = [(u, m, 1.0 + u * m % 5, None) for u in range(100) for m in range(60)]


def test_als_shuffles_rating_rows_only_once(spark, tmp_path):
    write_tables(tmp_path, ratings=RATINGS)
    with shuffled_rows(spark) as rows_per_stage:
        assert training.als_factors(spark, str(tmp_path)).count() == 160
    assert [row_count for row_count in rows_per_stage if row_count > 3000] == [6000]


def test_holdout_removal_scales_partitions_with_row_count(
    spark, like_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "matinee.session.task_count", lambda _, rows, **limits: rows // 1000
    )
    write_tables(tmp_path, ratings=RATINGS * 2, holdout_ratings=RATINGS[:500] * 2)
    train_df = training._read_training_ratings(spark, str(tmp_path))
    with shuffled_rows(spark) as rows_per_stage:
        assert_same_rows(train_df, RATINGS[500:])
    assert sum(rows_per_stage) == 13_000 and train_df.rdd.getNumPartitions() == 13


def test_retraining_shuffles_rating_rows_once_per_model(spark, tmp_path):
    day = datetime(2020, 1, 1)
    events = [(1, 100, 0, 4.0, False, day, day), (2, 99, 0, None, True, day, day)]
    write_tables(
        tmp_path, ratings=RATINGS, holdout_ratings=RATINGS[::61], rating_events=events
    )
    with shuffled_rows(spark) as rows_per_stage:
        assert len(training.retrain_and_promote(spark, str(tmp_path)).collect()) == 99
    assert sum(row_count > 3000 for row_count in rows_per_stage) == 2
