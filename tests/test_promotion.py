"""Tests for model promotion: the production model changes only when a candidate outperforms it."""

import pytest
from matinee.plans.training import retrain_and_promote
from tests.helpers import collect_rows, sql, write_tables


def test_models_without_training_data_predict_null_and_are_not_promoted(
    spark, tmp_path
):
    write_tables(
        tmp_path, ratings=[(1, 2, 3.0, None)], holdout_ratings=[(1, 2, 4.0, None)]
    )
    actual = collect_rows(retrain_and_promote(spark, str(tmp_path)))
    assert actual == [(1, 2, 4.0, None, None, False, None)]
