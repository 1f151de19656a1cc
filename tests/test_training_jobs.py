"""Check the sampling and training jobs using their production settings."""

import math

import numpy as np
import pandas as pd
from matinee.plans import training
from matinee.ratings import PAIR_KEY
from tests.helpers import assert_same_rows, root_mean_square, collect_rows, sql


def assert_about_30_percent(is_test):
    assert abs(is_test.sum() - 0.3 * len(is_test)) <= 5 * math.sqrt(0.21 * len(is_test))


def assert_warm_test_rows_beat_the_mean(pdf, is_complete=True):
    train_pdf = pdf[~pdf.is_test]
    is_warm = (
        pdf.is_test
        & pdf.userid.isin(train_pdf.userid)
        & pdf.movieid.isin(train_pdf.movieid)
    )
    assert_about_30_percent(pdf.is_test)
    assert (np.isfinite(pdf.prediction) == (is_warm & is_complete)).all()
    scored_pdf = pdf.dropna(subset="prediction")
    rmse = root_mean_square(scored_pdf.prediction - scored_pdf.rating)
    assert rmse < root_mean_square(train_pdf.rating.mean() - scored_pdf.rating)


def test_samples_approximate_target_size_and_are_deterministic(spark, data_dir):
    samples_df = training.sample_to_size(spark, data_dir)
    full_df = samples_df.where("target_size = 100000").drop("target_size")
    small_df = samples_df.where("target_size = 1000").drop("target_size")
    assert_same_rows(full_df, sql(data_dir, "FROM ratings").fetchall())
    assert (
        abs(small_df.count() - 1000) <= 5 * math.sqrt(1000)
        and small_df.exceptAll(full_df).isEmpty()
    )
    assert_same_rows(training.sample_to_size(spark, data_dir), collect_rows(samples_df))


def test_split_preserves_all_pairs_without_user_or_movie_bias(spark, data_dir):
    split_df = training.train_test_split(spark, data_dir)
    distinct_ratings = sql(data_dir, "SELECT DISTINCT * FROM ratings").fetchall()
    assert_same_rows(split_df.drop("is_test"), distinct_ratings)
    pdf = split_df.toPandas()
    assert_about_30_percent(pdf.is_test)
    for key_column in PAIR_KEY:
        assert_about_30_percent(
            pdf.is_test[pdf[key_column] == pdf[key_column].mode()[0]]
        )
