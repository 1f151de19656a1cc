"""Tests for the content-based, hybrid and bias baseline models."""

import numpy as np
import pytest
from matinee.models.genome import predict_from_profiles, build_tag_profiles
from matinee.plans import training
from matinee.sources.tables import read_table
from tests.helpers import (
    TRAINING_RATINGS_SQL,
    USABLE_RATINGS_SQL,
    assert_same_rows,
    frame,
    root_mean_square,
    sql,
)

HOLDOUT_PAIRS_SQL = "SELECT DISTINCT userid, movieid FROM holdout_ratings"


def relative_rmse(predictions, training_mean):
    """Return the model's RMSE divided by the RMSE of always predicting the training mean."""
    model_rmse = root_mean_square(predictions.prediction - predictions.rating)
    return model_rmse / root_mean_square(training_mean - predictions.rating)


def test_forest_predictions_depend_only_on_genres(spark, larger_dir):
    predictions = training.genre_forest(spark, larger_dir).toPandas()
    eligible_sql = (
        f"{HOLDOUT_PAIRS_SQL} JOIN movies USING (movieid) WHERE genres IS NOT NULL"
    )
    assert len(predictions) == len(sql(larger_dir, eligible_sql).fetchall())
    assert predictions.groupby("genres").prediction.nunique().eq(1).all()
    assert predictions.prediction.nunique() > 1
    assert (
        relative_rmse(
            predictions, sql(larger_dir, TRAINING_RATINGS_SQL).df().rating.mean()
        )
        < 1.03
    )


def test_profiles_use_max_finite_relevance_per_known_tag(spark):
    vocabulary = frame(spark, "genome_tags", [(9, "c"), (2, None), (5, "b")])
    rows = [
        (1, 9, 0.2),
        (1, 9, 0.7),
        (1, 9, np.nan),
        (1, 2, 0.1),
        (1, 4, 1.0),
        (None, 2, 1.0),
    ]
    scores = frame(
        spark, "genome_scores", [*rows, (2, 4, 1.0), (3, 5, None), (4, 5, 0.0)]
    )
    assert_same_rows(
        build_tag_profiles(scores, vocabulary), [(1, [0.1, 0, 0.7]), (4, [0, 0, 0])]
    )


def test_tag_model_outperforms_mean_baseline(spark, larger_dir):
    predictions = training.genome_content_model(spark, larger_dir).toPandas()
    assert predictions.groupby("movieid").prediction.nunique().eq(1).all()
    assert (
        relative_rmse(
            predictions, sql(larger_dir, TRAINING_RATINGS_SQL).df().rating.mean()
        )
        < 0.95
    )


def test_hybrid_predicts_every_pair_with_best_available_model(spark, awkward_dir):
    predictions = training.hybrid_cold_start(spark, awkward_dir).toPandas()
    train = sql(awkward_dir, TRAINING_RATINGS_SQL).df()
    movies_with_genres = (
        sql(awkward_dir, "SELECT movieid FROM movies WHERE genres IS NOT NULL")
        .df()
        .movieid
    )
    is_warm = predictions.userid.isin(train.userid) & predictions.movieid.isin(
        train.movieid
    )
    has_genres = predictions.movieid.isin(movies_with_genres)
    expected_basis = np.array(["mean", "genres", "als", "blend"])[
        2 * is_warm + has_genres
    ]
    assert len(predictions) == len(sql(awkward_dir, HOLDOUT_PAIRS_SQL).fetchall())
    assert (
        list(predictions.basis) == list(expected_basis)
        and len(set(expected_basis)) == 4
    )
    assert np.isfinite(predictions.prediction).all()
    assert np.allclose(
        predictions.prediction[expected_basis == "mean"], train.rating.mean()
    )


def test_biases_match_pandas_reference(spark, awkward_dir):
    ratings = sql(awkward_dir, USABLE_RATINGS_SQL).df()
    mean = float(ratings.rating.mean())
    row_biases = 0
    expected = {}
    for side in ["movie", "user"] * 10:
        residuals = (ratings.rating - mean - row_biases).groupby(ratings[f"{side}id"])
        bias = residuals.sum() / (residuals.size() + 10)
        row_biases = ratings[f"{side}id"].map(bias)
        expected[side] = [
            (side, *row, mean) for row in zip(bias.index, residuals.size(), bias)
        ]
    result = training.bias_baseline(spark, awkward_dir)
    assert_same_rows(result, expected["user"] + expected["movie"])
