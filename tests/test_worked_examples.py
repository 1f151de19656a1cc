"""Check jobs against hand-computed results on small input tables."""

import math
from datetime import datetime

import pytest

from matinee.plans import evaluation, quality, reports, training
from tests.helpers import assert_same_rows, write_tables

DAY = datetime(2020, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        write_tables(tmp_path, **tables)
        return job(spark, str(tmp_path))

    return run_job


def test_primary_key_check_reports_duplicate_and_null_keys(run):
    result = run(
        quality.check_primary_keys,
        ratings=[(1, 1, 4.0, DAY), (1, 1, 4.0, DAY), (1, 2, 4.0, DAY)],
        movie_tags=[
            (1, 1, "Sad", DAY),
            (1, 1, "sad", DAY),
            (1, 1, "", DAY),
            (1, 1, None, DAY),
        ],
    )
    expected = [
        ("ratings", 1, 1, None, None, 2, False),
        ("movie_tags", 1, 1, None, None, 1, True),
    ]
    assert_same_rows(result, expected)


def test_only_required_columns_fail_on_nulls(run):
    result = run(
        quality.check_not_null,
        ratings=[(1, 1, None, DAY), (1, 2, math.nan, DAY)],
        movie_tags=[(1, 1, None, DAY), (1, 1, None, DAY), (1, 1, "null", DAY)],
    )
    expected = [
        ("ratings", "rating", 1, False, True),
        ("movie_tags", "tag", 2, True, False),
    ]
    assert_same_rows(result.filter("null_count > 0"), expected)
    assert (result.count(), result.filter("required").count()) == (16, 7)


def test_row_can_violate_both_foreign_keys(run):
    result = run(
        quality.check_foreign_keys,
        movies=[(1, "", ""), (2, "", "")],
        genome_tags=[(7, "")],
        genome_scores=[(1, 7, 0.5), (3, 8, 0.5), (None, 8, None), (1, None, 0.5)],
    )
    assert_same_rows(result, [("movieid", 3, 1), ("tagid", 8, 2)])


SCORED_TABLES = {
    "movies": [(1, "Alpha", "Drama"), (2, "Bridge", "Drama"), (3, "Comet", None)],
    "holdout_ratings": [
        (1, 1, 4.0, DAY),
        (1, 1, 4.0, DAY),
        (1, 2, 2.0, DAY),
        (1, 3, 3.0, DAY),
    ],
    "model_scores": [
        *[
            (1, movie, "collab", score)
            for movie, score in [(1, 7.0), (1, 7.0), (2, 3.1), (3, 2.9)]
        ],
        *[
            (1, movie, "content", score)
            for movie, score in [(1, 4.0), (2, math.nan), (3, 1.0)]
        ],
        (2, 1, "trial", 3.0),
    ],
}


def test_blend_is_equally_weighted_unclipped_and_drops_incomplete_rows(run):
    result = run(evaluation.blend_predictions, **SCORED_TABLES)
    assert_same_rows(result, [(DAY, 1, 1, "Alpha", "Drama", 4.0, 5.5)])


def test_rmse_counts_each_pair_once(run):
    collab_rmse = math.sqrt((9 + 1.21 + 0.01) / 3)
    content_rmse = math.sqrt((0 + 4) / 2)
    expected = [
        ("collab", 3, collab_rmse),
        ("content", 2, content_rmse),
        ("trial", 0, None),
    ]
    assert_same_rows(run(evaluation.model_rmse, **SCORED_TABLES), expected)


def test_calibration_groups_by_half_stars(run):
    result = run(evaluation.prediction_calibration, **SCORED_TABLES).filter(
        "model_name = 'collab'"
    )
    assert_same_rows(
        result, [("collab", 3.0, 2, 3.0, 2.5), ("collab", 7.0, 1, 7.0, 4.0)]
    )


def test_latest_ratings_per_user_are_assigned_to_test_set(run):
    user_ratings = [
        (1, movie, 3.0, datetime(2020, 1, 20 - movie)) for movie in range(6)
    ]
    ratings = [
        *user_ratings,
        (1, 99, 3.0, None),
        (2, 1, 3.0, DAY),
        (2, 2, 3.0, DAY),
        (2, 3, 3.0, DAY),
    ]
    result = run(training.latest_rating_split, ratings=ratings)
    assert_same_rows(
        result.filter("is_test").select("userid", "movieid"), [(1, 0), (1, 1)]
    )


def test_release_year_is_parsed_from_title_suffix(run):
    result = run(
        reports.release_year_ratings,
        movies=[
            (1, "(1984) Again (1990) ", ""),
            (2, "Bridge (1990)", ""),
            (3, "(2001) Comet", ""),
        ],
        ratings=[
            (1, 1, 5.0, DAY),
            (2, 1, 2.0, DAY),
            (3, 1, None, DAY),
            (1, 9, 1.0, DAY),
        ],
    )
    assert_same_rows(result, [(1990, 2, 2, 3.5), (None, 1, 0, None)])


def test_popularity_concentration_reports_rating_share_per_decile(run):
    result = run(
        reports.popularity_concentration,
        movies=[(movie, "", "") for movie in range(20)],
        ratings=[
            (u, m, float(m), DAY) for m, n in [(4, 5), (2, 3), (1, 2)] for u in range(n)
        ],
    )
    expected = [(1, 2, 8, 3.25, 0.8), (2, 2, 2, 1.0, 0.2), (3, 2, 0, None, 0.0)]
    assert_same_rows(result.filter("decile < 4"), expected)
