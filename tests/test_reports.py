import pytest
from matinee.plans import exploration
from tests.helpers import assert_same_rows, frame, collect_rows, sql, write_tables


@pytest.fixture
def tables(spark):
    movies = [
        (1, "Alpha (1990)", "Comedy|Drama"),
        (2, "Bridge, The (1991)", "Comedy|Drama"),
        (3, "Comet (1992)", "Comedy"),
        (4, "Dune Road (1993)", "Drama"),
    ]
    ratings_by_movie = {
        1: [5.0, 4.0, 3.0],
        2: [2.0, None],
        3: [4.0, 4.0],
        9: [5.0, 5.0],
    }
    ratings = [
        (u, m, value, None)
        for m, values in ratings_by_movie.items()
        for u, value in enumerate(values)
    ]
    return frame(spark, "ratings", ratings), frame(spark, "movies", movies)


def test_audience_estimates_are_close_to_exact_counts(spark, larger_dir, awkward_dir):
    exact_counts_sql = """
        WITH named AS (
            SELECT DISTINCT movieid, trim(unnest(string_split(genres, '|')), ' ') AS genre
            FROM movies
        ), rows AS (FROM ratings JOIN named USING (movieid) WHERE isfinite(rating) AND genre <> '')
        SELECT genre, year(ts), count(*), count(DISTINCT userid) FROM rows
        WHERE ts IS NOT NULL GROUP BY ALL
        UNION ALL SELECT genre, NULL, count(*), count(DISTINCT userid) FROM rows GROUP BY genre"""
    for folder in (larger_dir, awkward_dir):
        expected = {row[:3]: row[3] for row in sql(folder, exact_counts_sql).fetchall()}
        estimates = collect_rows(exploration.approx_genre_audience(spark, folder))
        assert {row[:3]: row[3] for row in estimates} == pytest.approx(
            expected, rel=0.03
        )


def test_connected_components_distinguish_users_and_movies_with_same_id(
    spark, tmp_path
):
    edges = [(1, 10), (1, 11), (2, 11), (2, 12), (2, 12), (10, 1), (11, 1), (2**40, -7)]
    invalid_ratings = [(1, 1, None, None), (50, 50, float("nan"), None)]
    write_tables(
        tmp_path, ratings=[(*edge, 3.0, None) for edge in edges] + invalid_ratings
    )
    components_df = exploration.rating_graph_components(spark, str(tmp_path))
    assert_same_rows(components_df, [(10, 2, 3, 4), (1, 2, 1, 2), (-7, 1, 1, 1)])
