"""Tests that per-rating replication stays bounded as the input grows. All ratings are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matinee.models import neighbours
from matinee.operators import arrays, pairs
from matinee.session import MAX_GROUP_ROWS_KEY, session_settings
from tests.helpers import (
    assert_same_rows,
    generate_ratings,
    collect_rows,
    shuffled_rows,
)


def test_item_list_fan_out_stays_bounded_as_pair_count_grows(spark, monkeypatch):
    ratings = generate_ratings(spark, users=20, each=100, movies=1000)
    df = ratings.selectExpr(
        "userid", "movieid AS place", "rating AS value", "2 AS needed"
    )
    expected = collect_rows(pairs.aggregate_item_pairs(df))
    monkeypatch.setattr(pairs, "_PAIRS_PER_TASK", 300)
    result = pairs.aggregate_item_pairs(df)
    assert result.rdd.getNumPartitions() < 64 + spark.sparkContext.defaultParallelism
    assert_same_rows(result, expected)


def test_task_count_scales_to_respect_entries_per_task_limit(spark):
    """Ten billion two-item lists each send a total of three entries to the receiving tasks."""
    num_tasks = pairs._receiver_count(spark, np.array([2.0]), np.array([1e10]))
    assert 0.5 < 3e10 / num_tasks / pairs._ENTRIES_PER_TASK <= 1.001


def test_pair_aggregates_are_complete_when_item_users_span_batches(monkeypatch):
    monkeypatch.setattr(pairs, "_PAIRS_AT_ONCE", 20)
    rng = np.random.default_rng(0)
    rated = rng.random((120, 12)) < 0.5
    values = rng.normal(size=(120, 12))
    values[rng.random(values.shape) < 0.1] = np.nan
    messages = []
    for start in (0, 100):
        users, items = np.nonzero(rated[start : start + 100])
        columns = [
            users,
            items.astype(np.int32),
            values[start + users, items],
            0 * items + 25,
        ]
        batch = pa.record_batch(columns, ["userid", "place", "value", "needed"])
        messages += [
            arrays.unpack(out_batch["lists"][0])
            for out_batch in pairs._send([batch], 1, False)
        ]
    actual = pa.Table.from_batches(
        pairs._sums(pairs._concat_messages(messages))
    ).to_pylist()

    expected = []
    for a, b in combinations(range(12), 2):
        products = (values[:, a] * values[:, b])[rated[:, a] & rated[:, b]]
        if (users := np.isfinite(products).sum()) >= 25:
            expected.append((a, b, users, pytest.approx(np.nansum(products))))
    assert (
        0 < len(expected) < 66 and [tuple(row.values()) for row in actual] == expected
    )


def test_movie_pairs_are_shuffled_once_when_catalogue_is_too_large_to_broadcast(
    spark, monkeypatch
):
    """All 4,950 pairs of the 100 movies have enough common users to be neighbour candidates."""
    ratings = generate_ratings(spark, users=8, each=100, movies=100)
    expected = collect_rows(neighbours.find_similar_movies(ratings, k=1))
    monkeypatch.setattr(neighbours, "tasks_for", lambda _, rows: 3)
    settings = {MAX_GROUP_ROWS_KEY: "70", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings), shuffled_rows(spark) as rows_per_stage:
        assert_same_rows(neighbours.find_similar_movies(ratings, k=1), expected)
    assert sum(count for count in rows_per_stage if count > 2000) <= 4950
