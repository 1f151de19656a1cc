"""Check that streams give the same result after failures, restarts and late or duplicate events."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from matinee.plans.registry import discover_jobs
from matinee.plans.sql import load_sql_statements
from matinee.sources.tables import SCHEMAS, read_table
from matinee.streaming.current import CurrentRatings
from matinee.streaming.daily import TrendingMovies
from matinee.streaming.runner import await_queries, read_parquet_stream, replay_table
from matinee.workspace import get_checkpoint_dir
from tests.helpers import make_arrow_table, assert_same_rows, frame, sql, write_tables

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends events to the source directory and returns the stream.

    Each event is an (event_id, userid, movieid, rating, day) tuple.
    """
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def append_events(*events):
        rows = [
            (*event, event[3] is None, datetime(2025, 1, day), datetime(2025, 2, 1))
            for *event, day in events
        ]
        filename = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(SCHEMAS["rating_events"], rows), tmp_path / filename
        )
        (tmp_path / filename).rename(source_dir / filename)
        return read_parquet_stream(spark, str(source_dir), "rating_events")

    return append_events


def test_backfill_limits_batch_size_and_quarantines_each_event_once(spark, tmp_path):
    events = [(n % 5, 1, 1, 3.0, False, None, datetime(2025, 1, 1)) for n in range(20)]
    write_tables(tmp_path, rating_events=events)
    job = CurrentRatings(spark, f"{tmp_path}/job")
    with replay_table(
        spark, tmp_path, "rating_events", f"{tmp_path}/job", batch_rows=4
    ) as stream:
        await_queries(query := job.start(stream))
    assert [batch.numInputRows for batch in query.recentProgress] == [4] * 5
    assert_same_rows(job.quarantine(), events[:5])


def test_late_events_rerank_past_windows_and_duplicates_are_ignored(
    spark, feed, tmp_path
):
    movies_df = frame(spark, "movies", [(1, "", ""), (2, "", "")])
    job = TrendingMovies(movies_df, str(tmp_path / "job"), days=2, n=1)
    await_queries(job.start(feed((1, 1, 1, 4.0, 5), (2, 1, 1, 4.0, 20))))
    await_queries(
        job.start(feed((1, 1, 1, 4.0, 5), (3, 1, 2, 1.0, 6), (4, 2, 2, 2.0, 6)))
    )
    actual = {
        row.window_start.day: (row.movieid, row.event_count)
        for row in job.read().collect()
    }
    assert actual == {4: (1, 1), 5: (2, 2), 6: (2, 2), 19: (1, 1), 20: (1, 1)}


def test_running_stream_stays_correct_and_cleans_up_temp_dirs(spark, feed, tmp_path):
    def list_temp_dirs():
        checkpoint_dir = Path(get_checkpoint_dir(spark))
        return {
            *checkpoint_dir.glob("*/rdd-*"),
            *checkpoint_dir.glob("matinee-scratch-*"),
        }

    job = CurrentRatings(spark, f"{tmp_path}/job")
    initial_temp_dirs = list_temp_dirs()
    query = job.start(feed((0, 1, 1, None, 25)), every="0 seconds")
    try:
        for day in range(1, 21):
            query.processAllAvailable()
            assert list_temp_dirs() <= initial_temp_dirs
            # The delete for user 1, movie 1 is newer than these events, so they must not undo it.
            feed((day, 1, 1, 3.0, day), (100 + day, 2, 2, day / 2, day))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [(2, 2, 120, 10.0, datetime(2025, 1, 20))])
