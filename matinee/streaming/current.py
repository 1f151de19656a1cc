"""Incrementally maintain current ratings and the per-movie report from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.numbers import is_finite
from matinee.ingest.upsert import (
    current_ratings,
    event_versions,
    latest_version,
    loaded_versions,
    rating_table,
)
from matinee.ratings import PAIR_KEY
from matinee.sources.stored import StoredTable, add_up, any_one, newest
from matinee.streaming.runner import empty_batch, start_foreach_batch
from matinee.workspace import materialize

_TYPICAL_DISTINCT_RATINGS = 10


class CurrentRatings:
    """Maintains the current rating per (user, movie) pair in an initially empty table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = rating_table(spark, f"{folder}/ratings")
        self._untimed = StoredTable(
            spark, f"{folder}/quarantine", ["event_id"], any_one
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts each batch and quarantines events with a null timestamp."""
        self._update(empty_batch(events), 0)
        return start_foreach_batch(events, self._update, self._folder, every)

    def read(self) -> DataFrame:
        """Return the latest event for each pair, excluding withdrawn ratings."""
        return current_ratings(self._table.read()).drop("outcome")

    def quarantine(self) -> DataFrame:
        """Return the events with a null timestamp, deduplicated by `event_id`."""
        return self._untimed.read()

    def _update(self, events: DataFrame, version: int) -> None:
        self._untimed.merge(version, events.filter(isnull("ts")))
        self._table.merge(version, event_versions(events))


class MovieReport:
    """Maintains each catalogue movie's rating count and mean across inserts, updates and deletes.

    The report is derived from counts per (movie, rating value). Each batch decrements the counts for
    the affected pairs' old values and increments them for the new ones, so retractions accumulate no
    floating-point error. Only report rows for movies in the batch are recomputed and written.
    """

    _VALUE = ("movieid", "rating")

    def __init__(self, movies: DataFrame, folder: str):
        spark = movies.sparkSession
        self._movies, self._folder = movies, folder
        self._ratings = rating_table(spark, f"{folder}/ratings")
        self._counts = StoredTable(
            spark, f"{folder}/value_counts", self._VALUE, max_changes=1
        )
        self._report = StoredTable(spark, f"{folder}/report", ["movieid"], newest)

    def start(
        self, ratings: DataFrame, events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Bootstrap from `ratings` if not yet initialized, then refresh after each batch."""
        if not self._report.log.has(0):
            movie_count = self._movies.count()
            self._ratings.replace(0, loaded_versions(ratings), ratings.count())
            counts = add_up(_to_count_deltas(self._ratings.read(0), +1), self._VALUE)
            self._counts.replace(0, counts, _TYPICAL_DISTINCT_RATINGS * movie_count)
            self._report.replace(
                0, self._report_rows(self._counts.read(0), 0), movie_count
            )
        return start_foreach_batch(events, self._update, self._folder, every)

    def read(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self._report.read().filter(col("rating_count") > 0).drop("refreshed_in")

    def _update(self, events: DataFrame, version: int) -> None:
        if self._report.log.has(version):
            return
        changes = event_versions(events)
        before = materialize(
            self._ratings.lookup(changes.select(PAIR_KEY), version - 1)
        )
        after = latest_version(before.unionByName(changes))
        self._counts.merge(
            version, _to_count_deltas(after, +1).union(_to_count_deltas(before, -1))
        )
        self._ratings.merge(version, changes)
        counts = self._counts.lookup(changes.select("movieid"), version)
        self._report.merge(version, self._report_rows(counts, version))

    def _report_rows(self, counts: DataFrame, version: int) -> DataFrame:
        """Aggregate rating value counts into one report row per movie.

        A movie with no ratings left gets a zero-count tombstone that supersedes its previous row.
        """
        frequency = col("copies")
        movie_stats = counts.groupBy("movieid").agg(
            F.sum(frequency).alias("rating_count"),
            try_divide(F.sum(frequency * col("rating")), F.sum(frequency)).alias(
                "avg_rating"
            ),
        )
        return movie_stats.join(self._movies, "movieid").select(
            "movieid",
            "title",
            "rating_count",
            "avg_rating",
            lit(version).alias("refreshed_in"),
        )


def _to_count_deltas(latest_df: DataFrame, sign: int) -> DataFrame:
    valid_ratings = current_ratings(latest_df).filter(is_finite("rating"))
    return valid_ratings.select(
        "movieid", "rating", lit(sign).cast("bigint").alias("copies")
    )
