"""Daily metrics from the event stream: genre activity, trending movies and prediction error.

The stream is deduplicated, then each batch is aggregated into counts and sums that are merged into
a stored table. Events are therefore attributed to their event date no matter how late they arrive.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    sqrt,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.evaluation.scores import deduplicate_scores
from matinee.functions.numbers import is_finite
from matinee.operators.joins import broadcast_if_small, lookup_join
from matinee.operators.ordering import top_k_per_group
from matinee.ratings import PAIR_KEY
from matinee.sources.stored import StoredTable, add_up, any_one
from matinee.streaming.runner import empty_batch, start_foreach_batch


class DailyMetricsJob(ABC):
    """Base job over deduplicated, non-withdrawn events with a finite rating and a timestamp."""

    def __init__(self, folder: str):
        self._folder = folder

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        valid_events = (
            events.filter(~col("withdrawn") & is_finite("rating") & isnotnull("ts"))
            .dropDuplicates(["event_id"])
            .withColumn("event_day", col("ts").cast("date"))
        )
        self._update(empty_batch(valid_events), 0)
        return start_foreach_batch(valid_events, self._update, self._folder, every)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the metrics as of the last committed batch."""

    @abstractmethod
    def _update(self, events: DataFrame, version: int) -> None:
        """Write `version` of the job's tables from one batch."""


class GenreActivity(DailyMetricsJob):
    """Tracks event count, mean rating and late arrivals per day and `genres` for catalogue movies."""

    def __init__(self, movies: DataFrame, folder: str):
        super().__init__(folder)
        self._genres = movies.select("movieid", "genres")
        key_cols = ["event_day", "genres"]
        self._sums = _create_small_table(
            movies.sparkSession, f"{folder}/genre_days", key_cols
        )

    def read(self) -> DataFrame:
        mean = (col("rating_sum") / col("event_count")).alias("avg_rating")
        return self._sums.read().select(
            "event_day", "genres", "event_count", mean, "late_count"
        )

    def _update(self, events: DataFrame, version: int) -> None:
        self._sums.merge(
            version,
            _aggregate_by_movie_and_day(events)
            .join(self._genres, "movieid")
            .drop("movieid"),
        )


class TrendingMovies(DailyMetricsJob):
    """Tracks the `n` most rated catalogue movies per window of `days` days, sliding by one day."""

    def __init__(self, movies: DataFrame, folder: str, days: int = 7, n: int = 10):
        super().__init__(folder)
        spark = movies.sparkSession
        self._movies = movies
        self._days = days
        self._n = n
        self._sums = StoredTable(
            spark, f"{folder}/movie_days", ["event_day", "movieid"]
        )
        self._lists = _create_small_table(
            spark, f"{folder}/top_lists", ["window_start", "pos"]
        )

    def read(self) -> DataFrame:
        return self._lists.read()

    def _update(self, events: DataFrame, version: int) -> None:
        """Recompute rankings only for windows that contain an event date from this batch."""
        if self._lists.log.has(version):
            return
        daily_stats = _aggregate_by_movie_and_day(events).join(
            self._movies, "movieid", "left_semi"
        )
        self._sums.merge(version, daily_stats.drop("late_count"))

        starts = explode(sequence(date_sub("event_day", self._days - 1), "event_day"))
        affected_windows = broadcast_if_small(
            events.select(starts.alias("window_start")).distinct()
        )
        days = explode(
            sequence("window_start", date_add("window_start", self._days - 1))
        )
        windowed_stats = (
            self._sums.lookup(affected_windows.select(days.alias("event_day")), version)
            .select(
                starts.alias("window_start"), "movieid", "event_count", "rating_sum"
            )
            .join(affected_windows, "window_start", "left_semi")
        )
        totals = add_up(windowed_stats, ["window_start", "movieid"])
        rankings = top_k_per_group(
            totals, ["window_start"], [desc("event_count"), "movieid"], self._n
        ).select(
            "window_start",
            "pos",
            "movieid",
            "event_count",
            (col("rating_sum") / col("event_count")).alias("avg_rating"),
        )
        if version:
            unchanged = self._lists.read(version - 1).join(
                affected_windows, "window_start", "left_anti"
            )
            rankings = rankings.unionByName(unchanged)
        self._lists.replace(version, rankings)


class PredictionError(DailyMetricsJob):
    """Tracks each model's daily RMSE and MAE over events for the pairs it has scored.

    The first run stores `scores` by user, so each batch reads only the scores for its own users.
    """

    def __init__(self, scores: DataFrame, folder: str):
        super().__init__(folder)
        spark = scores.sparkSession
        self._first_scores = scores
        self._scores = StoredTable(
            spark, f"{folder}/scores", [*PAIR_KEY, "model_name"], any_one
        )
        self._sums = _create_small_table(
            spark, f"{folder}/model_days", ["model_name", "event_day"]
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._scores.log.has(0):
            self.replace_scores(self._first_scores)
        return super().start(events, every)

    def replace_scores(self, scores: DataFrame) -> None:
        """Replace the scores used to evaluate subsequent batches."""
        valid_scores = deduplicate_scores(scores.filter(is_finite("prediction")))
        self._scores.replace(
            self._scores.log.next_version(), valid_scores, scores.count()
        )

    def read(self) -> DataFrame:
        count = col("event_count")
        return self._sums.read().select(
            "model_name",
            "event_day",
            count,
            sqrt(col("squared") / count).alias("rmse"),
            (col("absolute") / count).alias("mae"),
        )

    def _update(self, events: DataFrame, version: int) -> None:
        if self._sums.log.has(version):
            return
        error = col("prediction") - col("rating")
        errors = lookup_join(
            events, self._scores.lookup(events.select(PAIR_KEY)), PAIR_KEY
        ).select(
            "model_name",
            "event_day",
            lit(1).alias("event_count"),
            (error * error).alias("squared"),
            F.abs(error).alias("absolute"),
        )
        self._sums.merge(version, errors)


def _create_small_table(
    spark: SparkSession, path: str, key_cols: Sequence[str]
) -> StoredTable:
    """Create a single-bucket table that is fully rewritten on every batch.

    Intended for aggregates with only a few rows per day, regardless of event volume.
    """
    return StoredTable(spark, path, key_cols, max_changes=0, buckets=1)


def _aggregate_by_movie_and_day(events: DataFrame) -> DataFrame:
    return events.groupBy("event_day", "movieid").agg(
        F.count("*").alias("event_count"),
        F.sum("rating").alias("rating_sum"),
        count_if(col("received_at").cast("date") > col("event_day")).alias(
            "late_count"
        ),
    )
