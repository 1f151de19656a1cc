"""Dataset profiling: summary statistics reported after a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from matinee.operators.joins import union_all
from matinee.operators.spreading import Spread

_SIZE_COLUMNS = {
    "ratings": "rating_rows",
    "movies": "movie_rows",
    "movie_tags": "tag_rows",
    "genome_scores": "genome_score_rows",
    "genome_tags": "genome_tag_rows",
}


def profile_dataset(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise row counts, users, low-activity users, orphan ratings and time range in one row."""
    ratings = tables["ratings"]
    row_counts = [
        tables[name].agg(count("*").alias(column))
        for name, column in _SIZE_COLUMNS.items()
    ]
    user_stats = (
        Spread.of(ratings, "userid")
        .apply(_count_movies_per_user, ratings.select("userid", "movieid"))
        .agg(
            count("*").alias("user_count"),
            count_if(col("movies") < 20).alias("users_under_20"),
        )
    )
    orphan_rows = F.sum(when(isnull("listed"), col("rows")))
    movie_stats = (
        ratings.groupBy("movieid")
        .agg(
            count("*").alias("rows"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
        .join(
            tables["movies"].select("movieid", lit(True).alias("listed")),
            "movieid",
            "left",
        )
        .agg(
            count("*").alias("rated_movies"),
            coalesce(orphan_rows, lit(0)).alias("orphan_rows"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )
    columns = [
        *_SIZE_COLUMNS.values(),
        *(
            "user_count",
            "rated_movies",
            "users_under_20",
            "orphan_rows",
            "first_ts",
            "last_ts",
        ),
    ]
    return union_all([*row_counts, user_stats, movie_stats]).agg(
        *[F.max(name).alias(name) for name in columns]
    )


def _count_movies_per_user(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userid").agg(count_distinct("movieid").alias("movies"))
