"""Check association rules against brute force, and user segments against their definition."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from matinee.models import segments
from matinee.models.rules import mine_association_rules
from tests.helpers import USABLE_RATINGS_SQL, assert_same_rows, frame, sql

LIKES_SQL = f"FROM ({USABLE_RATINGS_SQL}) JOIN movies USING (movieid) WHERE rating >= 4"


def brute_force_rules(likes, min_users):
    users_by_movie = defaultdict(set)
    for user, movie in likes:
        users_by_movie[movie].add(user)
    all_users = {user for user, _ in likes}
    itemsets = {(): all_users}
    for movie in sorted(users_by_movie):
        candidates = {
            (*movies, movie): users & users_by_movie[movie]
            for movies, users in itemsets.items()
        }
        itemsets |= {
            movies: users
            for movies, users in candidates.items()
            if len(users) >= min_users
        }
    for movies, users in itemsets.items():
        for movie in movies:
            antecedent = tuple(other for other in movies if other != movie)
            if (
                antecedent
                and (confidence := len(users) / len(itemsets[antecedent])) >= 0.5
            ):
                lift = confidence * len(all_users) / len(users_by_movie[movie])
                yield list(antecedent), movie, len(users), confidence, lift


def test_users_who_like_every_movie_add_support_without_generating_itemsets(
    spark, like_a_cluster
):
    likes = [(user, movie) for user in (1, 2**40) for movie in range(5000)]
    likes += [(3, 7), (3, 10), (3, 11), (4, 7), (4, 10), (5, 99)]
    rules_df = mine_association_rules(
        frame(spark, "userid bigint, movieid bigint", likes), min_users=3
    )
    assert_same_rows(rules_df, list(brute_force_rules(likes, 3)))


def test_empty_segments_are_filled_after_clustering(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_cluster", lambda df, *_: df.withColumn("segment", lit(0))
    )
    profiles_df = spark.range(4).select("id", array(F.pow(10, "id")).alias("profile"))
    assignments = segments.segment_users(profiles_df, 3).orderBy("id").collect()
    assert [row.segment for row in assignments] == [0, 0, 2, 1]
