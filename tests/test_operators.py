import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, spark_partition_id

from matinee.operators.components import aggregate_components
from matinee.operators.joins import broadcast_if_small, lookup_join, filter_by_keys
from matinee.operators.labels import collect_distinct_labels
from matinee.operators.ordering import (
    add_sorted_row_numbers,
    add_running_totals,
    top_k_per_group,
)
from matinee.operators.sampling import assign_folds, mark_test_rows, sample_to_size
from matinee.operators.summary import describe
from matinee.plans.reports import ratings_with_movies
from matinee.session import SKEW_JOIN_SETTINGS, session_settings
from tests.helpers import assert_same_rows, get_final_plan, frame, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, how):
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id % 999) key", "id"
        )
        lookup_df = (
            facts_df.where("key < 500").groupBy("key").agg(F.max("id").alias("last"))
        )
        joined_df = lookup_join(facts_df, lookup_df, "key", how)
        assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum())


def test_skew_join_config_is_set_by_jobs_but_not_by_lookup_join(spark, data_dir):
    (setting,), session = SKEW_JOIN_SETTINGS, spark.newSession()
    session.conf.unset(setting)
    lookup_join(session.range(3), session.range(3), "id")
    assert session.conf.get(setting) == "false"
    ratings_with_movies(session, data_dir)
    assert session.conf.get(setting) == "true"


def test_only_small_tables_are_broadcast(spark, like_a_cluster):
    facts_df = spark.range(100)
    assert "Broadcast" in get_final_plan(
        facts_df.join(broadcast_if_small(spark.range(10), 10), "id")
    )
    assert "Broadcast" not in get_final_plan(
        facts_df.join(broadcast_if_small(spark.range(11), 10), "id")
    )


def test_filter_by_keys_does_not_shuffle_table(spark, like_a_cluster):
    result = filter_by_keys(spark.range(100), spark.range(6).selectExpr("id % 3 AS id"))
    assert "Exchange hashpartitioning" not in get_final_plan(result)
    assert_same_rows(result, [(0,), (1,), (2,)])


def test_running_totals_within_and_across_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 1, i % 40]), rng.choice([None, 1.0, 2.0]), i)
        for i in range(600)
    ]
    expected, count, total = [], Counter(), Counter()
    for group, score, i in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        count[group] += 1
        total[group] += i
        expected.append((group, score, i, count[group], total[group]))
    result = add_running_totals(
        frame(spark, "g int, score double, i bigint", rows),
        ["g"],
        [desc_nulls_last("score"), "i"],
        {"pos": lit(1), "total": col("i")},
    )
    assert_same_rows(result, expected)


def test_running_totals_split_skewed_group_across_partitions(spark, like_a_cluster):
    df = spark.range(1000).withColumn("g", col("id") * 0)
    ranked_df = add_running_totals(df, ["g"], ["id"], {"pos": lit(1)})
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            ranked_df.select(spark_partition_id(), "pos")
        )
    )
    assert max(partition_sizes.values()) < 600


def test_top_k_limit_is_applied_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("g", col("id") % 2)
    plan = get_final_plan(top_k_per_group(df, ["g"], [desc("id")], 3))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_top_k_above_limit_pushdown_threshold(spark, like_a_cluster):
    df = spark.range(3000).withColumn("g", col("id") % 2)
    result = top_k_per_group(df, ["g"], ["id"], 1200)
    assert_same_rows(result, [(i, i % 2, i // 2 + 1) for i in range(2400)])


def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    result = add_sorted_row_numbers(
        spark.range(0, 500, 1, 7), [desc("id")], "pos", start=0
    )
    assert_same_rows(result, [(i, 499 - i) for i in range(500)])


def test_exceeding_label_limit_raises_instead_of_truncating(spark):
    assert collect_distinct_labels(spark.range(3), "id", limit=3) == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3"):
        collect_distinct_labels(spark.range(4), "id", limit=3)


def test_quartiles_are_interpolated(spark):
    rows = [(1.0, 7, None, "a"), (2.0, None, None, "b"), (3.0, None, None, "c")]
    rows += [(value, None, math.nan, "d") for value in (10.0, math.nan, math.inf, None)]
    df = frame(spark, "x double, single int, none double, text string", rows)
    assert_same_rows(
        describe({"t": df}),
        [
            ("t", "x", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
            ("t", "single", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("t", "none", 0, *[None] * 7),
        ],
    )


@pytest.mark.parametrize("size", [1000, 20_002])
def test_bracketed_quartiles_are_exact(spark, like_a_cluster, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "spread": rng.lognormal(0, 3, size),
            "mostly_equal": np.where(
                rng.random(size) < 0.6, 1.0, rng.normal(size=size)
            ),
            "two_halves": np.arange(size) // (size // 2) * 1e6 + np.arange(size),
            "with_gaps": np.where(
                rng.random(size) < 0.2, np.nan, rng.integers(0, 4, size)
            ),
        }
    )
    expected = [
        ("t", name, *map(float, stats)) for name, stats in pdf.describe().items()
    ]
    assert_same_rows(
        describe({"t": spark.createDataFrame(pdf).repartition(5)}), expected
    )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(400)] + [(1000, 1001 + i) for i in range(300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    members = {node: {node} for edge in [*edges, (-5, -5)] for node in edge}
    for a, b in edges:
        merged = members[a] | members[b]
        members.update(dict.fromkeys(merged, merged))

    result = aggregate_components(
        frame(
            spark,
            "node bigint, lowest bigint, size bigint",
            [(n, n, 1) for n in members],
        ),
        frame(spark, "node bigint, other bigint", edges),
        [F.min("lowest").alias("lowest"), F.sum("size").alias("size")],
    )
    assert_same_rows(
        result, list({(min(group), len(group)) for group in members.values()})
    )


def test_sample_size_approximates_requested_size(spark):
    df = spark.range(50_000)
    sample = collect_rows(sample_to_size(df, 1000))
    assert abs(len(sample) - 1000) < 5 * math.sqrt(1000)
    assert sample == collect_rows(sample_to_size(df, 1000))
    assert sample_to_size(df, 50_000).count() == 50_000
    assert sample_to_size(df.limit(0), 10).count() == 0


def test_split_and_folds_are_balanced_independent_and_deterministic(spark):
    key_cols = ["userid", "movieid"]
    df = spark.range(40_000).selectExpr("id % 2 AS userid", "id div 2 AS movieid")
    assignments = collect_rows(assign_folds(mark_test_rows(df, key_cols), key_cols, 4))

    flags_by_user_fold = defaultdict(list)
    for user, _, is_test, fold in assignments:
        flags_by_user_fold[user, fold].append(is_test)
    assert len(flags_by_user_fold) == 8
    for flags in flags_by_user_fold.values():
        assert abs(len(flags) - 5000) < 5 * math.sqrt(20_000 * 0.25 * 0.75)
        assert abs(sum(flags) - 0.3 * len(flags)) < 5 * math.sqrt(0.21 * len(flags))
    assert set(collect_rows(mark_test_rows(df.repartition(3), key_cols))) == {
        row[:3] for row in assignments
    }
