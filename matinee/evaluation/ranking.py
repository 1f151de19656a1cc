"""Ranking metrics: precision, recall, average precision and NDCG.

Metrics are averaged over all users in the ground truth. Users that a model did not score count as
0, and users that appear only in the scores are ignored. A judged row is a row of `scores` that has
a finite ground-truth rating.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from matinee.evaluation.scores import (
    ranking_order,
    join_ground_truth,
    add_missing_models,
)
from matinee.functions.gains import exponential_gain, linear_gain
from matinee.operators.joins import lookup_join
from matinee.operators.labels import collect_distinct_labels, explode_labels
from matinee.operators.ordering import add_running_totals, top_k_per_group
from matinee.ratings import PAIR_KEY
from matinee.workspace import materialize

DEFAULT_K = 3
LIST_KEY = ["model_name", "userid"]


def get_top_k(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the `k` highest-scored movies per model and user."""
    top_scores = top_k_per_group(scores, LIST_KEY, ranking_order(), k)
    return top_scores.select(*LIST_KEY, "pos", "movieid", "prediction")


def compute_precision_recall(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Return cumulative hits, precision, recall and recall increment at each rank of each list."""
    hits = col("hits")
    truth_count = col("truth_count")
    return lookup_join(
        _compute_cumulative_hits(scores, truth), _count_truth_per_user(truth), "userid"
    ).select(
        *LIST_KEY,
        "pos",
        "movieid",
        "is_hit",
        "hits",
        (hits / col("pos")).alias("precision_at"),
        (hits / truth_count).alias("recall_at"),
        (col("is_hit").cast("int") / truth_count).alias("recall_step"),
    )


def average_precision_by_user(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the average precision for each model and ground-truth user.

    `ap_standard` divides the sum of the precision at each hit by the number of ground-truth movies.
    `ap` divides by that number twice, which favours users with few ratings. It is provided for
    comparability with results computed that way.
    """
    model_users = _expand_by_model(_count_truth_per_user(truth), scores)
    precision_sums = model_users.join(
        _sum_precision_at_hits(scores, truth), LIST_KEY, "left"
    )
    return precision_sums.fillna(0, ["hits", "precision_sum"]).select(
        *LIST_KEY, "truth_count", "hits", *_average_precision_columns()
    )


def average_precision_by_model(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Return both variants of mean average precision (mAP) for each model."""
    ap_sums = (
        _sum_precision_at_hits(scores, truth)
        .join(_count_truth_per_user(truth), "userid")
        .select("model_name", *_average_precision_columns())
        .groupBy("model_name")
        .agg(F.sum("ap").alias("ap"), F.sum("ap_standard").alias("ap_standard"))
    )
    return _with_user_count(add_missing_models(ap_sums, scores), truth).select(
        "model_name",
        "user_count",
        _mean_per_user("ap").alias("mean_ap"),
        _mean_per_user("ap_standard").alias("mean_ap_standard"),
    )


def compute_metrics_at_k(
    scores: DataFrame, truth: DataFrame, cutoffs: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Return each model's precision, recall, hit rate and mean reciprocal rank at each cutoff `k`."""
    hits, k = col("hits"), col("k")
    metric_exprs = {
        "precision_at_k": hits / k,
        "recall_at_k": hits / col("truth_count"),
        "hit_rate": lit(1.0),
        "reciprocal_rank": 1 / col("first_hit"),
    }
    metric_sums = (
        get_top_k(scores, max(cutoffs))
        .join(_distinct_truth_pairs(truth), PAIR_KEY)
        .withColumn("k", explode_labels(cutoffs, "int"))
        .filter(col("pos") <= k)
        .groupBy(*LIST_KEY, "k")
        .agg(count("*").alias("hits"), F.min("pos").alias("first_hit"))
        .join(_count_truth_per_user(truth), "userid")
        .groupBy("model_name", "k")
        .agg(*[F.sum(expr).alias(name) for name, expr in metric_exprs.items()])
    )
    model_cutoffs = (
        scores.select("model_name")
        .distinct()
        .withColumn("k", explode_labels(cutoffs, "int"))
    )
    return _with_user_count(
        model_cutoffs.join(metric_sums, ["model_name", "k"], "left"), truth
    ).select(
        "model_name", "k", *[_mean_per_user(name).alias(name) for name in metric_exprs]
    )


def rank_judged_rows(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Return each judged row's predicted and ideal (true rating) ranks, with the gain at each."""
    judged_rows = materialize(join_ground_truth(scores, truth))
    judged_rows = add_running_totals(
        judged_rows, LIST_KEY, ranking_order(), {"pos": lit(1)}
    )
    judged_rows = add_running_totals(
        judged_rows, LIST_KEY, [desc("rating"), "movieid"], {"ideal_pos": lit(1)}
    )
    return judged_rows.select(
        *LIST_KEY,
        "movieid",
        "rating",
        "pos",
        "ideal_pos",
        exponential_gain(col("rating"), col("pos")).alias("gain"),
        exponential_gain(col("rating"), col("ideal_pos")).alias("ideal_gain"),
    )


def compute_ndcg(
    judged_rows: DataFrame,
    group_cols: Sequence[str],
    k: int = DEFAULT_K,
    gain: Callable[[Column, Column], Column] = exponential_gain,
) -> DataFrame:
    """Compute `dcg`, `idcg` and `ndcg` at `k` for each ranked list identified by `group_cols`.

    The ideal ranking uses the same rows, so unscored movies carry no penalty. `ndcg` is 0 unless
    `idcg` is positive, and `can_differ` flags lists with more than one row. The predicted and ideal
    rankings share one top-k step, so only the top rows of a long list are shuffled.
    """
    is_ideal, pos = col("is_ideal"), col("pos")
    rankings = judged_rows.withColumn(
        "is_ideal", explode_labels([False, True], "boolean")
    ).withColumn(
        "prediction", when(is_ideal, col("rating")).otherwise(col("prediction"))
    )
    gain_at_k = when(pos <= k, gain(col("rating"), pos))
    ndcg = when(col("idcg") > 0, col("dcg") / col("idcg")).otherwise(0.0)
    return (
        top_k_per_group(rankings, [*group_cols, "is_ideal"], ranking_order(), max(k, 2))
        .groupBy(*group_cols)
        .agg(
            F.sum(when(~is_ideal, gain_at_k)).alias("dcg"),
            F.sum(when(is_ideal, gain_at_k)).alias("idcg"),
            (F.max(pos) > 1).alias("can_differ"),
        )
        .withColumn("ndcg", ndcg)
    )


def ndcg_by_user(scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return DCG, ideal DCG and NDCG at `k` for each model and ground-truth user."""
    model_users = _expand_by_model(truth.select("userid").distinct(), scores)
    metrics = model_users.join(
        compute_ndcg(join_ground_truth(scores, truth), LIST_KEY, k), LIST_KEY, "left"
    )
    return metrics.select(
        *LIST_KEY,
        *[_null_to_zero(name).alias(name) for name in ("dcg", "idcg", "ndcg")],
    )


def ndcg_by_model(scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each model's mean NDCG at `k` over all users and over users with multiple judged rows.

    A single-row list is always in ideal order, so the all-user mean is inflated on sparse test sets.
    """
    ndcg_stats = (
        compute_ndcg(join_ground_truth(scores, truth), LIST_KEY, k)
        .groupBy("model_name")
        .agg(
            F.sum("ndcg").alias("ndcg"),
            count_if("can_differ").alias("ranked_users"),
            avg(when(col("can_differ"), col("ndcg"))).alias("ranked_ndcg"),
        )
    )
    return _with_user_count(add_missing_models(ndcg_stats, scores), truth).select(
        "model_name",
        "user_count",
        _mean_per_user("ndcg").alias("mean_ndcg"),
        _null_to_zero("ranked_users").alias("ranked_users"),
        "ranked_ndcg",
    )


def linear_ndcg_by_user(
    scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return DCG and NDCG at `k` using linear gain, for lists with at least one judged row."""
    return compute_ndcg(
        join_ground_truth(scores, truth), LIST_KEY, k, linear_gain
    ).select(
        *LIST_KEY,
        col("dcg").alias("linear_dcg"),
        _null_to_zero(try_divide("dcg", "idcg")).alias("linear_ndcg"),
    )


def evaluate_ranking(
    scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return both mAP variants and the mean NDCG at `k`, with one row per model."""
    ndcg = ndcg_by_model(scores, truth, k).select("model_name", "mean_ndcg")
    return average_precision_by_model(scores, truth).join(ndcg, "model_name")


def _distinct_truth_pairs(truth: DataFrame) -> DataFrame:
    return truth.select(PAIR_KEY).distinct()


def _count_truth_per_user(truth: DataFrame) -> DataFrame:
    return (
        _distinct_truth_pairs(truth)
        .groupBy("userid")
        .agg(count("*").alias("truth_count"))
    )


def _compute_cumulative_hits(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Add each row's rank and cumulative hit count.

    A movie is a hit if it is in the user's ground truth, regardless of its rating.
    """
    flagged = scores.join(
        _distinct_truth_pairs(truth).withColumn("is_hit", lit(True)), PAIR_KEY, "left"
    )
    flagged = materialize(flagged.fillna(False, ["is_hit"]))
    increments = {"pos": lit(1), "hits": col("is_hit").cast("int")}
    return add_running_totals(flagged, LIST_KEY, ranking_order(), increments)


def _sum_precision_at_hits(scores: DataFrame, truth: DataFrame) -> DataFrame:
    return (
        _compute_cumulative_hits(scores, truth)
        .filter("is_hit")
        .groupBy(LIST_KEY)
        .agg(
            count("*").alias("hits"),
            F.sum(col("hits") / col("pos")).alias("precision_sum"),
        )
    )


def _average_precision_columns() -> list[Column]:
    ap_standard = col("precision_sum") / col("truth_count")
    return [
        (ap_standard / col("truth_count")).alias("ap"),
        ap_standard.alias("ap_standard"),
    ]


def _expand_by_model(users: DataFrame, scores: DataFrame) -> DataFrame:
    return users.withColumn(
        "model_name",
        explode_labels(collect_distinct_labels(scores, "model_name"), "string"),
    )


def _with_user_count(metrics: DataFrame, truth: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "user_count", truth.agg(count_distinct("userid")).scalar()
    )


def _mean_per_user(sum_col: str) -> Column:
    return try_divide(_null_to_zero(sum_col), "user_count")


def _null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))
