"""Comparisons between models and model blends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from matinee.evaluation.errors import rmse
from matinee.evaluation.ranking import DEFAULT_K, compute_ndcg, evaluate_ranking
from matinee.evaluation.scores import (
    COLLABORATIVE,
    blend,
    join_ground_truth,
    get_scored_pairs,
    pivot_predictions,
)
from matinee.functions.numbers import is_finite
from matinee.operators.labels import explode_labels
from matinee.ratings import PAIR_KEY
from matinee.workspace import materialize

HYBRID = "hybrid"

# NDCG differences within this tolerance are floating-point noise and count as ties.
_TIE_TOLERANCE = 1e-9


def compare_collaborative_to_hybrid(
    scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ranking metrics for the collaborative model and its 50/50 blend with the content model."""
    model_scores = materialize(
        pivot_predictions(scores)
        .select(
            *PAIR_KEY,
            col("first").alias(COLLABORATIVE),
            blend("first", "second").alias(HYBRID)
        )
        .unpivot(PAIR_KEY, [COLLABORATIVE, HYBRID], "model_name", "prediction")
        .filter(is_finite("prediction"))
    )
    models = truth.agg(count_distinct("userid").alias("user_count")).withColumn(
        "model_name", explode_labels([COLLABORATIVE, HYBRID], "string")
    )
    metrics = evaluate_ranking(model_scores, truth, k).drop("user_count")
    default_value = when(col("user_count") > 0, 0.0)
    return models.join(metrics, "model_name", "left").withColumns(
        {
            name: coalesce(name, default_value)
            for name in ("mean_ap", "mean_ap_standard", "mean_ndcg")
        }
    )


def sweep_blend_weights(
    scores: DataFrame,
    truth: DataFrame,
    weights: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the blend's RMSE and mean NDCG for each weight given to the collaborative model."""
    paired_scores = pivot_predictions(scores).filter(
        is_finite("first") & is_finite("second")
    )
    blended = (
        materialize(join_ground_truth(paired_scores, truth))
        .withColumn("weight", explode_labels(weights, "double"))
        .withColumn("prediction", blend("first", "second", col("weight")))
    )
    errors = blended.groupBy("weight").agg(
        count("*").alias("pair_count"), rmse().alias("rmse")
    )
    ndcg = (
        compute_ndcg(blended, ["weight", "userid"], k)
        .groupBy("weight")
        .agg(avg("ndcg").alias("mean_ndcg"))
    )
    best_weight = errors.agg(min_by("weight", struct("rmse", "weight"))).scalar()
    return (
        scores.sparkSession.range(1)
        .select(explode_labels(weights, "double").alias("weight"))
        .join(errors.join(ndcg, "weight"), "weight", "left")
        .fillna(0, ["pair_count"])
        .withColumn("is_best", col("weight").eqNullSafe(best_weight))
    )


def compare_models_pairwise(
    scores: DataFrame, truth: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Summarise paired NDCG differences per model pair, over the (user, movie) pairs both scored.

    Each (user, movie) pair has one row per model, so the model count bounds the self-join fan-out.
    """
    scored_pairs = get_scored_pairs(scores, truth).select(
        *PAIR_KEY, "rating", "model_name", "prediction"
    )
    scores_a = scored_pairs.toDF(*PAIR_KEY, "rating", "model_a", "a")
    scores_b = scored_pairs.drop("rating").toDF(*PAIR_KEY, "model_b", "b")
    comparison_key = ["model_a", "model_b", "userid"]
    unpivoted_scores = (
        scores_a.join(scores_b, PAIR_KEY)
        .filter(col("model_a") < col("model_b"))
        .unpivot(
            [*comparison_key, "movieid", "rating"],
            ["a", "b"],
            "contender",
            "prediction",
        )
    )
    signed_ndcg = when(col("contender") == "a", col("ndcg")).otherwise(-col("ndcg"))
    ndcg_diff = col("lead")
    return (
        compute_ndcg(unpivoted_scores, [*comparison_key, "contender"], k)
        .filter("can_differ")
        .groupBy(comparison_key)
        .agg(F.sum(signed_ndcg).alias("lead"))
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("user_count"),
            count_if(ndcg_diff > _TIE_TOLERANCE).alias("wins_a"),
            count_if(ndcg_diff < -_TIE_TOLERANCE).alias("wins_b"),
            avg(ndcg_diff).alias("mean_diff"),
            (stddev_samp(ndcg_diff) / sqrt(count("*"))).alias("std_error"),
        )
    )
