"""Deterministic baseline model: the global mean plus damped user and movie biases."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from matinee.models.blocks import Blocks
from matinee.operators.joins import union_all
from matinee.ratings import PAIR_KEY, ID_COLUMN_BY_SIDE
from matinee.workspace import materialize_columnar


@dataclass(frozen=True)
class _DampedBiasSolver:
    """Solves each bias as a length-1 vector: the damped mean residual given the other side."""

    mean: float | None
    damping: float
    width = 1
    sums_width = 1
    entry_type = "double"

    def solve(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return self.partial_sums(x, y) / (y.shape[1] + self.damping)

    def partial_sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (y - self.mean - x[:, :, 0]).sum(axis=1, keepdims=True)

    def solve_sums(self, sums: np.ndarray, n: np.ndarray) -> np.ndarray:
        return sums / (n[:, None] + self.damping)


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit user and movie biases, returning `side`, `id`, `rating_count`, `bias` and `global_mean`.

    Expects one finite rating per user-movie pair. Each sweep updates the movie biases from the
    user biases, then the user biases from the movie biases.
    """
    ratings = materialize_columnar(ratings.select(*PAIR_KEY, "rating"))
    global_mean = ratings.agg(avg("rating")).first()[0]
    initial_bias = F.sum(col("rating") - lit(global_mean).cast("double")) / (
        count("*") + damping
    )
    movie_biases = ratings.groupBy("movieid").agg(
        count("*").alias("rating_count"), array(initial_bias).alias("features")
    )
    with Blocks(ratings, _DampedBiasSolver(global_mean, damping)).cached() as blocks:
        for _ in range(sweeps - 1):
            movie_biases = blocks.alternate("movieid", movie_biases)
        user_biases = blocks.solve("userid", movie_biases)

    bias = col("features")[0].alias("bias")
    return union_all(
        biases.select(
            lit(side).alias("side"), col(key).alias("id"), "rating_count", bias
        )
        for (side, key), biases in zip(
            ID_COLUMN_BY_SIDE.items(), (user_biases, movie_biases)
        )
    ).withColumn("global_mean", lit(global_mean).cast("double"))
