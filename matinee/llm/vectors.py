"""Embedding validation and normalisation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, exists, forall, mode, size, when

from matinee.functions.numbers import is_finite


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension of valid embeddings (largest on ties), or 1 if none exist."""
    lengths = (
        validate_vectors(embeddings)
        .select(array_size("vector").alias("length"))
        .dropna()
    )
    return lengths.agg(-mode(-col("length"), deterministic=True)).first()[0] or 1


def validate_vectors(embeddings: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return each row's `vec_id` as `id` and its embedding as a `vector` of doubles.

    The vector is null if the embedding is null or all zeros, contains a null or non-finite
    component, or does not match the given `dimension`.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, is_finite) & exists(vector, lambda value: value != 0)
    if dimension is not None:
        is_valid &= size(vector) == dimension
    return embeddings.select(
        col("vec_id").cast("bigint").alias("id"), when(is_valid, vector).alias("vector")
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding intermediate overflow and underflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
