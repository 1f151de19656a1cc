"""Random sampling, train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matinee.functions.numbers import hash_bucket, hash_uniform

SEED = 42


def sample_to_size(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return a Bernoulli sample of about `size` rows. Smaller inputs are returned unchanged."""
    row_count = df.count()
    return df if row_count <= size else df.sample(fraction=size / row_count, seed=seed)


def mark_test_rows(
    df: DataFrame, key: Sequence[str], test_fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Add an `is_test` column that is true for a random `test_fraction` of the keys.

    The split is based on a hash of the key. Every model, retry and rerun therefore sees the same
    split without persisting it, and duplicate rows cannot leak between the train and test sets.
    """
    return df.withColumn(
        "is_test", hash_uniform(seed, lit("split"), *key) < test_fraction
    )


def assign_folds(
    df: DataFrame, key: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each key a `fold` from 0 to `num_folds - 1`, independently of the test split."""
    return df.withColumn("fold", hash_bucket(num_folds, lit(seed), lit("fold"), *key))
