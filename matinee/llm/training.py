"""Helpers for preparing labelled training data for the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, when, xxhash64

from matinee.workspace import materialize_columnar


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `n_folds` is `fold`; false for null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample and materialise at most `max_examples` distinct texts as `draw`, `label` and `text`.

    `docs` has `doc_id`, a non-null `text` and any extra columns to keep. Sampling uses a hash of
    the id, so it is independent of partitioning and row order. Null ids, labels other than 0 and 1,
    and ids or texts with conflicting labels are dropped. Texts are deduplicated so that a heavily
    duplicated document does not bias the model.
    """
    sample_key = xxhash64("doc_id")
    consistent_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    sampled_labels = (
        labels.select(
            col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
        )
        .filter(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(consistent_label)
        .dropna()
        .orderBy(sample_key)
        .limit(max_examples)
    )
    extra_aggs = [
        F.min(name).alias(name)
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    examples = materialize_columnar(
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min(sample_key).alias("draw"), consistent_label, *extra_aggs)
        .filter(isnotnull("label"))
    )
    # The sample can only exceed the limit if an id maps to multiple texts.
    if examples.count() > max_examples:
        examples = materialize_columnar(
            examples.orderBy("draw", "text").limit(max_examples)
        )
    return examples


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
