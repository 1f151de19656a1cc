"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Each feature is a binary n-gram indicator times its log-count ratio, with weights fitted by logistic
regression (Wang and Manning, "Baselines and Bigrams", 2012). Character n-grams are robust to
inflection, and binary features, unlike frequencies, let a few toxic words flag a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, sqrt

from matinee.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    flatten_lists,
    select_id_and_text,
    list_column,
    map_texts,
    lengths_to_offsets,
    to_python_list,
    segment_sums,
    sorted_distinct,
    make_text_udf,
    text_or_empty,
)
from matinee.llm.training import sample_labelled_texts, sigmoid
from matinee.workspace import materialize_columnar, temporary_results

NGRAM_LENGTHS = range(3, 7)
MAX_EXAMPLES = 50_000
MAX_FEATURES = 4096

_HASH_BITS = 22
_NUM_BUCKETS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FEATURES_PER_TOXIC_EXAMPLE = 8
_SMOOTHING = 2
_TRAINING_STEPS = 300
_PENALTY, _BIAS_PENALTY = 1.0, 0.01
_RATE, _BIAS_RATE = 0.02, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """The hash `buckets` of the selected n-grams, their log-count `ratios` and fitted `weights`."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses only the bias."""
        return make_text_udf(self._score_chunk, "double")(text_or_empty(text))

    def _score_chunk(self, texts: pa.Array) -> pa.Array:
        features, offsets = _extract_features(texts, self.buckets)
        weighted_sums = segment_sums((self.ratios * self.weights)[features], offsets)
        return pa.array(sigmoid(self.bias + weighted_sums))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_examples` documents labelled 0 or 1 in `labels`.

    Spark counts n-grams per class and selects those most significantly associated with class 1: at
    most `max_features`, and at most eight per toxic example. Only the examples' feature indices are
    collected to the driver to fit the weights. See `sample_labelled_texts` for the handling of null,
    duplicate and conflicting rows. With no training examples, every text scores 0.5.
    """
    with temporary_results(docs.sparkSession):
        examples = sample_labelled_texts(
            select_id_and_text(docs), labels, label, max_examples
        )
        feature_limit = (
            _FEATURES_PER_TOXIC_EXAMPLE * examples.filter(col("label") == 1).count()
        )
        buckets, ratios = _select_ngram_features(
            examples, min(max_features, feature_limit)
        )
        features_df = map_texts(
            examples,
            lambda texts: {"features": list_column(*_extract_features(texts, buckets))},
            "features array<int>",
        )
        table = features_df.toArrow().sort_by("draw")
    weights, bias = _fit_logistic_regression(
        *flatten_lists(table["features"]), table["label"].to_numpy(), ratios
    )
    return ToxicityModel(buckets, ratios, weights, bias)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram in the lower-cased texts, in chunks."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    joined = "".join(to_python_list(padded))
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    for start in range(0, len(joined), CHUNK_BYTES):
        chunk = joined[start : start + CHUNK_BYTES + NGRAM_LENGTHS[-1]]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
        )
        chars_per_row = np.diff(np.clip(offsets - start, 0, len(code_points)))
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), chars_per_row)
        hashes = code_points * _HASH_MULTIPLIER
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                in_same_row = rows[: len(hashes)] == rows[length - 1 :]
                yield rows[: len(hashes)][in_same_row], hashes[in_same_row] >> (
                    32 - _HASH_BITS
                )


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's feature indices into the sorted `buckets`, flattened, with row offsets."""
    is_selected = np.zeros(_NUM_BUCKETS, bool)
    matched_keys = []
    is_selected[buckets] = True
    for rows, hashes in _hash_ngrams(texts):
        matches = np.flatnonzero(is_selected.take(hashes))
        matched_keys.append(rows[matches] * np.int64(_NUM_BUCKETS) + hashes[matches])
    rows, hashes = np.divmod(
        sorted_distinct(np.concatenate(matched_keys)), _NUM_BUCKETS
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return np.searchsorted(buckets, hashes).astype(np.int32), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the per-class document frequency of each hash bucket within a partition."""
    counts = np.zeros((2, _NUM_BUCKETS), np.int32)
    for batch in batches:
        for label, class_counts in enumerate(counts):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in iter_chunks(texts, CHUNK_BYTES // len(NGRAM_LENGTHS)):
                keys = [
                    rows * np.int64(_NUM_BUCKETS) + hashes
                    for rows, hashes in _hash_ngrams(texts[chunk])
                ]
                distinct_keys = sorted_distinct(np.concatenate(keys))
                np.add.at(class_counts, distinct_keys & (_NUM_BUCKETS - 1), np.int32(1))
    buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": buckets, "clean": counts[0, buckets], "toxic": counts[1, buckets]}
    )


def _select_ngram_features(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `limit` buckets by standardised excess toxic count, and their log-count ratios."""
    counts = materialize_columnar(
        examples.select("label", "text")
        .mapInArrow(_count_ngrams, "bucket bigint, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = (
        counts.agg(F.sum("clean"), F.sum("toxic")).fillna(0).first()
    )
    toxic_rate = (total_toxic + 1) / (total_clean + total_toxic + 2)
    clean, toxic = col("clean"), col("toxic")
    excess = (toxic - toxic_rate * (clean + toxic)) / sqrt(clean + toxic)
    # Smoothing is proportional to class size, so an unseen n-gram has a log-count ratio of 0.
    ratio = log(toxic / toxic_rate + _SMOOTHING) - log(
        clean / (1 - toxic_rate) + _SMOOTHING
    )
    top_buckets = (
        counts.filter(excess > 0).orderBy(excess.desc(), "bucket").limit(limit)
    )
    table = (
        top_buckets.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _fit_logistic_regression(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with full-batch Adam. The bias is the last weight.

    Toxic examples are weighted by the square root of the class imbalance ratio.
    """
    n_toxic = labels.sum()
    sample_weights = np.where(
        labels == 1, np.sqrt((len(labels) - n_toxic + 1) / (n_toxic + 1)), 1
    )
    penalty = np.append(np.full_like(ratios, _PENALTY), _BIAS_PENALTY)
    learning_rate = np.append(np.full_like(ratios, _RATE), _BIAS_RATE)
    weights, first_moment, second_moment = np.zeros((3, len(ratios) + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        logits = weights[-1] + segment_sums((ratios * weights[:-1])[features], offsets)
        errors = sample_weights * (sigmoid(logits) - labels)
        feature_errors = np.bincount(
            features, np.repeat(errors, np.diff(offsets)), len(ratios)
        )
        gradient = np.append(feature_errors * ratios, errors.sum()) + penalty * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - step / _TRAINING_STEPS) * direction
    return weights[:-1], float(weights[-1])
