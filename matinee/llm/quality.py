"""A quality classifier: a factorisation machine over words, text statistics and metadata.

The pairwise terms capture feature interactions: for example, low lexical diversity is normal in a
long text but suggests low quality in a short one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, octet_length

from matinee.functions.numbers import hash_bucket
from matinee.llm.batches import (
    Words,
    flatten_bytes,
    flatten_lists,
    hash_texts,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    segment_sums,
    sorted_distinct,
    make_text_udf,
    text_or_empty,
)
from matinee.llm.factorization_machine import FactorizationMachine, SparseRows
from matinee.llm.training import sample_labelled_texts, sigmoid
from matinee.operators.arrays import to_column
from matinee.operators.sampling import SEED
from matinee.workspace import temporary_results

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 48 << 20
RANK = 8

STATISTICS = (
    "length",
    "word_length",
    "lines",
    "repeated_words",
    "repeated_word_pairs",
    "echoes",
    "capital_words",
    "letterless_words",
    "symbols",
    "digits",
)

# Feature index layout: word buckets, then metadata buckets, then statistics.
_WORD_BUCKETS = 1 << 16
_METADATA_BUCKETS = 1 << 12
_FIRST_STATISTIC = _WORD_BUCKETS + _METADATA_BUCKETS
_FEATURE_SCHEMA = "buckets array<int>, shares array<float>, statistics array<float>"
_MIN_SPREAD, _MAX_DEVIATIONS = 0.05, 6


@dataclass(frozen=True)
class QualityModel:
    """A trained model, with `means` and standard deviations (`spreads`) to scale its statistics."""

    machine: FactorizationMachine
    means: np.ndarray
    spreads: np.ndarray

    def score(
        self, text: Column | str = "text", metadata: Sequence[Column | str] = ()
    ) -> Column:
        """Return the probability that a full text is high quality; `metadata` must match training.

        A null or empty text has no words and all its statistics are zero.
        """
        score_udf = make_text_udf(self._score_chunk, "double")
        return score_udf(text_or_empty(text), _metadata_buckets(metadata))

    def _score_chunk(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = _build_sparse_features(
            _extract_features(texts), metadata, self.means, self.spreads
        )
        return pa.array(sigmoid(self.machine.margins(rows).astype(np.float64)))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    rank: int = RANK,
    seed: int = SEED,
) -> QualityModel:
    """Train a classifier on a random sample of the documents labelled 0 or 1 in `labels`.

    The sample is limited to `max_examples` full texts and `max_example_bytes` in total. Features
    are extracted in Spark, so the texts are never collected. Each `metadata` column is categorical,
    with null as its own category. See `sample_labelled_texts` for how null, duplicate and
    conflicting rows are handled. With no training examples, every text scores 0.5.
    """
    inputs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    with temporary_results(docs.sparkSession):
        examples = sample_labelled_texts(inputs, labels, label, max_examples)
        features = make_text_udf(_extract_features, _FEATURE_SCHEMA)("text").alias(
            "described"
        )
        examples = _limit_by_bytes(examples, max_example_bytes)
        table = (
            examples.select("draw", "label", "metadata", features)
            .toArrow()
            .sort_by("draw")
        )

    statistics = _statistics_matrix(table["described"])
    scaling_data = statistics if len(table) else np.zeros((1, len(STATISTICS)))
    means = scaling_data.mean(axis=0)
    stds = np.maximum(scaling_data.std(axis=0), _MIN_SPREAD)
    rows = _build_sparse_features(table["described"], table["metadata"], means, stds)
    num_features = _FIRST_STATISTIC + len(STATISTICS)
    model = FactorizationMachine.fit(
        rows, table["label"].to_numpy(), num_features, rank, seed
    )
    return QualityModel(model, means, stds)


def _limit_by_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the examples with the lowest `draw` values, up to `max_bytes` of text in total."""
    examples = examples.filter(octet_length("text") <= max_bytes)
    total_bytes = 0
    for draw, size in sorted(examples.select("draw", octet_length("text")).collect()):
        total_bytes += size
        if total_bytes > max_bytes:
            return examples.filter(col("draw") < draw)
    return examples


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    buckets = [
        hash_bucket(_METADATA_BUCKETS, lit(i), value)
        for i, value in enumerate(metadata)
    ]
    return array(*buckets).cast("array<int>")


def _extract_features(texts: pa.Array) -> pa.StructArray:
    """Return each text's hashed word buckets, their relative frequencies, and its statistics."""
    words = Words(texts)
    buckets = (hash_texts(pc.utf8_lower(words.distinct)) % _WORD_BUCKETS).astype(
        np.int64
    )
    flat_indices = (
        offsets_to_row_indices(words.offsets) * _WORD_BUCKETS + buckets[words.picks]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    term_freqs = (counts / np.diff(words.offsets)[rows]).astype(np.float32)
    statistics = _compute_text_statistics(texts, words)
    return pa.StructArray.from_arrays(
        [
            list_column(buckets.astype(np.int32), offsets),
            list_column(term_freqs, offsets),
            to_column(
                np.stack([statistics[name] for name in STATISTICS], 1, dtype=np.float32)
            ),
        ],
        ["buckets", "shares", "statistics"],
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Return the statistics by name. All but the two lengths are fractions of words or bytes."""
    rows = offsets_to_row_indices(words.offsets)
    word_ids = words.picks
    vocab_size = max(1, len(words.distinct))
    data, bounds = flatten_bytes(words.distinct)
    symbols, digits = (
        segment_sums(
            np.isin(np.arange(256), list(chars.encode())).astype(np.int64)[data], bounds
        )
        for chars in (string.punctuation, string.digits)
    )

    def sum_per_text(per_distinct_word: np.ndarray) -> np.ndarray:
        return segment_sums(per_distinct_word.astype(np.int64)[word_ids], words.offsets)

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    num_words = np.diff(words.offsets)
    num_bytes = sum_per_text(np.diff(bounds))
    unigrams = rows * vocab_size + word_ids
    is_same_text = np.diff(rows) == 0
    bigrams = (unigrams[:-1] * vocab_size + word_ids[1:])[is_same_text]
    totals = {
        "word_length": num_bytes / 10,
        "lines": np.minimum(pc.count_substring(texts, "\n").to_numpy(), num_words),
        "repeated_words": num_words
        - count_per_text(sorted_distinct(unigrams) // vocab_size),
        "repeated_word_pairs": (num_words - 1).clip(0)
        - count_per_text(sorted_distinct(bigrams) // vocab_size**2),
        "echoes": count_per_text(rows[1:][np.diff(unigrams) == 0]),
        "capital_words": sum_per_text(
            pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
        ),
        "letterless_words": sum_per_text(symbols + digits == np.diff(bounds)),
    }
    return {
        "length": np.log1p(num_words) / 10,
        "symbols": sum_per_text(symbols) / num_bytes.clip(1),
        "digits": sum_per_text(digits) / num_bytes.clip(1),
        **{name: total / num_words.clip(1) for name, total in totals.items()},
    }


def _statistics_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(pc.struct_field(features, "statistics"))[0].reshape(
        -1, len(STATISTICS)
    )


def _build_sparse_features(
    features: pa.Array | pa.ChunkedArray,
    metadata: pa.Array | pa.ChunkedArray,
    means: np.ndarray,
    stds: np.ndarray,
) -> SparseRows:
    """Combine L2-normalised word features, metadata and statistics into one sparse row per text."""
    buckets, word_offsets = flatten_lists(pc.struct_field(features, "buckets"))
    term_freqs, _ = flatten_lists(pc.struct_field(features, "shares"))
    categories, category_offsets = flatten_lists(metadata)
    z_scores = (_statistics_matrix(features) - means) / stds
    row_indices, stat_indices = np.indices(z_scores.shape).reshape(2, -1)
    z_scores = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS).ravel()

    insert_at = word_offsets[
        np.concatenate([offsets_to_row_indices(category_offsets), row_indices])
    ]
    feature_indices = np.concatenate(
        [_WORD_BUCKETS + categories, _FIRST_STATISTIC + stat_indices]
    )
    return SparseRows(
        np.insert(buckets, insert_at, feature_indices),
        np.insert(
            np.sqrt(term_freqs),
            insert_at,
            np.concatenate([np.ones(len(categories)), z_scores]),
        ),
        word_offsets
        + category_offsets
        + len(STATISTICS) * np.arange(len(word_offsets)),
    )
