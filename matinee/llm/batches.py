"""Utilities for processing text columns in size-bounded chunks within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, unhex

Source = TypeVar("Source")
Tool = TypeVar("Tool")

CHUNK_BYTES = 1 << 20

# Added to each row's text size so that chunks of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def text_or_empty(column: Column | str = "text") -> Column:
    """Return valid UTF-8, replacing null with an empty string and malformed bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def binary_digest(hex_digest: Column) -> Column:
    """Convert a hex digest to binary. It is made non-nullable so joins do not evaluate it twice."""
    return coalesce(unhex(hex_digest), lit(b"")).alias("digest")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text` column."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with about `chunk_bytes` of text each. Longer texts are not split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    computed_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the columns that `func` returns for each chunk."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunks(batch["text"], chunk_bytes):
                chunk = dict(zip(batch.schema.names, batch[row_slice].columns))
                texts = chunk.pop("text")
                yield pa.record_batch(chunk | func(texts))
            _release_memory()

    passthrough_fields = [
        f"{name} {data_type}" for name, data_type in df.dtypes if name != "text"
    ]
    return df.mapInArrow(
        process_batches, ", ".join([*passthrough_fields, computed_schema])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of non-null text and any extra columns."""

    @arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        _release_memory()
        return pa.concat_arrays(
            [
                func(*[column[row_slice] for column in columns])
                for row_slice in iter_chunks(columns[0])
            ]
        )

    return process_batch


def _release_memory() -> None:
    """Release unused Arrow memory, or reused workers would retain their peak allocation."""
    pa.default_memory_pool().release_unused()


class WorkerResource(Generic[Tool]):
    """A resource built once per Python worker from a small broadcast and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Source], Tool], source: Source
    ):
        self._build = factory
        self._shelf = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Tool:
        """Return this worker's instance, building it on first use."""
        cache = self._shelf.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["source"])
        return cache["tool"]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` within each segment. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Faster than the hash-based `np.unique`."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and offsets; the inverse of `list_column`."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a text column's bytes, and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(texts: pa.Array) -> list:
    """Convert a string or binary column to a list, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class Words:
    """Dictionary-encoded words from a chunk of texts, split on ASCII whitespace.

    Word `i` is `distinct[picks[i]]`, and `offsets` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.picks: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = lengths_to_offsets(non_empty)[
            word_lists.offsets.to_numpy()
        ]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each text."""
    encoded = to_python_list(texts.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
