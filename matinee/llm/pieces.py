"""SentencePiece encoding and decoding, with source byte offsets for each encoded piece."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from matinee.llm.batches import (
    WorkerResource,
    flatten_lists,
    select_id_and_text,
    list_column,
    map_texts,
    lengths_to_offsets,
    to_python_list,
)
from matinee.llm.piece_model import PieceModel
from matinee.llm.segments import SegmentCache

# SentencePiece segments a new word quickly, so a small cache does nearly as well as a large one.
_CACHE_SLOTS = 1 << 18

# Keep chunks small: alignments, ids and spans use many times the memory of the input text.
_CHUNK_BYTES = 1 << 18


class AlignedEncoder:
    """Normalises and segments texts, then maps each piece back to its source offsets."""

    def __init__(self, serialized_model: bytes):
        self._model = PieceModel(serialized_model)
        id_type = np.min_scalar_type(len(self._model.piece_bytes))
        self._cache = SegmentCache(self._model.segment_each, id_type, _CACHE_SLOTS)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> dict[str, pa.Array]:
        """Return the `ids` and `bounds` columns described in the module-level `encode`."""
        sources = to_python_list(texts.cast(pa.large_binary()))
        normalized, alignments = zip(*map(self._model.normalizer.normalize, sources))
        data = np.concatenate(normalized)
        offsets = lengths_to_offsets([len(text) for text in normalized])
        ids, id_offsets = self._cache.apply(data, offsets, self._model.cuts(data))

        piece_starts = lengths_to_offsets(self._model.piece_bytes[ids])
        bounds = np.concatenate(
            [
                alignment[piece_starts[start : end + 1] - piece_starts[start]]
                for alignment, (start, end) in zip(
                    alignments, pairwise(id_offsets.tolist())
                )
            ]
        )
        offset_shifts = np.arange(len(texts) + 1)
        if end_id is not None:
            ends = (id_offsets + offset_shifts)[1:]
            bounds = np.insert(bounds, ends, bounds[ends - 1])
            ids, id_offsets = (
                np.insert(ids, id_offsets[1:], end_id),
                id_offsets + offset_shifts,
            )
        return {
            "ids": list_column(ids, id_offsets),
            "bounds": list_column(bounds, id_offsets + offset_shifts),
        }


def encode(
    docs: DataFrame, model_file: str, add_end: bool = False, round_trip: bool = False
) -> DataFrame:
    """Encode each input row into one row of `doc_id`, SentencePiece `ids` and their `bounds`.

    Piece `i` spans bytes `bounds[i]` up to `bounds[i + 1]` of the original UTF-8 text, regardless
    of normalisation. If one character yields several pieces, the last spans its bytes and the
    others have empty spans, as does the EOS id. A null or empty text has no pieces. `doc_id` is
    passed through, so it may be null or duplicated. No shuffle is required.

    `round_trip` adds a `decoded` column, avoiding the second Python worker that `decode` needs.
    """
    spark = docs.sparkSession
    serialized = Path(model_file).read_bytes()
    end_id = _load_processor(serialized).eos_id() if add_end else None
    encoder, decoder = (
        WorkerResource(spark, factory, serialized)
        for factory in (AlignedEncoder, _load_processor)
    )

    def encode_chunk(texts: pa.Array) -> dict[str, pa.Array]:
        columns = encoder.get().encode(texts, end_id)
        if round_trip:
            columns["decoded"] = _decode_each(decoder.get(), columns["ids"])
        return columns

    schema = "ids array<int>, bounds array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return map_texts(select_id_and_text(docs), encode_chunk, schema, _CHUNK_BYTES)


def decode(spark: SparkSession, ids: Column | str, model_file: str) -> Column:
    """Decode an array of ids with the SentencePiece decoder; null decodes to an empty string."""
    decoder = WorkerResource(spark, _load_processor, Path(model_file).read_bytes())

    @arrow_udf("string")
    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        return _decode_each(decoder.get(), id_arrays)

    return decode_batch(coalesce(ids, array()).cast("array<int>"))


def _load_processor(serialized_model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized_model)


def _decode_each(processor: SentencePieceProcessor, id_arrays: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_arrays)
    texts = [
        processor.decode(ids[a:b].tolist()) or "" for a, b in pairwise(offsets.tolist())
    ]
    return pa.array(texts, pa.string())
