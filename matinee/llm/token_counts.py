"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text after its n-th token does not give the token counts of other prefixes: a prefix
that ends mid-word is segmented differently, and a longer prefix may even need fewer tokens. In BPE,
however, the encoding of a prefix is the encoding of a shorter prefix plus one piece. That piece is
the only one that ends there and does not merge with the last piece of the shorter prefix when the
two are encoded together (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A single
left-to-right pass therefore yields all counts, and token budget queries become lookups.
"""

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, lit, nullif, reverse, size, transform

from matinee.llm.batches import (
    WorkerResource,
    flatten_bytes,
    select_id_and_text,
    list_column,
    map_texts,
    lengths_to_offsets,
)
from matinee.llm.normalizer import SPACE_MARK, Normalizer
from matinee.llm.piece_model import PieceModel
from matinee.llm.segments import SegmentCache, to_ragged_array

_PAIR_CACHE_SIZE = 200_000


class PrefixCounter:
    """Counts prefix tokens for a model whose only normalisation is adding a leading space.

    Rewrite rules are rejected because a prefix could normalise differently from the full text.
    """

    def __init__(self, serialized_model: bytes):
        self._model = model = PieceModel(serialized_model)
        if model.normalizer != Normalizer(
            None, add_dummy_prefix=True, remove_extra_spaces=False
        ):
            raise ValueError(
                "prefix counts need a model that does not rewrite the text"
            )
        self._endings = {
            piece[start:] for piece in model.pieces for start in range(len(piece))
        }
        # Some vocabulary pieces cannot be produced by merging their own characters.
        self._tokens = {
            piece for piece in model.pieces if len(model.segment(piece)) == 1
        }
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._encode_apart)
        self._cache = SegmentCache(
            lambda segments: to_ragged_array(map(self._steps, segments)), np.int8
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts for prefix lengths 0, 1, 2, ... and each text's offset."""
        padded = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = flatten_bytes(padded)
        deltas, offsets = self._cache.apply(data, offsets, self._model.cuts(data))
        totals = lengths_to_offsets(deltas)
        counts = (
            totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        # An empty text does not get the leading space.
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _steps(self, segment: str) -> list[int]:
        """Return the token count delta for each character of a segment."""
        counts, last_pieces = [0], [""]
        for end in range(1, len(segment) + 1):
            piece = self._last_piece(segment, end, last_pieces)
            # Byte fallback: an out-of-vocabulary character costs one token per byte.
            cost = 1 if piece in self._tokens else len(piece.encode())
            counts.append(counts[end - len(piece)] + cost)
            last_pieces.append(piece)
        return [current - previous for previous, current in pairwise(counts)]

    def _last_piece(self, segment: str, end: int, last_pieces: list[str]) -> str:
        for start in range(end - 2, -1, -1):
            piece = segment[start:end]
            if piece not in self._endings:
                break
            if piece in self._tokens and self._stay_apart(last_pieces[start], piece):
                return piece
        return segment[end - 1]

    def _encode_apart(self, left: str, right: str) -> bool:
        segment = self._model.segment
        return segment(left + right) == segment(left) + segment(right)


def count_tokens(
    docs: DataFrame, model_file: str, limit: int, keep_prefixes: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit` and `chars_in_limit` for each input row.

    `chars_in_limit` is the length of the longest prefix that encodes to at most `limit` tokens.
    `keep_prefixes` adds a `prefix_tokens` column whose entry `i` is the token count of the first
    `i` characters, so `longest_prefix` can apply a different token budget later.

    BOS and EOS tokens are not counted, and a null or empty text has no tokens. Document ids are
    passed through, so they may be null or duplicated. No shuffle is required.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    counter = WorkerResource(
        docs.sparkSession, PrefixCounter, Path(model_file).read_bytes()
    )

    def count_batch(texts: pa.Array) -> dict:
        counts, offsets = counter.get().count(texts)
        n_tokens = counts[offsets[1:] - 1].astype(np.int64)
        within_limit = np.flatnonzero(counts <= limit)
        columns = {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
            "chars_in_limit": within_limit[
                np.searchsorted(within_limit, offsets[1:]) - 1
            ]
            - offsets[:-1],
        }
        return columns | (
            {"prefix_tokens": list_column(counts, offsets)} if keep_prefixes else {}
        )

    schema = (
        "n_bytes bigint, n_tokens bigint, over_limit boolean, chars_in_limit bigint"
    )
    if keep_prefixes:
        schema += ", prefix_tokens array<int>"
    return map_texts(select_id_and_text(docs), count_batch, schema)


def longest_prefix(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within `budget`, using only stored counts."""
    within_budget = transform(
        reverse(prefix_tokens), lambda n_tokens: n_tokens <= budget
    )
    return size(prefix_tokens) - nullif(array_position(within_budget, True), lit(0))
