"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded once."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matinee.llm.batches import flatten_bytes, lengths_to_offsets, to_python_list
from matinee.llm.segments import RaggedArray, SegmentCache, to_ragged_array

_SPACES, _STOPS = b" \n", b".,"
_LAST_SPACE, _LAST_CYRILLIC = 0x3000, 0x4FF
_SEGMENTS_PER_GROUP = 64


class TextEncoder:
    """A caching encoder whose IDs exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    The byte-level pre-tokenizer always splits before whitespace that follows non-whitespace, and
    before a period or comma that follows a letter. Texts are split at these boundaries and cached
    per segment. With any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self._can_cut = _uses_byte_level_splitting(config)
        # Byte-level tokens use one character per byte; added tokens are stored as plain text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        self._cache = SegmentCache(
            self._encode_each, np.min_scalar_type(len(self._token_bytes))
        )

        self._may_start = np.isin(np.arange(256), list(_SPACES + _STOPS))
        spaces = [chr(code) for code in range(_LAST_SPACE + 1) if chr(code).isspace()]
        letters = [
            chr(code) for code in range(_LAST_CYRILLIC + 1) if chr(code).isalpha()
        ]
        self._may_end_space = _build_suffix_table(spaces)
        self._ends_letter = _build_suffix_table(letters)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        if not self._can_cut:
            ids, counts = self._run_library(to_python_list(texts))
            return ids, lengths_to_offsets(counts)
        data, offsets = flatten_bytes(texts)
        split_candidates = np.flatnonzero(self._may_start.take(data[2:])) + 2
        prev_bytes = data[split_candidates - 2], data[split_candidates - 1]
        is_space = data[split_candidates] <= max(_SPACES)
        is_boundary = np.where(
            is_space, ~self._may_end_space[prev_bytes], self._ends_letter[prev_bytes]
        )
        return self._cache.apply(data, offsets, split_candidates[is_boundary])

    def _encode_each(self, segments: list[str]) -> RaggedArray:
        """Encode segments in groups for speed, then recover their token counts from byte lengths."""
        groups = [
            segments[start : start + _SEGMENTS_PER_GROUP]
            for start in range(0, len(segments), _SEGMENTS_PER_GROUP)
        ]
        ids, _ = self._run_library(groups, is_pretokenized=True)
        byte_offsets = lengths_to_offsets(
            np.fromiter(map(len, map(str.encode, segments)), np.int64)
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets)
        )

    def _run_library(self, inputs: list, **options: bool) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return to_ragged_array(encoding.ids for encoding in encodings)


def _uses_byte_level_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    may_span_segments = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(_SPACES + _STOPS)
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not (
            pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or may_span_segments
        )
    )


def _build_suffix_table(characters: list[str]) -> np.ndarray:
    """Build a lookup table of the possible last two bytes of text ending in any of `characters`."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table
