"""Zstandard dictionaries and skippable frames (RFC 8878)."""

import struct
from collections.abc import Sequence

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from matinee.functions.numbers import hash_uniform
from matinee.operators.sampling import SEED

DICTIONARY_BYTES = 110 << 10
SAMPLE_ROWS = 2000
MAX_SAMPLE_TEXT_BYTES = 8 << 10

# A skippable frame starts with one of sixteen magic numbers and the length of its content.
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
SKIPPABLE_HEADER_BYTES = 8


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    """Build a frame that standard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def sample_for_dictionary(
    df: DataFrame, key: str, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Sample up to `size` rows with a short `text`, since dictionaries mainly help short inputs."""
    random_value = hash_uniform(SEED, key)
    short_texts = df.filter(octet_length("text") <= MAX_SAMPLE_TEXT_BYTES)
    # Downsample first so that, with many tasks, each does not send `size` rows to the final limit.
    candidates = short_texts.filter(random_value < 2 * size / max(1, df.count()))
    return candidates.orderBy(random_value, "text").limit(size)


def train_dictionary(samples: Sequence[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary, or return empty bytes (no dictionary) if there are too few samples."""
    try:
        return zstandard.train_dictionary(size, list(samples), k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size and checksum."""
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor for frames written using `make_compressor` with the same dictionary."""
    return zstandard.ZstdDecompressor(_load_dictionary(dictionary))


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
