"""WARC 1.1 records (ISO 28500) and their framing in `.warc.zst` files.

A file may begin with a skippable frame containing a Zstandard dictionary, optionally compressed.
Each record is then stored in its own frame.
"""

import base64
import hashlib
import io
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

from matinee.llm import frames

MAX_RECORD_BYTES = 1 << 30

DICTIONARY_MAGIC = 0x184D2A5D
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Raised when a record or frame is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record with lowercase header names.

    `payload` is the content block without any HTTP headers. Revisit records omit the payload, so
    their `payload_bytes` and hex-encoded `payload_digest` describe the referenced payload.
    """

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int | None
    payload_digest: str | None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(data: bytes) -> Record:
    """Parse exactly one record. Raise WarcError on a bad version, header, length or digest."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, _, fields = header_bytes.partition(b"\r\n")
    if version not in _VERSIONS:
        raise WarcError("the record does not start with a known WARC version")
    headers = _parse_headers(fields)
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"the record lacks {', '.join(missing)}")
    length = _parse_unsigned_int(headers["content-length"])
    if length is None or body[length:] != _BLANK_LINE:
        raise WarcError("the content length does not lead to the end of the record")

    block = payload = body[:length]
    _verify_digest(headers.get("warc-block-digest"), block)
    http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    declared_digest = headers.get("warc-payload-digest")
    if headers["warc-type"] == "revisit":
        size = _parse_headers(http_headers.partition(b"\r\n")[2]).get(
            "content-length", ""
        )
        return Record(
            headers,
            payload,
            _parse_unsigned_int(size),
            _verify_digest(declared_digest, None),
        )
    digest = (
        _verify_digest(declared_digest, payload) or hashlib.sha1(payload).hexdigest()
    )
    return Record(headers, payload, len(payload), digest)


def read_records(
    stream: BinaryIO,
    start: int = 0,
    end: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield `(frame offset, record or error)` for each record in a seekable stream.

    Reads from the frame at `start` through the last frame that begins before `end`. A corrupt
    record does not affect later records. Corrupt framing or a corrupt dictionary yields a single
    error and stops iteration.
    """
    archive = _Archive(stream, max_record_bytes)
    offset = start
    try:
        decompressor = archive.decompressor()
        while (end is None or offset < end) and (frame := archive.frame(offset)):
            if frame.startswith(zstandard.FRAME_HEADER):
                try:
                    yield offset, parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except WarcError as error:
                    yield offset, error
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"the rest of the file is unreadable: {error}")


def find_split_offsets(stream: BinaryIO, split_bytes: int) -> list[int]:
    """Return frame-aligned split offsets from 0 to EOF, roughly `split_bytes` apart.

    Scans frame headers without decoding any records. Searching for the magic number instead would
    also match frames of an archive nested in a record's payload.
    """
    archive = _Archive(stream, MAX_RECORD_BYTES)
    split_offsets = [0]
    offset = 0
    # Stop splitting at corrupt framing, so the reader of the last split reports the error.
    with suppress(WarcError, zstandard.ZstdError):
        archive.decompressor()
        while length := archive.frame_length(offset):
            if offset - split_offsets[-1] >= split_bytes:
                split_offsets.append(offset)
            offset += length
    return [*split_offsets, archive.size]


class _Archive:
    """Random-access reader for the Zstandard frames in a seekable stream."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._max_bytes = stream, max_bytes
        self.size = stream.seek(0, io.SEEK_END)

    def decompressor(self) -> zstandard.ZstdDecompressor:
        """Return a record decompressor, using the dictionary in the first frame if present."""
        default_decompressor = frames.decompressor(b"")
        if int.from_bytes(self._head(0)[:4], "little") != DICTIONARY_MAGIC:
            return default_decompressor
        dictionary = self.frame(0)[frames.SKIPPABLE_HEADER_BYTES :]
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = _decompress(default_decompressor, dictionary, self._max_bytes)
        return frames.decompressor(dictionary)

    def frame(self, start: int) -> bytes:
        """Read the frame at offset `start`, or return empty bytes at EOF."""
        return self._read(start, self.frame_length(start))

    def frame_length(self, start: int) -> int:
        """Return a frame's length from its block headers without decoding, or 0 at or past EOF."""
        if start >= self.size:
            return 0
        header = self._head(start)
        if int.from_bytes(header[:4], "little") in frames.SKIPPABLE_MAGIC:
            length = frames.SKIPPABLE_HEADER_BYTES + int.from_bytes(
                header[4:8], "little"
            )
        elif header.startswith(zstandard.FRAME_HEADER):
            has_checksum = zstandard.get_frame_parameters(header).has_checksum
            length = zstandard.frame_header_size(header)
            is_last = False
            while not is_last:
                block_header = int.from_bytes(
                    self._read(start + length, _BLOCK_HEADER_BYTES), "little"
                )
                is_last = block_header & 1
                block_type = block_header >> 1 & 3
                size = block_header >> 3
                length += _BLOCK_HEADER_BYTES + (
                    1 if block_type == _RUN_LENGTH_BLOCK else size
                )
            length += _CHECKSUM_BYTES * has_checksum
        else:
            raise WarcError("no frame starts here")
        if length > self._max_bytes:
            raise WarcError(f"a frame is longer than {self._max_bytes} bytes")
        return length

    def _head(self, start: int) -> bytes:
        return self._read(start, min(_MAX_FRAME_HEADER_BYTES, self.size - start))

    def _read(self, start: int, length: int) -> bytes:
        if start + length > self.size:
            raise WarcError("the file ends inside a frame")
        self._stream.seek(start)
        return self._stream.read(length)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcError(f"the frame's content is longer than {max_bytes} bytes")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        # Use a fixed message because the decoder's error depends on previously decoded frames.
        raise WarcError("the frame cannot be decoded") from error


def _parse_headers(fields: bytes) -> dict[str, str]:
    """Parse headers into a dict by lowercase name, unfolding lines and joining repeated headers."""
    headers: dict[str, str] = {}
    unfolded = (
        fields.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in filter(None, unfolded.split("\r\n")):
        name, colon, value = line.partition(":")
        if not name or not colon:
            raise WarcError("a header line is not a name and a value")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_unsigned_int(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) < 19 else None


def _verify_digest(digest_header: str | None, data: bytes | None) -> str | None:
    """Return the declared digest as hex, verifying it against `data` if provided."""
    if digest_header is None:
        return None
    algorithm, _, value = digest_header.partition(":")
    try:
        actual = hashlib.new(algorithm.lower().replace("-", ""), data or b"").digest()
        if len(value) == 2 * len(actual) and "=" not in value:
            expected = bytes.fromhex(value)
        else:
            expected = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    except (TypeError, ValueError) as error:
        raise WarcError("a digest cannot be read") from error
    if data is not None and expected != actual:
        raise WarcError("a digest does not match the content")
    return expected.hex()
