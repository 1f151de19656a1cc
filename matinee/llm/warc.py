"""Read and write web pages as Zstandard-compressed WARC archives."""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, length, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm import frames
from matinee.llm.batches import CHUNK_BYTES, iter_chunks, text_or_empty
from matinee.llm.files import create_file, create_empty_folder, open_file
from matinee.llm.warc_format import (
    DICTIONARY_MAGIC,
    WarcError,
    format_record,
    labelled_digest,
    read_records,
    find_split_offsets,
)
from matinee.operators.joins import broadcast_if_small, lookup_join
from matinee.workspace import temporary_results

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 128 << 20

# Extension headers: the record's page id, and the id of the page that a revisit record refers to.
PAGE_ID = "page-id"
REFERS_TO_PAGE_ID = "refers-to-page-id"

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_ROW_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
    sample_size: int = frames.SAMPLE_ROWS,
    level: int = 3,
) -> int:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the record count.

    Each partition becomes one archive in `folder`, which must be new or empty. Payloads of at least
    `min_revisit_bytes` are deduplicated: all rows with the largest id become response records, and
    the rest become revisit records. A null id counts as the smallest. A null html becomes an empty
    payload and a missing url becomes `about:blank`. Characters not allowed in a header are
    percent-encoded. The dictionary is trained on at most `sample_size` short pages.
    """
    spark = pages.sparkSession
    folder = create_empty_folder(spark, folder)
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("text"),
    )
    sample = (
        frames.sample_for_dictionary(pages, "page_id", sample_size)
        .toArrow()
        .to_pylist()
    )
    dictionary = frames.train_dictionary(
        [_format_page_record(timestamp, **page) for page in sample]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        compressor = frames.make_compressor(dictionary, level)
        n_records = 0
        with create_file(
            f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.zst"
        ) as file:
            if dictionary:
                compressed_dictionary = frames.make_compressor(b"", level).compress(
                    dictionary
                )
                file.write(
                    frames.make_skippable_frame(DICTIONARY_MAGIC, compressed_dictionary)
                )
            for batch in chain([first_batch], batches):
                for chunk in iter_chunks(batch["text"]):
                    for page in batch[chunk].to_pylist():
                        file.write(
                            compressor.compress(_format_page_record(timestamp, **page))
                        )
                n_records += len(batch)
        yield pa.record_batch({"records": [n_records]})

    with temporary_results(spark):
        record_counts = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
            write_partition, "records bigint"
        )
        return record_counts.agg(F.sum("records")).collect()[0][0] or 0


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    stretch_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the `.warc.zst` files in `path` into a DataFrame with one row per record.

    The columns are `file`, `offset`, `record_type` and `url`, plus `headers`, `payload`,
    `payload_bytes` and `payload_digest` as in `Record`. A corrupt record fails the job if `strict`,
    and otherwise becomes a row with only `file`, `offset` and `error` set. The result is empty if
    there are no files.

    Files larger than `stretch_bytes` are split across tasks, which does not affect the output rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            _read_archive_rows(strict, **split) for split in splits
        ):
            rows.append(row)
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return _plan_splits(archives, stretch_bytes).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _plan_splits(archives: DataFrame, stretch_bytes: int) -> DataFrame:
    """Return frame-aligned input splits covering the archives, as `file`, `start` and `end`."""

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(file), CHUNK_BYTES) as stream:
                bounds = find_split_offsets(stream, stretch_bytes)
            starts, ends = bounds[:-1], bounds[1:]
            yield pa.record_batch(
                {"file": [file] * len(starts), "start": starts, "end": ends}
            )

    file_ranges = archives.selectExpr("path", "0L", "length").toDF(
        "file", "start", "end"
    )
    is_large = col("end") > stretch_bytes
    n_partitions = (
        file_ranges.where(is_large)
        .agg(F.sum(ceil(col("end") / stretch_bytes)))
        .first()[0]
    )
    if not n_partitions:
        return file_ranges
    splits = (
        file_ranges.where(is_large)
        .mapInArrow(split_files, file_ranges.schema)
        .repartition(n_partitions)
    )
    return file_ranges.where(~is_large).union(splits)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of the original page that a revisit record duplicates.

    The lookup table holds only the digests of duplicate payloads, so pages are not shuffled unless
    it is too large to broadcast.
    """
    hashed_pages = pages.withColumn("digest", unhex(sha2("text", 256)))
    duplicate_digests = (
        hashed_pages.where(length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    return lookup_join(
        hashed_pages, broadcast_if_small(duplicate_digests), "digest", "left"
    ).select(*pages.columns, refers_to.alias("refers_to"))


def _format_page_record(
    timestamp: str,
    page_id: int | None,
    url: str,
    text: bytes,
    refers_to: int | None = None,
) -> bytes:
    digest = labelled_digest(text)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(text)).encode()

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{timestamp} {record_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if refers_to is None:
        return format_record(headers, http_header + text)
    revisit_headers = {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        "WARC-Refers-To-Date": timestamp,
        REFERS_TO_PAGE_ID: refers_to,
    }
    return format_record(headers | revisit_headers, http_header)


def _read_archive_rows(strict: bool, file: str, start: int, end: int) -> Iterator[dict]:
    with io.BufferedReader(open_file(file), CHUNK_BYTES) as stream:
        for offset, record in read_records(stream, start, end):
            location = {"file": file, "offset": offset}
            if not isinstance(record, WarcError):
                record_type, url = record.headers["warc-type"], record.headers.get(
                    "warc-target-uri"
                )
                yield {
                    **location,
                    "record_type": record_type,
                    "url": url,
                    **vars(record),
                }
            elif strict:
                raise WarcError(f"{file} at byte {offset}: {record}") from record
            else:
                yield {**location, "error": str(record)}
