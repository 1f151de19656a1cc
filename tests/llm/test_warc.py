import io
import random
from hashlib import sha256
from itertools import pairwise

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException

from matinee.llm import frames, jobs, warc
from matinee.llm.warc_format import (
    DICTIONARY_MAGIC,
    Record,
    WarcError,
    format_record,
    parse_record,
    read_records,
    find_split_offsets,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, read_rows, table

# The records below are synthetic, and several are intentionally corrupted.
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01",
}
RECORD = format_record(HEADERS, b"hello")
DICTIONARY = frames.train_dictionary(
    [format_record(HEADERS, generate_text(n, 50).encode()) for n in range(200)]
)


def read_payloads_and_errors(archive, **read_options):
    records = read_records(io.BytesIO(archive), **read_options)
    return [
        result.payload if isinstance(result, Record) else str(result)
        for _, result in records
    ]


def build_archive(payloads):
    compress = frames.make_compressor(DICTIONARY, 3).compress
    records = [compress(format_record(HEADERS, payload)) for payload in payloads]
    dict_frame = frames.make_skippable_frame(
        DICTIONARY_MAGIC, zstandard.compress(DICTIONARY)
    )
    return dict_frame + b"".join(records)


def test_round_trip_matches_reference_sql(spark, any_corpus, like_a_cluster):
    connection = duckdb.connect()
    rows = read_rows(any_corpus, "pages", "page_id", "url", "html")
    connection.register("pages", table("pages", rows))
    expected = connection.execute(jobs.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(jobs.warc_round_trip(spark, any_corpus), expected)


def test_payloads_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", generate_text(n if n % 3 else 0, 200))
        for n in range(300)
    ]
    pages_df = spark.createDataFrame(table("pages", pages)).repartition(3)
    assert warc.write_archives(pages_df, str(tmp_path)) == 300
    magic_numbers = [
        int.from_bytes(file.read_bytes()[:4], "little") for file in tmp_path.iterdir()
    ]
    assert magic_numbers == [DICTIONARY_MAGIC] * 3

    records = {
        row.url: row for row in warc.read_archives(spark, str(tmp_path)).collect()
    }
    by_id = {row.headers["warc-record-id"]: row for row in records.values()}
    assert len(by_id) == 300
    for page_id, url, html in pages:
        record = records[url]
        assert (record.record_type == "revisit") == (page_id % 3 == 0 and page_id < 297)
        assert (
            by_id.get(record.headers.get("warc-refers-to"), record).payload
            == html.encode()
        )


@pytest.mark.parametrize(
    "stored", [None, DICTIONARY, zstandard.compress(DICTIONARY)], ids="-pc"
)
def test_reads_archive_with_absent_raw_or_compressed_dictionary(stored):
    dictionary = zstandard.ZstdCompressionDict(DICTIONARY) if stored else None
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    payloads = [b"", b"a" * 400_000, generate_text(1, 60_000).encode()]
    record_frames = [
        compressor.compress(format_record(HEADERS, payload)) for payload in payloads
    ]
    dict_frame = (
        frames.make_skippable_frame(DICTIONARY_MAGIC, stored) if stored else b""
    )
    assert (
        read_payloads_and_errors(
            dict_frame
            + frames.make_skippable_frame(0x184D2A50, b"note").join(record_frames)
        )
        == payloads
    )


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"WARC-Type:", b"WARC-Type"), "not a name and a value"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "length"),
        (RECORD.replace(b"Length: 5", b"Length: -4"), "length"),
        (RECORD[:-2], "length"),
        (RECORD + RECORD, "length"),
        (RECORD.replace(b"hello", b"jello"), "does not match"),
        (
            format_record({**HEADERS, "WARC-Payload-Digest": "sha1:" + "0" * 40}, b""),
            "not match",
        ),
        (RECORD.replace(b"sha1:", b"nohash:"), "cannot be read"),
    ],
)
def test_rejects_malformed_records(damaged, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(damaged)


def test_accepts_format_variants_from_other_writers():
    digest = sha256(b"hello").hexdigest()
    headers = {
        **HEADERS,
        "warc-payload-digest": f"SHA-256:{digest}",
        "Note": "one\r\n two",
    }
    record = parse_record(format_record(headers, b"hello").replace(b"1.1", b"1.0"))
    assert (record.payload_digest, record.headers["note"]) == (digest, "one two")


def test_corruption_is_isolated_to_one_frame_unless_framing_is_invalid():
    frame = frames.make_compressor(b"", 3).compress(RECORD)
    corrupted = frame[:-1] + bytes([frame[-1] ^ 1])
    assert [
        result == b"hello"
        for result in read_payloads_and_errors(frame + corrupted + frame)
    ] == [True, False, True]
    for end in range(1, len(frame)):
        first, second = read_payloads_and_errors(frame + frame[:end])
        assert first == b"hello" and "unreadable" in second
    assert "no frame" in read_payloads_and_errors(b"garbage" + frame)[0]
    assert (
        "decoded"
        in read_payloads_and_errors(
            frames.make_compressor(DICTIONARY, 3).compress(RECORD)
        )[0]
    )
    assert (
        "longer"
        in read_payloads_and_errors(
            zstandard.compress(b"0" * 10_000), max_record_bytes=1000
        )[0]
    )


def test_strict_mode_raises_and_lenient_mode_returns_error_row(spark, tmp_path):
    frame = zstandard.compress(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:20])
    with pytest.raises(PythonException, match=f"cut.warc.zst at byte {len(frame)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
    lenient_df = warc.read_archives(spark, str(tmp_path), strict=False)
    expected = [(0, True), (len(frame), False)]
    assert collect_rows(lenient_df.selectExpr("offset", "isnull(error)")) == expected


@pytest.mark.parametrize("stretch_bytes", [1, 700, 10**9])
def test_split_reads_return_same_records_and_errors_as_full_read(stretch_bytes):
    intact = build_archive(generate_text(n, 30).encode() for n in range(12))
    positions = [*range(20), *range(len(build_archive([])), len(intact), 13)]
    corrupted = [
        intact[:pos] + bytes([intact[pos] ^ 0xFF]) + intact[pos + 1 :]
        for pos in positions
    ]
    for archive in [intact, *corrupted, *[intact[:pos] for pos in positions]]:
        bounds = find_split_offsets(io.BytesIO(archive), stretch_bytes)
        splits = [
            read_payloads_and_errors(archive, start=start, end=end)
            for start, end in pairwise(bounds)
        ]
        assert [
            result for split in splits for result in split
        ] == read_payloads_and_errors(archive)


def test_split_offsets_ignore_archive_nested_in_payload():
    random_bytes = random.Random(0).randbytes
    inner = zstandard.compress(format_record(HEADERS, random_bytes(300)))
    archive = build_archive(
        [random_bytes(200_000) + inner + random_bytes(200_000), b"hello"]
    )
    assert inner in archive
    bounds = find_split_offsets(io.BytesIO(archive), 1)
    assert bounds[1:-1] == [offset for offset, _ in read_records(io.BytesIO(archive))]
    assert len(bounds) == 4


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    archive = build_archive(generate_text(n, 200).encode() for n in range(100))
    (tmp_path / "long.warc.zst").write_bytes(archive[:-5])
    (tmp_path / "short.warc.zst").write_bytes(zstandard.compress(RECORD))
    unsplit_df = warc.read_archives(spark, str(tmp_path), strict=False)
    split_df = warc.read_archives(
        spark, str(tmp_path), strict=False, stretch_bytes=len(archive) // 4
    )
    rows = split_df.selectExpr(
        "offset", "payload", "error", "spark_partition_id() AS task"
    ).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        collect_rows(unsplit_df.select("offset", "payload", "error")),
    )
    assert (len(rows), sum(row.error is not None for row in rows)) == (101, 1)
    assert len({row.task for row in rows}) >= 4
