"""Tests for delivery ingestion. All lines are synthetic, and some are intentionally invalid."""

import gzip
from datetime import datetime

import pytest

from matinee.ingest import layouts
from matinee.ingest.files import read_delivery
from matinee.ingest.lines import get_rejected_lines, parse_valid_rows
from matinee.ingest.loading import PublishedTables
from matinee.plans import loading
from matinee.session import session_settings
from matinee.sources.tables import read_base_tables
from tests.helpers import assert_same_rows, frame, collect_rows, sql

VALID_LINES = {
    "rating": ["1,1,4.5,2005-04-02 23:53:47", "1,99,null,null"],
    "tag": ['1,1,"null",null', "1,1,,null"],
    "movie": ['1,"Bridge, The",Drama'],
    "genome_tags": ["7,slow"],
    "genome_scores": ["1,7,0.5", "1,7,0.5", "null,7,0.1"],
}
EXPECTED_TABLES = {
    "ratings": [(1, 1, 4.5, datetime(2005, 4, 2)), (1, 99, None, None)],
    "movie_tags": [(1, 1, "null", None), (1, 1, "", None)],
    "movies": [(1, "Bridge, The", "Drama")],
    "genome_tags": [(7, "slow")],
    "genome_scores": [(1, 7, 0.5), (1, 7, 0.5), (None, 7, 0.1)],
}


def make_delivery(spark, number, **extra_lines):
    rows = [
        (f"{number}_{kind}.csv", number, kind, line_no, text)
        for kind, texts in VALID_LINES.items()
        for line_no, text in enumerate(
            ["header", *texts, *extra_lines.get(kind, [])], 1
        )
    ]
    return frame(spark, "csv_lines", rows)


def assert_published(spark, target, expected):
    for name, df in read_base_tables(spark, target.data_dir()).items():
        assert_same_rows(df, expected[name])


def test_validation_errors_report_field_and_error_type(spark):
    errors_by_line = {
        '1,1,"open,null': [(0, "quoting")],
        "": [(0, "field_count")],
        "1,1,a,null,": [(0, "field_count")],
        f"1.0,,{'é' * 256},null": [(1, "type"), (2, "type"), (3, "length")],
        "1,1,a,2023-02-29 00:00:00": [(4, "type")],
        "1,1,a,2023-01-01 23:59:60": [(4, "type")],
    }
    lines_df = make_delivery(
        spark, 1, tag=[*errors_by_line, f' +2 ,"3"," a ""b"", {"é" * 247}",null']
    )
    assert (
        dict(
            collect_rows(
                get_rejected_lines(lines_df, layouts.TAG).select("line_text", "faults")
            )
        )
        == errors_by_line
    )
    assert (1, 2, 3, f' a "b", {"é" * 247}', None) in collect_rows(
        parse_valid_rows(lines_df, layouts.TAG)
    )


@pytest.mark.parametrize(
    "kind, line, count",
    [
        ("rating", "2,1,four,null", "invalid_count"),
        ("rating", '" 1",+1,3.0,null', "key_faults"),
        ("tag", "1,1,null,null", "key_faults"),
        ("genome_scores", "5,8,0.5", "orphan_count"),
    ],
)
def test_single_error_rejects_delivery_and_leaves_tables_unchanged(
    spark, tmp_path, kind, line, count
):
    target = PublishedTables(spark, str(tmp_path))
    invalid_df = make_delivery(spark, 2, movie=["2,New,Drama"], **{kind: [line]})
    report_df = target.load(make_delivery(spark, 1).union(invalid_df))
    assert collect_rows(
        report_df.filter(f"{count} = 1").select("delivery_no", "file_kind")
    ) == [(2, kind)]
    status_df = report_df.select("delivery_no", "accepted", "published").distinct()
    assert_same_rows(status_df, [(1, True, True), (2, False, False)])
    assert_published(spark, target, EXPECTED_TABLES)


def test_every_data_line_is_either_loaded_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    loaded_df = loading.csv_load_tags(spark, awkward_dir, str(tmp_path))
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/typed/quarantine/tag").drop("faults")
    )
    lines = sql(
        awkward_dir, "FROM csv_lines WHERE file_kind = 'tag' AND line_no > 1"
    ).fetchall()
    assert quarantined and set(quarantined) < set(lines)
    assert loaded_df.count() + len(quarantined) == len(lines)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    texts = [f"line {n}" if n % 50 else "" for n in range(1, 502)]
    (tmp_path / "rating.csv").write_text("\r\n".join(texts))
    (tmp_path / "genome_tags_01.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (tmp_path / "link.csv").write_text("other\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_delivery(spark, str(tmp_path), 4)
    expected = [("rating.csv", 4, "rating", n, text) for n, text in enumerate(texts, 1)]
    expected += [
        ("genome_tags_01.csv.gz", 4, "genome_tags", *line)
        for line in enumerate("ab", 1)
    ]
    assert_same_rows(lines_df, [*expected, ("link.csv", 4, "", 1, "other")])


def test_files_with_same_name_have_independent_line_numbers(spark, tmp_path):
    folder = tmp_path / "a delivery+1"
    for day in (1, 2):
        (folder / f"day={day}").mkdir(parents=True)
        (folder / f"day={day}/rating.csv").write_text(f"header\n{day},1,4.0,null\n")
    lines_df = read_delivery(spark, str(folder))
    expected = [
        (f"day={day}/rating.csv", line_no) for day in (1, 2) for line_no in (1, 2)
    ]
    assert_same_rows(lines_df.select("file_name", "line_no"), expected)
    assert get_rejected_lines(lines_df, layouts.RATING).isEmpty()


def test_quoted_newlines_do_not_split_records(spark, tmp_path):
    titles = [f'Part "{n}",\n\nthe end' if n % 3 else "Plain" for n in range(60)]
    records = [
        '{},"{}",'.format(n, title.replace('"', '""')) for n, title in enumerate(titles)
    ]
    # The second-to-last line intentionally contains an unescaped quote.
    (tmp_path / "movie.csv").write_text(
        "\n".join(["header", *records, '60,5" disk,', "61,Last,"])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        lines_df = read_delivery(spark, str(tmp_path))
    loaded_df = parse_valid_rows(lines_df, layouts.MOVIE).select("movieid", "title")
    assert_same_rows(loaded_df, [*enumerate(titles), (61, "Last")])
    assert collect_rows(
        get_rejected_lines(lines_df, layouts.MOVIE).select("line_text")
    ) == [('60,5" disk,',)]


def test_ratings_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_rows(loading.ratings_upsert(spark, awkward_dir, str(tmp_path)))
    assert {row[-1] for row in first_run} == {"kept", "updated", "inserted"}
    assert_same_rows(
        loading.ratings_upsert(spark, awkward_dir, str(tmp_path)), first_run
    )
