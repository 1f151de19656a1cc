"""Tests for loading a folder of CSV files and quarantining invalid records."""

from matinee.ingest.layouts import MOVIE
from matinee.ingest.loading import load_folder
from tests.helpers import assert_same_rows, frame


def test_multiline_records_are_preserved_in_table_and_quarantine(spark, tmp_path):
    # Synthetic data: an unescaped quote, and an over-long title whose lines look like records.
    invalid = ['3,A 12" single,Music', '4,"' + "\n9,Inside,Drama" * 600 + '\n",Drama']
    files = {
        "a/b": "\n".join(
            ["header", '1,"one\rtwo\r\n""three""\n",null', *invalid, '5,"\n","\n"']
        ),
        "c": 'header\r\n6,"null",""\r\n7,"x\r\n\r\ny","z\r"\r\n',
    }
    for name, content in files.items():
        (tmp_path / "csv" / name).mkdir(parents=True)
        (tmp_path / "csv" / name / "movie.csv").write_bytes(content.encode())
    loaded_df = load_folder(spark, f"{tmp_path}/csv", f"{tmp_path}/out", [MOVIE])
    expected = [
        ("movie", 1, 'one\rtwo\r\n"three"\n', None),
        ("movie", 5, "\n", "\n"),
        ("movie", 6, "null", ""),
        ("movie", 7, "x\r\n\r\ny", "z\r"),
    ]
    assert_same_rows(loaded_df, expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/movie")
    assert sorted(row.line_text for row in quarantine_df.collect()) == invalid
