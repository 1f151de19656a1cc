from matinee.llm.__main__ import main
from tests.llm.corpus import read_rows


def test_job_writes_artifacts_alongside_result(spark, data_dir, tmp_path):
    main(["warc_round_trip", data_dir, str(tmp_path)])
    assert list(tmp_path.glob("archives/*.warc.zst"))
    pages = read_rows(data_dir, "pages", "page_id")
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(pages)
