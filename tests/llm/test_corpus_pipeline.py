from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import mutate_text, generate_text, read_rows, write_corpus


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, processor):
    clean = {n: generate_text(n, 120) for n in range(90)}
    # "zorblax" is a made-up insult.
    toxic = {
        n: f"{generate_text(n, 60)} zorblax {generate_text(-n, 60)}"
        for n in range(100, 130)
    }
    low_quality = {
        n: f"{generate_text(n, 3).upper()}!!! " * 40 for n in range(200, 230)
    }
    duplicates = {300: clean[1], 301: mutate_text(clean[2], 0, 1), 302: toxic[100]}
    texts = clean | toxic | low_quality | duplicates
    corpus_dir = write_corpus(
        tmp_path / "in",
        documents=[(n, text, "ab"[n % 2], len(text)) for n, text in texts.items()],
        labels=[
            (n, int(n not in low_quality), int(n in toxic))
            for n in texts
            if n < 300 and n % 5
        ],
    )
    result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    def read_stage_output(stage):
        return collect_rows(
            spark.read.parquet(f"{tmp_path}/corpus/{stage}").select("doc_id", "text")
        )

    assert dict(read_stage_output("toxicity")).keys() == texts.keys() - {*toxic, 302}
    assert dict(read_stage_output("quality")).keys() == {*clean, 300, 301}
    assert_same_rows(read_stage_output("near_duplicates"), list(clean.items()))
    words_per_source = Counter(
        doc_id % 2 for doc_id, text in read_stage_output("mixing") for _ in text.split()
    )
    assert words_per_source == {0: 30 * 120, 1: 60 * 120}
    expected = [
        (n, processor.encode(text, add_eos=True))
        for n, text in read_stage_output("mixing")
    ]
    assert_same_rows(result_df.select("doc_id", "ids"), expected)


@pytest.mark.parametrize("corpus", ["awkward_corpus", "empty_corpus"])
def test_stages_preserve_schema_on_edge_case_input(spark, request, tmp_path, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    ids = set(read_rows(corpus_dir, "documents", "doc_id"))
    assert set(
        collect_rows(result_df.select("doc_id"))
    ) <= ids and result_df.isEmpty() == (not ids)
    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{tmp_path}/corpus/{name}").dtypes == input_dtypes


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        tmp_path / "in", documents=[(n, "text") for n in range(12)]
    )
    started_stages = []

    def make_filter_stage(divisor):
        def run_stage(spark, docs_df, data_dir):
            started_stages.append(divisor)
            error_expr = isnull(raise_error("stopped by the test"))
            return docs_df.filter(
                error_expr if started_stages == [2, 3] else col("doc_id") % divisor == 0
            )

        return f"multiples_of_{divisor}", run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        assert_same_rows(result_df.select("doc_id"), [(0,), (6,)])
    assert started_stages == [2, 3, 3]

    write_corpus(tmp_path / "in", documents=[(n, "other text") for n in range(12)])
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
