import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jobs
from matinee.llm.batches import CHUNK_BYTES, select_id_and_text, lengths_to_offsets
from matinee.llm.factorization_machine import FactorizationMachine, SparseRows
from matinee.llm.quality import train_quality
from matinee.llm.toxicity import train_toxicity
from matinee.llm.training import sample_labelled_texts
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, read_rows, table, write_corpus

parametrize_classifiers = pytest.mark.parametrize(
    "job, folds, fold", [(jobs.toxicity_scores, 3, 1), (jobs.quality_scores, 4, 2)]
)


def is_held_out(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def make_input_dfs(spark, texts, labels):
    label_rows = [(n, label, label) for n, label in enumerate(labels)]
    tables = table("documents", list(enumerate(texts))), table("labels", label_rows)
    return [spark.createDataFrame(arrow_table) for arrow_table in tables]


@pytest.mark.parametrize(
    "job, label, min_recall",
    [(jobs.toxicity_scores, "toxic", 0.7), (jobs.quality_scores, "quality", 0.98)],
)
def test_predicts_held_out_labels(spark, larger_dir, job, label, min_recall):
    true_labels = dict(read_rows(larger_dir, "labels", "doc_id", label))
    held_out_rows = [row for row in job(spark, larger_dir).collect() if row.held_out]
    assert (
        np.mean(
            [row.predicted for row in held_out_rows if true_labels.get(row.doc_id) == 1]
        )
        >= min_recall
    )
    assert (
        np.mean(
            [row.predicted for row in held_out_rows if true_labels.get(row.doc_id) == 0]
        )
        <= 0.02
    )


@parametrize_classifiers
def test_held_out_labels_and_sources_do_not_affect_scores(
    spark, data_dir, tmp_path, job, folds, fold
):
    docs = read_rows(data_dir, "documents", "doc_id", "text", "n_chars")
    modified_labels = [
        (
            doc_id,
            *[
                1 - label if is_held_out(doc_id, folds, fold) else label
                for label in labels
            ],
        )
        for doc_id, *labels in read_rows(
            data_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    modified_docs = [
        (doc_id, text, "elsewhere", n_chars) for doc_id, text, n_chars in reversed(docs)
    ]
    modified_dir = write_corpus(
        tmp_path, documents=modified_docs, labels=modified_labels
    )
    assert_same_rows(
        job(spark, modified_dir), collect_rows(job(spark, data_dir)), tolerance=1e-6
    )


@parametrize_classifiers
@pytest.mark.parametrize("corpus", ["awkward_corpus", "empty_corpus"])
def test_scores_every_row(spark, request, corpus, job, folds, fold):
    corpus_dir = request.getfixturevalue(corpus)
    scored_rows = job(spark, corpus_dir).collect()
    ids = [doc_id for (doc_id,) in read_rows(corpus_dir, "documents", "doc_id")]
    assert_same_rows(
        [row[:2] for row in scored_rows],
        [(n, is_held_out(n, folds, fold)) for n in ids],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize(
    "mark, low, high", [(None, 0.5, 0.5), (0, 0, 0.3), (1, 0.7, 1)]
)
def test_handles_single_class_or_null_labels(spark, train, mark, low, high):
    docs_df, labels_df = make_input_dfs(
        spark, [generate_text(n, 30) for n in range(8)] + [None], [mark] * 9
    )
    scores = docs_df.select(train(docs_df, labels_df).score()).collect()
    assert all(low <= score <= high for (score,) in scores)


def test_sample_is_bounded_and_excludes_conflicting_or_invalid_labels(spark):
    doc_rows = [
        *enumerate(["same", "same", "torn", "torn", "both", "odd"], 1),
        (None, ""),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, 2),
        (None, 1),
        (7, 0),
    ]
    docs_df = spark.createDataFrame(
        table("documents", doc_rows + [(7, str(n)) for n in range(20)])
    )
    labels_df = spark.createDataFrame(table("labels", label_rows))
    sample_df = sample_labelled_texts(
        select_id_and_text(docs_df), labels_df, "quality", 100
    )
    expected = [("same", 1), *[(str(n), 0) for n in range(20)]]
    assert_same_rows(sample_df.select("text", "label"), expected)
    assert (
        sample_labelled_texts(
            select_id_and_text(docs_df), labels_df, "quality", 9
        ).count()
        == 9
    )


def test_detects_toxic_word_regardless_of_form_or_position(spark):
    # "zorblax" is a made-up insult.
    texts = [f"{generate_text(n, 40)} {'zorblaxes' * (n % 4 == 0)}" for n in range(80)]
    model = train_toxicity(
        *make_input_dfs(spark, texts, [int(n % 4 == 0) for n in range(80)])
    )
    assert (model.ratios > 0).all()
    padding = "." * (CHUNK_BYTES - 5)
    test_texts = [
        " ZORBLAXING ",
        f"{padding} zorblaxing {padding}",
        f"{padding * 2} zorblaxing ",
        padding,
    ]
    docs_df, _ = make_input_dfs(spark, test_texts, [])
    scores = [
        score for _, score in sorted(docs_df.select("doc_id", model.score()).collect())
    ]
    assert (
        scores[:3] == pytest.approx([scores[0]] * 3)
        and scores[0] > 0.7 > 0.1 > scores[3]
    )


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    dense = rng.normal(size=(6, 9)) * (
        rng.random((6, 9)) < np.linspace(0, 1, 6)[:, None]
    )
    sparse = SparseRows(
        dense.nonzero()[1],
        dense[dense != 0],
        lengths_to_offsets((dense != 0).sum(axis=1)),
    )
    gram = model.factors @ model.factors.T
    interactions = [
        sum(gram[i, j] * x[i] * x[j] for i, j in combinations(range(9), 2))
        for x in dense
    ]
    assert model.margins(sparse) == pytest.approx(
        0.3 + dense @ model.weights + interactions
    )


def test_learns_word_metadata_interaction(spark):
    """Neither the word nor `shelf` is predictive alone, so a linear model cannot learn this."""
    ids = np.arange(200)
    texts = [f"{('recipe ', 'theorem ')[n % 2] * 9}n{n:03}" for n in ids]
    labels = (ids % 2 == ids // 2 % 2).astype(int).tolist()
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, "shelf": ids // 2 % 2})
    )
    model = train_quality(
        docs_df, make_input_dfs(spark, [], labels[:160])[1], metadata=["shelf"]
    )
    scores = sorted(docs_df.select("doc_id", model.score(metadata=["shelf"])).collect())
    assert [int(score >= 0.5) for _, score in scores[160:]] == labels[160:]
