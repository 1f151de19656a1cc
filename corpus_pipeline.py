"""Corpus preprocessing pipeline: toxicity and quality filters, deduplication, mixing, tokenization.

Each stage takes `(spark, docs, data_dir)`. The filters are trained on the labelled documents of
the dataset in `data_dir`, and every stage except the last preserves the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import jobs
from matinee.llm.lsh_forest import drop_near_duplicates
from matinee.llm.mixing import mix_sources
from matinee.llm.stages import StageCheckpoints
from matinee.sources.tables import table_path
from matinee.workspace import resolve_output_dir, temporary_results


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier does not flag."""
    return docs.filter(
        jobs.train_toxicity_scorer(spark, data_dir) < jobs.DECISION_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return docs.filter(
        jobs.train_quality_scorer(spark, data_dir) >= jobs.DECISION_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    jobs.configure_corpus_session(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights.

    Returns one row per document and epoch, containing the words selected for that epoch.
    """
    jobs.configure_corpus_session(spark)
    return mix_sources(docs, jobs.SOURCE_WEIGHTS).documents()


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return SentencePiece token ids and spans per row, with digests of the ids and decoded text."""
    jobs.configure_corpus_session(spark)
    return jobs.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet under the stage name.

    Rerunning with the same `out_dir` resumes after the last completed stage, or raises ValueError
    if the documents or labels have changed since the previous run.
    """
    input_paths = [table_path(data_dir, name) for name in ("documents", "labels")]
    checkpoints = StageCheckpoints(
        spark, f"{resolve_output_dir(spark, out_dir)}/corpus", input_paths
    )
    docs = jobs.read_corpus(spark, data_dir)
    for name, stage in STAGES:
        if not checkpoints.has(name):
            with temporary_results(spark):
                checkpoints.add(name, stage(spark, docs, data_dir))
        docs = checkpoints.read(name)
    return docs
