"""Ready-to-run jobs that apply the corpus operators to a dataset of Parquet tables.

    documents    doc_id, text, source, n_chars
    labels       doc_id, quality, toxic: 0 or 1, for a subset of the documents
    embeddings   vec_id, embedding
    pages        page_id, url, html

Tokenizer files are read from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    element_at,
    floor,
    log2,
    sha2,
    size,
)

from matinee.llm import pieces, warc
from matinee.llm.grid_join import find_near_duplicate_vectors
from matinee.llm.lsh_forest import jaccard_join
from matinee.llm.mixing import mix_sources
from matinee.llm.multiprobe import search_by_inner_product
from matinee.llm.quality import train_quality
from matinee.llm.token_counts import count_tokens
from matinee.llm.token_store import write_tokens
from matinee.llm.toxicity import train_toxicity
from matinee.llm.training import in_fold
from matinee.session import SKEW_JOIN_SETTINGS, prepare_session
from matinee.sources.tables import table_path
from matinee.workspace import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 2
CONTEXT_TOKENS = 4096
QUERY_EVERY = 20
SOURCE_WEIGHTS = (1, 2, 3)
DECISION_THRESHOLD = 0.7

# (number of folds, fold held out from training) for each classifier.
TOXICITY_HOLDOUT, QUALITY_HOLDOUT = (3, 1), (4, 2)

# Spark's default batch sizes suit narrow rows. Batches of full documents would be tens of megabytes.
_CORPUS_SPARK_CONF = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Configure the session for corpus processing and read the given table."""
    configure_corpus_session(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def configure_corpus_session(spark: SparkSession) -> None:
    """Enable skew join handling and reduce batch sizes for document rows."""
    prepare_session(spark, _CORPUS_SPARK_CONF)


def token_id_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarize each one."""
    store_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    tokenizer_path = _tokenizer_file(tokenizer_dir, BYTE_TOKENIZER)
    store = write_tokens(
        read_corpus(spark, data_dir), store_dir, tokenizer_path, EOS_ID
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.9, marking each group's minimum id as kept."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every twentieth embedding as a query."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return search_by_inner_product(queries, embeddings)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    return _score_documents(
        read_corpus(spark, data_dir),
        train_toxicity_scorer(spark, data_dir),
        TOXICITY_HOLDOUT,
    )


def train_toxicity_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Train a toxicity classifier on the dataset's labels and return a reusable score expression."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return train_toxicity(read_corpus(spark, data_dir), train_labels).score()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a quarter of the labels held out."""
    return _score_documents(
        read_corpus(spark, data_dir),
        train_quality_scorer(spark, data_dir),
        QUALITY_HOLDOUT,
    )


def train_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Train a quality classifier on the dataset's labels and return a reusable score expression.

    The only metadata feature is the log2 bucket of `n_chars`. Language and source are excluded to
    avoid biasing scores by a document's origin.
    """
    train_labels = read_corpus(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    metadata = [floor(log2("n_chars"))]
    model = train_quality(read_corpus(spark, data_dir), train_labels, metadata=metadata)
    return model.score(metadata=metadata)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join(read_corpus(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in a 4,096-token context window."""
    model_path = _tokenizer_file(tokenizer_dir, PIECE_MODEL)
    return count_tokens(read_corpus(spark, data_dir), model_path, CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3, 1, ... and count the words sampled per document."""
    return mix_sources(read_corpus(spark, data_dir), SOURCE_WEIGHTS).counts()


# DuckDB reference query for the output of `warc_round_trip`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads),
judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM originals
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN original END AS refers_to
FROM judged
"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, and read back each record's metadata."""
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archives"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        col("headers")[warc.PAGE_ID].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("headers")[warc.REFERS_TO_PAGE_ID].cast("bigint").alias("refers_to"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    return encode_and_decode(read_corpus(spark, data_dir), tokenizer_dir).drop(
        "ids", "bounds"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token `ids` with EOS, their text offsets (`bounds`) and audit digests."""
    model_path = _tokenizer_file(tokenizer_dir, PIECE_MODEL)
    return pieces.encode(docs, model_path, add_end=True, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("bounds", -1) - element_at("bounds", 1)).alias("spanned_bytes"),
        "ids",
        "bounds",
    )


def _score_documents(
    docs: DataFrame, score: Column, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
