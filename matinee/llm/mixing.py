"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in random order and split into numbered blocks. A
`MixSchedule` assigns block numbers to the slots of the output shards, and a join on those numbers
finds the documents. These steps shuffle only ids and counts; the texts are joined last.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.llm.batches import binary_digest, text_or_empty
from matinee.llm.mix_schedule import MixSchedule, allocate_source_targets
from matinee.operators.sampling import SEED
from matinee.session import get_max_group_rows, task_count
from matinee.workspace import materialize_columnar

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
MAX_PASSES = 3
MAX_SOURCES = 200_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = rf"{_WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class Mixture:
    """A planned mixture that can be read as counts, documents or blocks.

    `spans` has one row per document span assigned to a slot. Each unsampled document has at least
    one row, with no slot.
    """

    docs: DataFrame
    spans: DataFrame

    def counts(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and words sampled (`taken`) per input row."""
        return (
            self.spans.groupBy("row_no", "doc_id", "size", "source_size", "target")
            .agg(coalesce(F.sum("words"), lit(0)).alias("taken"))
            .drop("row_no")
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and pass, with the input columns.

        A source's last pass may sample only some blocks of a document. In that case `text` contains
        only the sampled words, and `n_chars`, if present, is updated to match.
        """
        samples = (
            self.spans.dropna(subset="words")
            .groupBy("row_no", "digest", "size", "pass")
            .agg(
                (F.sum("words") < col("size")).alias("is_cut"),
                sort_array(collect_list(struct("first", "words"))).alias("spans"),
            )
        )
        sampled_docs = self._with_rows(samples).withColumn(
            "split", when(col("is_cut"), _split_words())
        )
        sampled_docs = sampled_docs.withColumn(
            "cut", array_join(transform("spans", _span_text), "")
        )
        partial_row = col("row").withField("text", col("cut"))
        if n_chars_type := dict(self.docs.dtypes).get("n_chars"):
            partial_row = partial_row.withField(
                "n_chars", length("cut").cast(n_chars_type)
            )
        output_row = when(col("is_cut"), partial_row).otherwise(col("row"))
        return sampled_docs.select(inline(array(output_row)))

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with a `parts` array of (`doc_id`, `text`) structs."""
        span = struct("shard", "slot", "start", "first", "words")
        samples = (
            self.spans.dropna(subset="words")
            .groupBy("row_no", "digest", "doc_id")
            .agg(collect_list(span).alias("spans"))
        )
        spans_with_text = transform(
            "spans", lambda span: span.withField("text", _span_text(span))
        )
        parts = sort_array(collect_list(struct("start", "doc_id", "text")))
        return (
            self._with_rows(samples)
            .withColumn("split", _split_words())
            .select("doc_id", inline(spans_with_text))
            .groupBy("shard", "slot")
            .agg(transform(parts, lambda part: part.dropFields("start")).alias("parts"))
        )

    def _with_rows(self, samples: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(
            _row_digest(), struct("*").alias("row")
        ).dropDuplicates(["digest"])
        return samples.join(keyed_docs, "digest")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_words: int | None = None,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = SEED,
) -> Mixture:
    """Plan a mixture of `total_words` (default: the word count of `docs`), weighted by `source`.

    `weights` maps sources to weights; omitted sources get 0. A sequence is cycled over the sources in
    code point order, nulls last. Each source is read at most `max_passes` times, and any shortfall is
    redistributed by weight. Each source meets its target to the nearest word, and the result does
    not depend on how `docs` is partitioned or ordered.

    Words are split on ASCII whitespace, so null and empty texts have size 0 and are never sampled.
    Null is treated as a separate source. Duplicate rows count as separate documents; rows with the
    same id, source and text are interchangeable. Raises ValueError if there are more than
    `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    doc_sizes = materialize_columnar(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            _row_digest(),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    sources = _plan_sources(doc_sizes, weights, total_words, max_passes)
    target_words = np.rint(sources["target"].to_numpy()).astype(np.int64)
    schedule = MixSchedule(
        sources["source_size"].to_numpy(), target_words, block_words, shard_blocks, seed
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(schedule.slots(shard))
                for shard in batch["id"].to_pylist()
            )

    num_partitions = task_count(
        spark, schedule.shards * shard_blocks, min_rows=10_000, max_rows=2_000_000
    )
    slots = spark.range(schedule.shards, numPartitions=num_partitions).mapInArrow(
        generate_slots,
        "shard long, slot long, source_no long, pass long, block long, length long",
    )
    sources_df = broadcast(spark.createDataFrame(sources))
    doc_metadata = doc_sizes.join(
        sources_df, col("source").eqNullSafe(col("name"))
    ).drop("source", "name")
    return Mixture(
        docs,
        _split_into_spans(
            _assign_word_offsets(doc_metadata, doc_sizes.count(), seed),
            slots,
            block_words,
        ),
    )


def _row_digest() -> Column:
    """Hash each row's id, source and text. Null flags are included because xxhash64 skips nulls."""
    fields = ["doc_id", isnull("doc_id"), "source", isnull("source"), "text"]
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(salt), *fields)), 16, "0") for salt in range(2)
    ]
    return binary_digest(concat(*hex_hashes))


def _split_words() -> Column:
    return regexp_extract_all("row.text", lit(_WORD_AND_SPACE_PATTERN), 0)


def _span_text(span: Column) -> Column:
    span_start = span["first"].cast("int")
    num_words = span["words"].cast("int")
    return array_join(F.slice("split", span_start + 1, num_words), "")


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_words: int | None,
    max_passes: int,
) -> pa.Table:
    """Return each source's `name`, `source_size`, `source_no` and `target` word count."""
    source_sizes = doc_sizes.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    sources = (
        source_sizes.orderBy(asc_nulls_last("name")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into fewer first"
        )
    names = sources["name"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    if not isinstance(weights, Mapping):
        weights = dict(zip(names, cycle(weights)))
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    total = sum(sizes) if total_words is None else total_words
    targets = allocate_source_targets(
        sizes, [weights.get(name, 0) for name in names], total, max_passes
    )
    sources = sources.append_column("source_no", pa.array(np.arange(len(names))))
    return sources.append_column("target", pa.array(targets, pa.float64()))


def _assign_word_offsets(df: DataFrame, num_rows: int, seed: int) -> DataFrame:
    """Add `start`, each document's word offset within its randomly ordered source.

    The leading bits of the random sort key split each source into buckets that are summed separately,
    so a large source is never sorted in one task. The order is independent of the number of buckets.
    """
    bucket_bits = max(8, (num_rows // get_max_group_rows(df.sparkSession)).bit_length())
    df = df.withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), "digest"), 1))
    df = df.withColumn("stretch", shiftright("draw", 63 - bucket_bits))

    def sum_preceding_words(partition_cols: list[str], sort_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_cols = ["source_no", "stretch"]
    bucket_sizes = df.groupBy(*bucket_cols).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_cols, sum_preceding_words(["source_no"], ["stretch"]).alias("origin")
    )
    start = col("origin") + sum_preceding_words(
        bucket_cols, ["draw", "digest", "row_no"]
    )
    return (
        df.join(bucket_offsets, bucket_cols)
        .withColumn("start", start)
        .drop("draw", "stretch", "origin")
    )


def _split_into_spans(df: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries and join each span to the slots assigned to its block."""
    block_ids = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    # Give each empty document a unique negative block number that matches no slot.
    block_ids = when(col("size") > 0, block_ids).otherwise(array(-1 - col("row_no")))
    spans = df.withColumn("block", explode(block_ids)).join(
        slots, ["source_no", "block"], "left"
    )
    block_start = col("block") * block_words - col("start")
    span_start = greatest(block_start, lit(0))
    num_words = least(block_start + coalesce("length", lit(0)), "size") - span_start
    return spans.withColumns(
        {"first": span_start, "words": when(num_words > 0, num_words)}
    )
