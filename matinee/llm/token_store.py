"""On-disk token id storage with one Zstandard frame per document and a shared dictionary.

Separate frames let a reader fetch a document with a single seek, and the dictionary recovers the
compression ratio lost by compressing short documents individually. A store folder contains:

    dictionary.zdict   trained on a sample of the serialised id arrays
    shard-NNNNNN.zst   a skippable frame with the dictionary's SHA-256, then the documents' frames
    index/             Parquet: the shard, byte offset, byte length and token count of each document
    manifest.json      the id type, the dictionary's SHA-256 and the shards' token counts

The manifest is written last, so a store without one is incomplete.
"""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from matinee.llm import frames
from matinee.llm.batches import (
    CHUNK_BYTES,
    WorkerResource,
    flatten_bytes,
    select_id_and_text,
    list_column,
    map_texts,
    lengths_to_offsets,
)
from matinee.llm.byte_bpe import TextEncoder
from matinee.llm.files import create_file, create_empty_folder, open_file
from matinee.operators.joins import filter_by_keys
from matinee.sources.records import RecordFolder
from matinee.workspace import absolute_path, materialize_columnar, temporary_results

_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, length bigint, n_tokens bigint, before bigint"


class TokenStore:
    """Reader for a completed store. Reads fail if the dictionary or a shard is swapped or corrupt."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = absolute_path(spark, folder)
        self.manifest = RecordFolder(spark, folder).read("manifest")

    def index(self) -> DataFrame:
        """Return one index row per document; `before` is its token offset within the shard."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, doc_ids: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or those in `doc_ids`.

        `start` is the document's global token offset. Only the requested frames are read.
        With `packed`, `ids` is a binary of little-endian 32-bit integers instead of an array.
        """
        folder = self.folder
        digest = self.manifest["dictionary_sha256"]
        id_type = self.manifest["id_type"]
        shard_starts = lengths_to_offsets(self.manifest["shard_tokens"])

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompress = frames.decompressor(
                _read_dictionary(folder, digest)
            ).decompress
            for shard, runs in groupby(_coalesce_reads(batches), itemgetter(0)):
                with open_file(_shard_path(folder, shard)) as file:
                    if file.read(len(_shard_header(digest))) != _shard_header(digest):
                        raise ValueError(
                            f"shard {shard} of {folder} needs another dictionary"
                        )
                    for _, run in runs:
                        ids, offsets = _read_run(file, run, decompress, id_type)
                        yield pa.record_batch(
                            {
                                "doc_id": run["doc_id"],
                                "start": run["before"].to_numpy() + shard_starts[shard],
                                "n_tokens": np.diff(offsets),
                                "ids": (_pack_token_ids if packed else list_column)(
                                    ids, offsets
                                ),
                            }
                        )

        entries = self.index()
        if doc_ids is not None:
            entries = filter_by_keys(entries, doc_ids.select("doc_id"))
        ids_sql_type = "binary" if packed else "array<int>"
        return entries.sortWithinPartitions("shard", "offset").mapInArrow(
            read_partition,
            f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_sql_type}",
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sample_size: int = frames.SAMPLE_ROWS,
    level: int = 3,
) -> TokenStore:
    """Tokenise every `text`, append `end_id`, and store the token ids sorted by `doc_id`.

    `folder` must be new or empty. Rows are not deduplicated. A null or empty text encodes to just
    `end_id`. Null document ids sort first, and ties are broken by the CRC-32 of the token ids. An
    empty input produces an empty store. The dictionary is trained on at most `sample_size` short
    documents. Only compressed frames are shuffled.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    folder = create_empty_folder(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    encoder = WorkerResource(spark, TextEncoder, tokenizer_json)

    def serialise(texts: pa.Array) -> list[bytes]:
        ids, offsets = encoder.get().encode(texts)
        ids, end_id_bytes = ids.astype(id_type), np.array(end_id, id_type).tobytes()
        return [
            ids[start:end].tobytes() + end_id_bytes
            for start, end in pairwise(offsets.tolist())
        ]

    sample = frames.sample_for_dictionary(docs, "doc_id", sample_size)
    sample = map_texts(sample, lambda texts: {"ids": serialise(texts)}, "ids binary")
    dictionary = frames.train_dictionary([bytes(row.ids) for row in sample.collect()])
    digest = hashlib.sha256(dictionary).hexdigest()
    with create_file(f"{folder}/dictionary.zdict") as file:
        file.write(dictionary)

    def compress(texts: pa.Array) -> dict:
        compressor = frames.make_compressor(dictionary, level)
        serialised = serialise(texts)
        arrays = [np.frombuffer(ids, id_type) for ids in serialised]
        return {
            "n_tokens": [len(ids) for ids in arrays],
            "checksum": [zlib.crc32(ids.astype("<u4")) for ids in arrays],
            "frame": [compressor.compress(ids) for ids in serialised],
        }

    with temporary_results(spark):
        # Materialise so that sampling for range partitioning does not tokenise everything twice.
        # The serial number acts as a salt, spreading heavily duplicated rows across shards.
        compressed = materialize_columnar(
            map_texts(
                docs, compress, "n_tokens bigint, checksum bigint, frame binary"
            ).withColumn("serial", monotonically_increasing_id())
        )
        sort_keys = ["doc_id", "checksum", "serial"]
        sorted_df = compressed.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        index = sorted_df.mapInArrow(
            lambda batches: _write_shard(batches, folder, digest), _INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_tokens = dict(index.groupBy("shard").sum("n_tokens").collect())
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "dictionary_sha256": digest,
        "shard_tokens": [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
    }
    RecordFolder(spark, folder).add("manifest", manifest)
    return TokenStore(spark, folder)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.zst"


def _shard_header(digest: str) -> bytes:
    return frames.make_skippable_frame(frames.SKIPPABLE_MAGIC[0], bytes.fromhex(digest))


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, digest: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames as one shard, and yield their index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with create_file(_shard_path(folder, shard)) as file:
        bytes_written = file.write(_shard_header(digest))
        for batch in chain([first_batch], batches):
            data, offsets = flatten_bytes(batch["frame"])
            token_offsets = tokens_written + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": bytes_written + offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": batch["n_tokens"],
                    "before": token_offsets[:-1],
                }
            )
            bytes_written, tokens_written = (
                bytes_written + file.write(data),
                token_offsets[-1],
            )


def _read_dictionary(folder: str, digest: str) -> bytes:
    with open_file(f"{folder}/dictionary.zdict") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {folder} is not the one in its manifest")
    return dictionary


def _coalesce_reads(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the shard and index entries of each run of contiguous frames, bounded in read size."""
    for batch in batches:
        shards, offsets, lengths, token_offsets = (
            batch[name].to_numpy() for name in ("shard", "offset", "length", "before")
        )
        has_gap = (np.diff(shards) != 0) | (np.diff(offsets) != lengths[:-1])
        split_points = (
            np.flatnonzero(has_gap | (np.diff(token_offsets // CHUNK_BYTES) != 0)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield int(shards[start]), batch[start:end]


def _read_run(
    file: pa.NativeFile, run: pa.RecordBatch, decompress, id_type: str
) -> tuple[np.ndarray, np.ndarray]:
    bounds = lengths_to_offsets(run["length"].to_numpy()).tolist()
    data = file.read_at(bounds[-1], run["offset"][0].as_py())
    arrays = [
        np.frombuffer(decompress(data[start:end]), id_type)
        for start, end in pairwise(bounds)
    ]
    if [len(ids) for ids in arrays] != run["n_tokens"].to_pylist():
        raise ValueError(
            "a frame does not hold the number of ids that the index promises"
        )
    return np.concatenate(arrays).astype("<i4"), lengths_to_offsets(
        run["n_tokens"].to_numpy()
    )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
