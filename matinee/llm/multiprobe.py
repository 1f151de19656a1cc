"""Approximate nearest neighbour search by inner product, using multiprobe LSH.

The buckets of all hash tables are partitioned into shards. Spark routes each item to the shards of
its buckets and each query to the shards of its probes. Each shard deduplicates the candidates from
the probed buckets and scores them exactly, then the per-shard top-k results are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sqrt,
    xxhash64,
)

from matinee.functions.numbers import dot, hash_bucket
from matinee.llm.batches import (
    flatten_lists,
    list_column,
    offsets_to_row_indices,
    concat_ranges,
    sorted_distinct,
)
from matinee.llm.stable_hashing import HashTables
from matinee.llm.vectors import validate_vectors, infer_dimension
from matinee.operators.arrays import to_matrix
from matinee.operators.joins import broadcast_if_small, lookup_join
from matinee.operators.sampling import SEED
from matinee.workspace import materialize_columnar

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_HASH_BATCH_ROWS = 256


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour count, recall target and partitioning settings for a search.

    Slot width and probe count are tuned until the `tables` reach `target_recall` against brute
    force on a sample of at most `tuning_queries` queries. `tile_values` is the approximate per-task
    limit on vector components, applied to items and queries separately.
    """

    neighbours: int = 20
    target_recall: float = 0.96
    tables: int = 8
    max_probes: int = 2048
    tuning_queries: int = 200
    tile_values: int = 3_000_000
    seed: int = SEED


DEFAULT_SEARCH_CONFIG = SearchConfig()


def search_by_inner_product(
    queries: DataFrame, items: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each query's top items by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding` columns. A query never matches its own id, and ties
    are broken by the lower id. Scores are exact, in double precision. Queries with too few
    candidates fall back to brute force. `sample_recall` is the recall measured during tuning.

    Rows are dropped if their id is null, or their embedding is null, zero, contains non-finite
    values or differs from the inferred item dimension. Rows are deduplicated by id, keeping the
    smallest embedding.
    """
    dimension = infer_dimension(items)
    queries, items = _deduplicate_vectors(queries, dimension), _deduplicate_vectors(
        items, dimension
    )
    num_items, max_norm = items.agg(
        count("*"), sqrt(F.max(dot("vector", "vector")))
    ).first()
    tile_rows = max(1, config.tile_values // dimension)

    def brute_force_search(query_subset: DataFrame) -> DataFrame:
        single_bucket = expr("array(struct(0L AS shard, array(0L) AS buckets))")
        sides = [df.withColumn("routes", single_bucket) for df in (query_subset, items)]
        return _top_k_in_shared_buckets(*sides, config.neighbours, tile_rows)

    num_hashes = max(1, num_items.bit_length() - 2)
    tables = HashTables.draw(
        config.tables,
        num_hashes,
        dimension,
        max_norm or 1.0,
        config.max_probes,
        config.seed,
    )
    sample = materialize_columnar(
        queries.orderBy(xxhash64("id")).limit(config.tuning_queries)
    )
    tables, recall = _tune_hash_tables(
        tables, sample, brute_force_search(sample), items, config.target_recall
    )

    # Size shards to two thirds of a tile so that only skewed buckets force a split.
    num_shards = max(1, math.ceil(1.5 * num_items * config.tables / tile_rows))
    routed = [
        materialize_columnar(
            df.withColumn("routes", _bucket_keys_by_shard(key_fn, num_shards))
        )
        for df, key_fn in ((queries, tables.probe_sequences), (items, tables.buckets))
    ]
    results = materialize_columnar(
        _top_k_in_shared_buckets(*routed, config.neighbours, tile_rows)
    )

    complete_ids = results.filter(col("rank") == config.neighbours).select("query_id")
    incomplete = materialize_columnar(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if not incomplete.isEmpty():
        results = results.join(complete_ids, "query_id", "left_semi").unionByName(
            brute_force_search(incomplete)
        )
    return results.withColumn("sample_recall", lit(recall).cast("double"))


def _deduplicate_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = validate_vectors(embeddings, dimension).dropna()
    return materialize_columnar(
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _tune_hash_tables(
    tables: HashTables,
    sample: DataFrame,
    ground_truth: DataFrame,
    items: DataFrame,
    target_recall: float,
) -> tuple[HashTables, float | None]:
    """Tune the tables on the sampled queries and their true neighbours, both bounded in size."""
    true_pairs = ground_truth.select("query_id", col("vec_id").alias("id"))
    tuning_set = (
        items.join(broadcast(materialize_columnar(true_pairs)), "id")
        .groupBy("query_id")
        .agg(collect_list("vector").alias("neighbours"))
        .join(broadcast(sample.toDF("query_id", "vector")), "query_id")
        .toArrow()
    )
    if not len(tuning_set):
        return tables, None
    neighbours = [to_matrix(row.values) for row in tuning_set["neighbours"]]
    return tables.tuned(to_matrix(tuning_set["vector"]), neighbours, target_recall)


def _bucket_keys_by_shard(
    key_fn: Callable[[np.ndarray], np.ndarray], num_shards: int
) -> Column:
    """Return a column of each vector's bucket keys, grouped by shard."""

    def group_by_shard(keys: np.ndarray) -> pa.Array:
        keys = np.take_along_axis(
            keys, np.argsort(keys % num_shards, axis=1, kind="stable"), 1
        )
        starts = np.flatnonzero(np.diff(keys % num_shards, axis=1, prepend=-1))
        buckets = list_column(keys.ravel(), np.append(starts, keys.size))
        routes = pa.record_batch(
            {"shard": keys.flat[starts] % num_shards, "buckets": buckets}
        )
        offsets = np.searchsorted(starts, np.arange(len(keys) + 1) * keys.shape[1])
        return list_column(routes.to_struct_array(), offsets)

    @arrow_udf("array<struct<shard bigint, buckets array<bigint>>>")
    def route(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            to_matrix(vectors), math.ceil(len(vectors) / _HASH_BATCH_ROWS)
        )
        return pa.concat_arrays([group_by_shard(key_fn(batch)) for batch in batches])

    return route("vector")


def _top_k_in_shared_buckets(
    queries: DataFrame, items: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top `k` items among those that share a bucket with it in `routes`.

    To handle skew, a shard with too many queries or items is split on that side, and each pair of
    query and item splits is processed as a separate tile. Buckets of any size are searched without
    truncation.
    """
    sides = {
        "query": queries.select("id", "vector", inline("routes")),
        "item": items.select("id", "vector", inline("routes")),
    }
    query_splits, item_splits = (
        df.groupBy("shard").agg(ceil(count("*") / tile_rows).cast("int").alias(side))
        for side, df in sides.items()
    )
    split_counts = broadcast_if_small(query_splits.join(item_splits, "shard"))

    def group_by_tile(side: str, other_side: str):
        df = lookup_join(sides[side], split_counts, "shard")
        df = df.withColumn(side, hash_bucket(col(side), "id"))
        df = df.withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
        # Prefix the columns to avoid ambiguous references between the two sides of the cogroup.
        df = df.toDF(*[f"{side}_{name}" for name in df.columns])
        return df.groupBy(f"{side}_shard", f"{side}_query", f"{side}_item")

    tile_results = (
        group_by_tile("query", "item")
        .cogroup(group_by_tile("item", "query"))
        .applyInArrow(
            lambda tile_queries, tile_items: _search_tile(tile_queries, tile_items, k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    # An item returned by several shards has the same score in each, so its duplicates share a rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = tile_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _search_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(items):
        return _RESULT_SCHEMA.empty_table()
    ids = items["item_id"].to_numpy()
    vectors = to_matrix(items["item_vector"])
    keys, key_offsets = flatten_lists(items["item_buckets"])
    order = np.argsort(keys)
    keys, item_indices = keys[order], offsets_to_row_indices(key_offsets)[order]

    probes, probe_offsets = flatten_lists(queries["query_buckets"])
    query_columns = queries["query_id"].to_numpy(), to_matrix(queries["query_vector"])
    results = []
    for query_id, query, (start, end) in zip(*query_columns, pairwise(probe_offsets)):
        starts, ends = (
            np.searchsorted(keys, probes[start:end], side) for side in ("left", "right")
        )
        candidates = sorted_distinct(item_indices[concat_ranges(starts, ends - starts)])
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, einsum rounds a given pair's score identically in every tile.
        scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        if len(scores) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
