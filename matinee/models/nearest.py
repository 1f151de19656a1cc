"""Approximate nearest neighbour search over movie profiles using cosine similarity.

Movies are clustered into cells, as in an inverted file (IVF) index, and each movie is compared only
with the members of its closest cells. The number of cells to probe depends on the data, so it is
calibrated on a sample for every run.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    xxhash64,
)

from matinee.functions.numbers import hash_bucket, stable_descending, hash_uniform
from matinee.operators.arrays import to_column, to_matrix
from matinee.operators.joins import broadcast_if_small
from matinee.operators.matching import best_in_tiles
from matinee.operators.ordering import top_k_per_group
from matinee.operators.sampling import SEED
from matinee.session import task_count
from matinee.workspace import materialize

TILE_SIZE = 20_000
MAX_CENTROID_BYTES = 256 << 20
CALIBRATION_MOVIES = 1000


def find_nearest_movies(
    profiles: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    cells: int | None = None,
    max_centre_bytes: int = MAX_CENTROID_BYTES,
    calibration_movies: int = CALIBRATION_MOVIES,
    tile_size: int = TILE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return each movie's approximate `k` nearest neighbours with their exact cosine `similarity`.

    `profiles` has `movieid` and `profile`. All-zero profiles cannot be normalized and are dropped.
    `cells` is the number of clusters, by default twice the square root of the movie count. The
    centroids are broadcast, so ValueError is raised if they exceed `max_centre_bytes`. The search
    probes the fewest cells that achieve the target `recall`, measured against an exact search on
    a random sample of about `calibration_movies` movies.
    """
    spark = profiles.sparkSession
    movies = materialize(_normalize_profiles(profiles))
    # Ties go to the lower id, so only the first k + 1 movies with equal vectors can be neighbours.
    candidates = materialize(
        top_k_per_group(movies, ["features"], ["id"], k + 1).drop("pos")
    )
    num_candidates = candidates.count()
    if num_candidates < 2:
        return spark.createDataFrame(
            [], "movieid bigint, pos int, similar_movieid bigint, similarity double"
        )

    cells = cells or 2 * math.isqrt(num_candidates)
    if 8 * cells * len(candidates.first().features) > max_centre_bytes:
        raise ValueError(
            f"the centres of {cells} cells are too large to broadcast; ask for fewer"
        )
    centroids = spark.sparkContext.broadcast(_fit_centroids(candidates, cells, seed))
    members = materialize(
        candidates.withColumn("cell", _closest_cells(centroids, 1)[0])
    )
    sample = movies.filter(
        hash_uniform(seed, "id") < calibration_movies / movies.count()
    )
    num_probes = _calibrate_probe_count(
        recall, sample, members, centroids, k, tile_size
    )
    queries = materialize(
        movies.withColumn("cells", _closest_cells(centroids, num_probes))
    )
    matches = _search_cells(
        queries.withColumn("cell", explode("cells")), members, k, tile_size
    )
    return matches.select("query_id", "pos", "item_id", "score").toDF(
        "movieid", "pos", "similar_movieid", "similarity"
    )


def _normalize_profiles(profiles: DataFrame) -> DataFrame:
    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["profile"])
            norms = np.linalg.norm(vectors, axis=1)
            nonzero = norms > 0
            normalized = to_column(vectors[nonzero] / norms[nonzero, None])
            yield pa.record_batch(
                {"id": batch["movieid"].filter(nonzero), "features": normalized}
            )

    return profiles.mapInArrow(normalize, "id bigint, features array<double>")


def _fit_centroids(candidates: DataFrame, cells: int, seed: int) -> np.ndarray:
    """Fit k-means and return the normalized centroids.

    Random initialization puts more centroids in dense regions, which roughly balances cell sizes.
    """
    vectors = candidates.select(array_to_vector("features").alias("features"))
    model = KMeans(k=cells, initMode="random", maxIter=5, seed=seed).fit(vectors)
    centroids = np.array(model.clusterCenters())
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _closest_cells(centroids: Broadcast, num_cells: int) -> Column:
    """Return the ids of the `num_cells` cells closest to `features`, closest first."""

    @arrow_udf("array<int>")
    def rank_cells(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        chunks = np.array_split(vectors, 1 + len(vectors) // 256)
        rankings = (np.argsort(-chunk @ centroids.value.T) for chunk in chunks)
        return to_column(
            np.concatenate([ids[:, :num_cells].astype(np.int32) for ids in rankings])
        )

    return rank_cells("features")


def _calibrate_probe_count(
    recall: float,
    sample: DataFrame,
    members: DataFrame,
    centroids: Broadcast,
    k: int,
    tile_size: int,
) -> int:
    """Return the minimum number of cells to probe to achieve `recall` on a sample of movies."""
    one_cell = {"cell": lit(0)}
    exact = _search_cells(
        sample.withColumns(one_cell), members.withColumns(one_cell), k, tile_size
    )
    num_cells = len(centroids.value)
    rankings = sample.select("id", _closest_cells(centroids, num_cells)).toDF(
        "query_id", "cells"
    )
    num_probes = (
        exact.join(members.select(col("id").alias("item_id"), "cell"), "item_id")
        .join(rankings, "query_id")
        .agg(percentile(array_position("cells", col("cell")), recall))
        .first()[0]
    )
    return math.ceil(num_probes or num_cells)


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Return each query's top `k` matches across its cells.

    Large cells are split into tiles by sharding both their queries and their members.
    """

    def count_shards(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / tile_size).cast("int").alias(name)
        )

    shards = broadcast_if_small(
        count_shards(queries, "across").join(count_shards(members, "down"), "cell")
    )
    num_tiles = (
        shards.agg(F.sum(col("across").cast("bigint") * col("down"))).first()[0] or 0
    )

    def assign_tiles(df: DataFrame, shard_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(shards, "cell")
            .withColumn(shard_col, hash_bucket(col(shard_col), "id"))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .withColumn("tile", xxhash64("cell", "across", "down"))
        )

    matches = best_in_tiles(
        assign_tiles(queries, "across", "down").withColumn("excluded", array("id")),
        assign_tiles(members, "down", "across"),
        k,
        task_count(queries.sparkSession, num_tiles, min_rows=1, max_rows=64),
    )
    return top_k_per_group(
        matches, ["query_id"], [stable_descending("score"), "item_id"], k
    )
