from collections import Counter, defaultdict

import numpy as np
import pytest

from matinee.llm import jobs
from matinee.llm.grid_join import find_close_intervals, find_near_duplicate_vectors
from matinee.llm.multiprobe import SearchConfig, search_by_inner_product
from matinee.llm.stable_hashing import HashTables
from tests.helpers import assert_same_rows
from tests.llm.corpus import brute_force_components, read_rows, table


def to_embedding_matrix(rows):
    """Stack the embeddings into a matrix, replacing invalid ones with zero vectors."""
    vectors = [np.array(vector or [], float) for _, vector in rows]
    (dim, _), *_ = Counter(map(len, vectors)).most_common(1) or [(1, 0)]
    cleaned_vectors = [
        v if len(v) == dim and np.isfinite(v).all() else np.zeros(dim) for v in vectors
    ]
    return np.array(cleaned_vectors).reshape(len(rows), dim)


def brute_force_deduplicate(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = to_embedding_matrix(rows)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)
    return [
        (vec_id, degree, min_id, vec_id == min_id and vec_id is not None)
        for vec_id, (degree, min_id) in zip(
            ids, brute_force_components(ids, unit_vectors @ unit_vectors.T >= 0.9)
        )
    ]


def make_embeddings(spark, vectors):
    rows = list(enumerate(np.float32(vectors).tolist()))
    return rows, spark.createDataFrame(table("embeddings", rows))


def test_link_counts_and_components_match_brute_force(spark, any_corpus):
    expected = brute_force_deduplicate(
        read_rows(any_corpus, "embeddings", "vec_id", "embedding")
    )
    assert_same_rows(jobs.embedding_near_duplicates(spark, any_corpus), expected)


@pytest.mark.parametrize("block_rows", [30, 700])
def test_pruning_distant_intervals_preserves_all_links(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = np.concatenate([np.eye(6)[:3], -np.eye(6)[:3]])
    noise = rng.normal(0, 0.17, (1200, 6))
    rows, embeddings_df = make_embeddings(
        spark, centroids[rng.integers(6, size=1200)] + noise
    )
    result_df = find_near_duplicate_vectors(embeddings_df, block_values=6 * block_rows)
    assert_same_rows(result_df, brute_force_deduplicate(rows))


def test_only_neighbouring_intervals_are_paired(spark):
    bounds_df = spark.range(300).selectExpr("id", "array(id + 0D)", "array(id + 0.9D)")
    bounds_df = bounds_df.toDF("interval", "low", "high")
    expected = [(a, b) for a in range(300) for b in range(a, min(a + 2, 300))]
    assert_same_rows(
        find_close_intervals(bounds_df, 300, dimensions=1, epsilon=0.5), expected
    )


def assert_neighbour_recall(result_df, rows, min_recall=0.9):
    vectors = {
        n: v
        for (n, _), v in zip(rows, to_embedding_matrix(rows))
        if n is not None and v.any()
    }
    neighbours_by_query, hits = defaultdict(list), []
    for query_id, rank, vec_id, score, _ in sorted(result_df.collect()):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
    assert set(neighbours_by_query) == {
        n for n in vectors if n % 20 == 0 and len(vectors) > 1
    }
    for query_id, neighbours in neighbours_by_query.items():
        query = vectors[query_id]
        exact_top_k = sorted(
            (-(query * v).sum(), n) for n, v in vectors.items() if n != query_id
        )[:20]
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == len(
            exact_top_k
        )
        hits += [n in {vec_id for _, vec_id in neighbours} for _, n in exact_top_k]
    assert sum(hits) >= min_recall * len(hits)


def test_recall_against_brute_force(spark, any_corpus):
    rows = read_rows(any_corpus, "embeddings", "vec_id", "embedding")
    assert_neighbour_recall(jobs.nearest_embeddings(spark, any_corpus), rows)


def test_recall_beyond_tuning_sample_with_one_third_duplicates(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = vectors[0] * 4
    rows, embeddings_df = make_embeddings(spark, vectors)
    config = SearchConfig(tuning_queries=50, tile_values=16 * 600)
    result_df = search_by_inner_product(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, config
    )
    assert_neighbour_recall(result_df, rows)


@pytest.mark.parametrize("count", [1, 21])
def test_returns_all_candidates_for_small_inputs(spark, count):
    rows, embeddings_df = make_embeddings(
        spark, np.random.default_rng(3).normal(size=(count, 4))
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = search_by_inner_product(
        queries_df, embeddings_df, SearchConfig(target_recall=0.3)
    )
    assert_neighbour_recall(result_df, rows, min_recall=1)


def test_probes_start_at_query_buckets_and_hit_rate_decreases():
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(2000, 16))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    tables = HashTables.draw(
        tables=4, hashes=6, length=16, longest_item=1, max_probes=200, seed=0
    )
    sequences = tables.probe_sequences(queries)
    assert (sequences[:, :4] == tables.buckets(queries)).mean() > 0.99
    assert all(len(set(sequence)) == 200 for sequence in sequences)

    neighbours = queries + rng.normal(0, 0.04, queries.shape)
    bucket_keys = tables.buckets(
        neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)
    )
    hits = (
        (sequences[:, :, None] == bucket_keys[:, None])
        .sum(axis=(0, 2))
        .reshape(5, -1)
        .sum(axis=1)
    )
    assert hits.tolist() == sorted(hits, reverse=True)
    random_collisions = (sequences[:, :, None] == bucket_keys[::-1, None]).sum()
    assert random_collisions < 0.05 * hits.sum()
