import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from pyspark.sql.functions import col, concat_ws, lit

from matinee.llm import jobs, verification
from matinee.llm.linking import connected_components
from matinee.llm.lsh_forest import ForestConfig, drop_near_duplicates, jaccard_join
from matinee.llm.shingles import (
    compute_forest_labels,
    common_prefix_lengths,
    compute_shingle_sets,
)
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.corpus import (
    mutate_text,
    brute_force_components,
    property_test_settings,
    generate_text,
    read_rows,
    table,
    edge_case_text_strategy,
)


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))}


def brute_force_deduplicate(rows):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        [5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b)) for b in shingle_sets]
        for a in shingle_sets
    ]
    return [
        (doc_id, min_id, degree, doc_id == min_id and doc_id is not None)
        for doc_id, (degree, min_id) in zip(ids, brute_force_components(ids, adjacency))
    ]


@property_test_settings
@given(texts=edge_case_text_strategy)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = compute_shingle_sets(pa.array(texts), 2)
    hashed_sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    exact_sets = [shingles(text, 2) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in exact_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_components_and_link_counts_match_brute_force(spark, any_corpus):
    expected = brute_force_deduplicate(
        read_rows(any_corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(jobs.near_duplicate_documents(spark, any_corpus), expected)


def test_small_blocks_handle_large_clusters_chains_and_shared_passages(spark):
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain = generate_text(3, 400).split()
    texts = [base] * 60 + [mutate_text(base, n, 1 + n % 4) for n in range(90)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(10 + n, 5 + n % 10)}" for n in range(40)]
    # A Jaccard similarity of 4/5 exactly meets the threshold; 3/4 falls below it.
    texts += [" ".join("abcdefghi"[:length]) for length in (9, 8, 7)]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    docs_df = spark.createDataFrame(table("documents", rows)).repartition(5)
    config = ForestConfig(block_texts=12)
    expected = brute_force_deduplicate(rows)
    assert_same_rows(jaccard_join(docs_df, config), expected)
    representative_ids = [
        (doc_id,) for doc_id, *_, is_representative in expected if is_representative
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df, config).select("doc_id"), representative_ids
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    """With a block size of two, an all-pairs comparison would require 50 million tiles."""
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"),
        concat_ws(" ", lit(generate_text(1, 100)), "id").alias("text"),
    )
    result_df = (
        jaccard_join(docs_df, ForestConfig(block_texts=2))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert collect_rows(result_df) == [(0, 19_999, 20_000)]


def test_texts_sharing_only_a_passage_avoid_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    original_compare = verification._compare_in_tiles

    def spy_compare(candidates_df, threshold):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, threshold)

    monkeypatch.setattr(verification, "_compare_in_tiles", spy_compare)
    passage = generate_text(1, 204)
    texts = [f"{passage} {generate_text(10 + n, 60)}" for n in range(300)]
    # The passage has 200 shingles, so 50 extra words still meet the threshold but 51 do not.
    texts += [
        passage,
        f"{passage} x {generate_text(2, 49)}",
        f"{passage} y {generate_text(3, 50)}",
    ]
    texts += [texts[0], mutate_text(texts[1], 1, 2)]
    rows = list(enumerate(texts))
    docs_df = spark.createDataFrame(table("documents", rows))
    assert_same_rows(
        jaccard_join(docs_df, ForestConfig(block_texts=4)),
        brute_force_deduplicate(rows),
    )
    assert candidate_counts[0] < 100


def test_keeps_one_complete_row_per_component(spark, awkward_corpus, like_a_cluster):
    docs_df = jobs.read_corpus(spark, awkward_corpus)
    rows = collect_rows(docs_df)
    deduplicated_df = drop_near_duplicates(docs_df)
    rows_with_components = zip(rows, brute_force_deduplicate([row[:2] for row in rows]))
    assert deduplicated_df.schema == docs_df.schema
    assert_same_rows(
        deduplicated_df,
        list(
            {
                row
                for row, (doc_id, min_id, *_) in rows_with_components
                if doc_id == min_id
            }
        ),
    )


def test_prefix_collision_rate_matches_theoretical_probability():
    shingle_sets = compute_shingle_sets(
        pa.array([generate_text(n, 104) for n in range(1500)]), 5
    )
    depths = common_prefix_lengths(
        *compute_forest_labels(*shingle_sets, trees=32, kept_share=0.8, seed=1)
    )
    for depth in (1, 4, 8):
        assert (depths >= depth).mean() == pytest.approx(0.8**depth, abs=0.01)


def test_shortens_prefix_until_theoretical_and_probe_recall_meet_target():
    assert [
        ForestConfig(target_recall=recall).prefix_length({})
        for recall in (0.99, 0.9999)
    ] == [8, 6]
    assert (
        ForestConfig(target_recall=0.99).prefix_length({8: 95, 7: 2, 4: 2, 1: 1}) == 4
    )
    with pytest.raises(ValueError, match="too few"):
        ForestConfig(trees=2).prefix_length({})


def test_finds_chain_and_star_components_across_partitions(spark, like_a_cluster):
    edges = (
        [(n, n + 1) for n in range(45)] + [(-1, -n) for n in range(1, 30)] + [(99, 99)]
    )
    components_pdf = connected_components(
        frame(spark, "node bigint, other bigint", edges)
    ).toPandas()
    components = sorted(
        sorted(nodes) for _, nodes in components_pdf.groupby("root").node
    )
    assert components == [list(range(-29, 0)), list(range(46)), [99]]
