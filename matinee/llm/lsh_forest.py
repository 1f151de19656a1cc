"""Jaccard self-join on word shingles using a MinHash LSH forest (Bawa et al., 2005).

1. Deduplicate identical texts and compute one MinHash label per tree for each distinct text.
2. Shorten the matched prefix, starting from the full label, until the target recall is met.
3. Store the tries as one range-sorted table of labels, where a trie node is a run of adjacent rows.
   Texts that share a trie node at the chosen depth in any tree are candidates.
4. Re-read only the candidates' texts and compare them exactly in `verification`.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    posexplode,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from matinee.llm.batches import binary_digest, list_column, map_texts, text_or_empty
from matinee.llm.linking import group_exact_duplicates, find_duplicate_groups
from matinee.llm.shingles import (
    LABEL_DIGITS,
    compute_forest_labels,
    common_prefix_lengths,
    compute_shingle_sets,
)
from matinee.llm.verification import verify_candidates
from matinee.operators.arrays import to_column
from matinee.operators.joins import broadcast_if_small, lookup_join
from matinee.operators.sampling import SEED
from matinee.workspace import materialize_columnar


@dataclass(frozen=True)
class ForestConfig:
    """Similarity, recall and block size settings for the LSH forest.

    Texts are linked if their sets of `shingle_words` consecutive words have a Jaccard similarity of
    at least `threshold`. `target_recall` is the probability of finding a link exactly at the
    threshold; recall is higher for more similar pairs. A block is limited to roughly `block_texts`
    texts and `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    block_texts: int = 1024
    block_shingles: int = 750_000
    seed: int = SEED

    def prefix_length(self, probe_depths: Mapping[int, int]) -> int:
        """Return the longest prefix length whose expected and measured recall both meet the target.

        Each text is probed with a copy downsampled to the threshold similarity. `probe_depths` maps
        each depth to the number of texts whose best tree matches that copy to that depth.
        """
        num_probes = sum(probe_depths.values())
        num_matched = 0
        for depth in range(LABEL_DIGITS, 0, -1):
            num_matched += probe_depths.get(depth, 0)
            expected_recall = 1 - (1 - self.threshold**depth) ** self.trees
            if (
                expected_recall >= self.target_recall
                and num_matched >= self.target_recall * num_probes
            ):
                return depth
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {self.target_recall}"
        )


DEFAULT_FOREST_CONFIG = ForestConfig()


def jaccard_join(
    docs: DataFrame, config: ForestConfig = DEFAULT_FOREST_CONFIG
) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity.

    Returns one row per input row: `doc_id`, `class_id`, `n_links` and `kept`. `n_links` counts the
    other rows linked to this one. `class_id` is the minimum id in the connected component, and `kept`
    is true for rows with that id.

    Words are split on ASCII whitespace and compared exactly. Null, empty and blank texts are
    duplicates of each other, as are repeated rows. A row with a null id is linked normally, but never
    supplies the `class_id` and is not kept.
    """
    doc_digests, groups = _find_groups(docs, config, counted=True)
    class_id = coalesce("group_id", "id")
    return lookup_join(doc_digests, groups, "digest", "left").select(
        col("id").alias("doc_id"),
        class_id.alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce(col("id") == class_id, lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ForestConfig = DEFAULT_FOREST_CONFIG
) -> DataFrame:
    """Keep exactly one row with the minimum id per `jaccard_join` group, preserving all columns."""
    _, groups = _find_groups(docs, config, counted=False)
    groups = broadcast_if_small(groups.select("digest", "first_id", "leads"))
    keyed_docs = docs.select(_text_digest(), "doc_id", struct("*").alias("row"))
    representatives = lookup_join(keyed_docs, groups, "digest").filter(
        col("leads") & col("doc_id").eqNullSafe(col("first_id"))
    )
    singletons = lookup_join(keyed_docs, groups, "digest", "left_anti")
    return singletons.select("row.*").union(
        representatives.dropDuplicates(["digest"]).select("row.*")
    )


def _text_digest() -> Column:
    return binary_digest(substring(sha2(text_or_empty(), 256), 1, 32))


def _find_groups(
    docs: DataFrame, config: ForestConfig, counted: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `id` and `digest`, and the digests' groups from `find_duplicate_groups`."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("id"),
        _text_digest(),
        text_or_empty().alias("text"),
    )
    sketches = materialize_columnar(
        map_texts(
            texts,
            lambda chunk: _compute_sketches(chunk, config),
            "size bigint, labels array<bigint>, probe_depth tinyint",
        )
    )
    distinct_sketches = group_exact_duplicates(sketches)
    depth = config.prefix_length(
        dict(distinct_sketches.groupBy("probe_depth").count().collect())
    )
    candidates = _choose_pivots(_find_branch_members(distinct_sketches, depth))
    candidates = candidates.join(
        distinct_sketches.select("node", "digest", "copies"), "node"
    )
    link_counts = verify_candidates(
        _with_shingles(materialize_columnar(candidates), texts, config.shingle_words),
        config.threshold,
        config.block_texts,
        config.block_shingles,
        counted,
    )
    return sketches.select("id", "digest"), find_duplicate_groups(
        distinct_sketches, link_counts
    )


def _compute_sketches(texts: pa.Array, config: ForestConfig) -> dict:
    shingles, offsets = compute_shingle_sets(texts, config.shingle_words)
    labels, probe_labels = compute_forest_labels(
        shingles, offsets, config.trees, config.threshold, config.seed
    )
    return {
        "size": np.diff(offsets),
        "labels": to_column(labels),
        "probe_depth": common_prefix_lengths(labels, probe_labels).max(axis=1),
    }


def _find_branch_members(distinct_sketches: DataFrame, depth: int) -> DataFrame:
    """Return the members of each `branch` (a trie node at `depth`), filtering out most singletons.

    Range partitioning spreads a skewed branch over as many tasks as needed. A label at a batch
    boundary cannot be compared with one of its neighbours, so it is kept in case they match.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            matches_next = common_prefix_lengths(labels[:-1], labels[1:]) >= depth
            yield batch.filter(
                np.append(True, matches_next) | np.append(matches_next, True)
            )

    entries = distinct_sketches.select(
        posexplode("labels").alias("tree", "label"), "node"
    )
    sort_cols = ["label", "tree", "node"]
    tries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    prefix = shiftrightunsigned("label", 8 * (LABEL_DIGITS - depth))
    members = tries.mapInArrow(drop_singletons, entries.schema)
    return materialize_columnar(
        members.select("node", xxhash64("tree", prefix).alias("branch"))
    )


def _choose_pivots(members: DataFrame) -> DataFrame:
    """Return each candidate's shared `branches` and the `pivot` of its largest branch.

    A branch's pivot is the member with the largest total size of shared branches across all trees.
    Among near duplicates this is the most central text, so the whole group gets the same pivot.
    """
    branch_sizes = (
        members.groupBy("branch")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    candidates = materialize_columnar(
        lookup_join(members, branch_sizes, "branch")
        .groupBy("node")
        .agg(
            collect_list("branch").alias("branches"),
            F.sum("crowd").alias("company"),
            max_by("branch", struct("crowd", "branch")).alias("home"),
        )
    )
    branch_pivots = (
        candidates.select("node", "company", explode("branches").alias("home"))
        .groupBy("home")
        .agg(max_by("node", struct("company", "node")).alias("pivot"))
    )
    return lookup_join(candidates, branch_pivots, "home").select(
        "node", "branches", "pivot"
    )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(chunk: pa.Array) -> dict:
        shingles, offsets = compute_shingle_sets(chunk, shingle_words)
        return {"shingles": list_column(shingles.view(np.int64), offsets)}

    digests = broadcast_if_small(candidates.select("digest"))
    candidate_texts = lookup_join(texts.drop("id"), digests, "digest", "left_semi")
    with_texts = (
        candidate_texts.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .drop("digest")
    )
    return materialize_columnar(
        map_texts(with_texts, compute_shingles, "shingles array<bigint>")
    )
