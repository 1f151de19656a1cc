"""Group near duplicates from verified links without materializing the full edge list.

Exact duplicates are first collapsed into one *node*. Tasks then compare bounded tiles of nodes and
emit only a link count and one connected node for each. The output for a group of near duplicates
therefore scales with its number of tiles rather than its number of pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from matinee.llm.batches import mix64
from matinee.operators.joins import lookup_join
from matinee.session import get_max_group_rows
from matinee.workspace import materialize_columnar

LINK_COUNT_SCHEMA = "node bigint, other bigint, links bigint"


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate by `digest` and materialize the result.

    Each row has a row count (`copies`), the minimum id (`first_id`) and a unique `node` id. The other
    columns of `df` are preserved and must be functionally dependent on the digest.
    """
    first_values = [
        first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    ]
    distinct_df = df.groupBy("digest").agg(
        count("*").alias("copies"), F.min("id").alias("first_id"), *first_values
    )
    return materialize_columnar(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )


class LinkCounter:
    """Tracks link counts and connected components for the nodes of one tile."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between indices in the tile. Add each link once, in either direction."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._roots = _union_components(self._roots, left, right)

    def rows(self) -> pa.RecordBatch:
        """Return a `LINK_COUNT_SCHEMA` row for each node with at least one link."""
        has_links = self._links > 0
        nodes = self._nodes[has_links]
        root_nodes = self._nodes[self._roots[has_links]]
        return pa.record_batch(
            {"node": nodes, "other": root_nodes, "links": self._links[has_links]}
        )


def find_duplicate_groups(distinct_df: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Assign a group to each node that has an exact duplicate or a link.

    Returns `digest`, `first_id`, `n_links`, `group_id` and `leads`. `n_links` counts the other rows
    linked to each of the node's rows, including exact duplicates. `group_id` is the minimum id in the
    connected component, and `leads` marks the one representative node per group that holds that id.
    """
    link_counts = materialize_columnar(link_counts)
    linked_nodes = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = linked_nodes.join(
        connected_components(link_counts.select("node", "other")), "node"
    )
    members = materialize_columnar(
        distinct_df.join(linked_nodes, "node", "left")
        .select(
            "digest",
            "first_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .filter(col("n_links") > 0)
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return lookup_join(members, representatives, "root").select(
        "digest",
        "first_id",
        "n_links",
        col("leader.first_id").alias("group_id"),
        (col("digest") == col("leader.digest")).alias("leads"),
    )


def connected_components(edges: DataFrame, salt: int = 0) -> DataFrame:
    """Return the component `root` of each `node` in a materialized (`node`, `other`) edge list.

    Each task contracts a bounded partition of the edges into stars. A node in multiple stars connects
    their centres, and these edges form a smaller graph that is solved recursively. Centres are chosen
    by a newly salted hash in each round, so even a long chain shrinks by a constant factor.
    """
    num_partitions = math.ceil(edges.count() / get_max_group_rows(edges.sparkSession))
    stars = materialize_columnar(
        edges.repartition(max(1, num_partitions)).mapInArrow(
            lambda batches: _contract_to_stars(batches, salt),
            "node bigint, root bigint",
        )
    )
    if num_partitions <= 1:
        return stars
    node_centres = stars.groupBy("node").agg(
        min_by("root", xxhash64("root")).alias("centre")
    )
    centre_edges = lookup_join(stars, node_centres, "node").filter(
        col("root") != col("centre")
    )
    centre_edges = materialize_columnar(
        centre_edges.select("root", "centre").distinct().toDF("node", "other")
    )
    centre_roots = connected_components(centre_edges, salt + 1).toDF("centre", "root")
    return lookup_join(node_centres, centre_roots, "centre", "left").select(
        "node", coalesce("root", "centre").alias("root")
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        endpoints = np.hstack(endpoints).ravel()
        priorities = mix64(mix64(endpoints.view(np.uint64)) + salt)
        _, first_indices, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _union_components(
            np.arange(len(first_indices)), *inverse.reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of linked indices, mapping each index to its component's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
