"""Connected components by iterative graph contraction."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from matinee.operators.joins import lookup_join
from matinee.workspace import materialize


def aggregate_components(
    nodes: DataFrame, edges: DataFrame, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate the nodes of each connected component into one row.

    `nodes` has a `node` id and attributes, and `edges` has `node` and `other`. `aggs` holds one
    associative aggregate per attribute, aliased to its name. Each iteration merges every node into
    a nearby one chosen by a newly salted hash, which shrinks the graph by a constant factor on
    average. The iteration count is thus logarithmic in the node count, regardless of the diameter.
    """
    edges = materialize(_normalize_edges(edges))
    for salt in count():
        if edges.isEmpty():
            break
        leaders = materialize(_select_leaders(edges, salt))
        nodes = materialize(
            nodes.join(leaders, "node", "left")
            .groupBy(coalesce("leader", "node").alias("node"))
            .agg(*aggs)
        )
        edges = materialize(
            _normalize_edges(
                _relabel_and_reverse_edges(
                    _relabel_and_reverse_edges(edges, leaders), leaders
                )
            )
        )
    return nodes.groupBy("node").agg(*aggs).drop("node")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("node") != col("other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Select the leader that each node merges into.

    The leader is the node's lowest-hash neighbour or that neighbour's own lowest-hash neighbour,
    whichever hashes lower. Looking two hops ahead contracts a star of any size in one iteration.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(lit(salt), column)

    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("other", hash_node("other")).alias("near")
    )
    leader = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    return lookup_join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    ).select("node", leader.alias("leader"))


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace `node` with its leader and reverse each edge, so two calls relabel both endpoints."""
    return lookup_join(edges, leaders, "node").select(
        col("other").alias("node"), col("leader").alias("other")
    )
