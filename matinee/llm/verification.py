"""Exact verification of Jaccard candidates, avoiding all-pairs comparison of near-duplicates.

Each candidate is first compared with its *pivot*, the most central text in its neighbourhood. Texts
similar enough to a pivot form its *core* group. They are guaranteed to link to each other, so a core
group of any size costs one comparison per text. The pivot's remaining texts form its *non-core*
group. Each group (the `team` column) is split into blocks of bounded size. Blocks of groups that
share a branch of the forest are compared in *tiles*, one per pair of blocks. Each pair of texts is
compared in at most one tile, regardless of how many trees it matches in.

Boilerplate shared by many unrelated texts produces large non-core groups. Texts with too many unique
shingles to link to anything are pruned from those groups before pairwise comparison.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from matinee.functions.numbers import hash_bucket
from matinee.llm.batches import flatten_lists
from matinee.llm.linking import LINK_COUNT_SCHEMA, LinkCounter
from matinee.llm.shingles import find_similar_pairs
from matinee.operators.joins import broadcast_if_small, lookup_join
from matinee.workspace import materialize_columnar

_GROUP_KEY = ["pivot", "is_core"]

# Pruning a text reads the shingles of all its neighbours, which only pays off above this tile count.
_SMALL_TILE_COUNT = 32


def verify_candidates(
    candidates: DataFrame,
    threshold: float,
    block_texts: int,
    block_shingles: int,
    counted: bool,
) -> DataFrame:
    """Verify candidates and return their link counts as `LINK_COUNT_SCHEMA` rows.

    `candidates` is a materialised table of `node`, `copies`, `pivot`, `branches` and `shingles`.
    If `counted` is false, a core group includes every text linked to the pivot. The connected
    components are unchanged, but the counts then only indicate whether a text has any link.
    """
    classified = materialize_columnar(
        _compare_with_pivots(candidates, threshold, counted)
    )
    members = _with_group_sizes(classified, block_texts, block_shingles)
    comparisons = _find_groups_to_compare(members)
    n_tiles = aggregate("others.blocks", lit(0), lambda total, blocks: total + blocks)
    high_fanout = comparisons.filter(
        ~col("team.is_core") & (n_tiles > _SMALL_TILE_COUNT)
    )
    if not high_fanout.isEmpty():
        unlinkable = _find_unlinkable_nodes(
            classified.join(high_fanout, "node", "left_semi"), candidates, threshold
        )
        linkable = classified.join(unlinkable, "node", "left_anti")
        members = _with_group_sizes(linkable, block_texts, block_shingles)
        comparisons = _find_groups_to_compare(members)
    core_link_counts = members.filter("is_core").selectExpr(
        "node", "pivot", "team_copies - copies"
    )
    nodes_to_compare = candidates.select("node", "copies", "shingles").join(
        comparisons, "node"
    )
    return _compare_in_tiles(nodes_to_compare, threshold).union(core_link_counts)


def _find_unlinkable_nodes(
    nodes_to_check: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return each checked `node` that cannot reach the threshold with any text in its branches.

    A text's similarity to any other is at most the fraction of its shingles that are not unique to
    it. Counting those takes linear time, and common shingles are pre-aggregated before the shuffle.
    """
    branches = nodes_to_check.select(explode("branches").alias("branch")).distinct()
    node_branches = candidates.select("node", explode("branches").alias("branch"))
    neighbours = (
        lookup_join(node_branches, branches, "branch", "left_semi")
        .select("node")
        .distinct()
    )
    unique_shingle_counts = (
        candidates.join(broadcast_if_small(neighbours), "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    max_similarity = (col("size") - col("own")) / col("size")
    unlinkable = nodes_to_check.join(unique_shingle_counts, "node").filter(
        max_similarity < threshold
    )
    return materialize_columnar(unlinkable.select("node"))


def _with_group_sizes(
    classified: DataFrame, block_texts: int, block_shingles: int
) -> DataFrame:
    blocks_needed = greatest(count("*") / block_texts, F.sum("size") / block_shingles)
    group_sizes = classified.groupBy(_GROUP_KEY).agg(
        ceil(blocks_needed).cast("int").alias("blocks"),
        F.sum("copies").alias("team_copies"),
    )
    return materialize_columnar(lookup_join(classified, group_sizes, _GROUP_KEY))


def _compare_with_pivots(
    candidates: DataFrame, threshold: float, counted: bool
) -> DataFrame:
    """Compare each text with its pivot, replacing `shingles` with their count `size` and `is_core`.

    Two texts that each lack `m` of a pivot's `n` shingles and have `e` others have a similarity of
    at least `(n - 2m) / (n + 2e)`. If two different texts both pass that test, so does their pair.
    """
    pivot_ids = broadcast_if_small(
        candidates.select(col("pivot").alias("node")).distinct()
    )
    pivots = candidates.join(pivot_ids, "node").selectExpr(
        "node AS pivot", "shingles AS centre"
    )
    compared = lookup_join(candidates, pivots.hint("merge"), "pivot").withColumns(
        {
            "size": size("shingles"),
            "common": size(array_intersect("shingles", "centre")),
        }
    )
    pivot_size = size("centre")
    hops = 2 if counted else 1
    missing = pivot_size - col("common")
    extra = col("size") - col("common")
    is_core = (pivot_size - hops * missing) / (pivot_size + hops * extra) >= threshold
    return compared.withColumn("is_core", is_core).drop("shingles", "centre", "common")


def _find_groups_to_compare(members: DataFrame) -> DataFrame:
    """Return each text's group as `team` and the groups it shares a branch with as `others`.

    For a non-core text, `others` includes its own group. Texts with no `others` are dropped.
    """
    group = struct("pivot", "is_core", "blocks").alias("team")
    node_branches = members.select("node", group, explode("branches").alias("branch"))
    branch_groups = node_branches.groupBy("branch").agg(
        collect_set("team").alias("present")
    )
    candidate_groups = array_distinct(flatten(collect_list("present")))
    other_groups = when(col("team.is_core"), array_except("met", array("team")))
    return materialize_columnar(
        lookup_join(node_branches, branch_groups, "branch")
        .groupBy("node", "team")
        .agg(candidate_groups.alias("met"))
        .select("node", "team", other_groups.otherwise(col("met")).alias("others"))
        .filter(size("others") > 0)
    )


def _compare_in_tiles(visitors: DataFrame, threshold: float) -> DataFrame:
    def count_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_high")
        is_same_block = tile["low"][0] == tile["high"][0]
        split = None if is_same_block else len(tile) - pc.sum(tile["is_high"]).as_py()
        counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
        counter.add(
            *find_similar_pairs(*flatten_lists(tile["shingles"]), split, threshold)
        )
        return pa.table(counter.rows())

    own_block = struct("team", hash_bucket(col("team.blocks"), "node").alias("block"))
    other_block = struct(col("other").alias("team"), "block")
    return (
        visitors.withColumn("other", explode("others"))
        .withColumn("block", explode(sequence(lit(0), col("other.blocks") - 1)))
        .select(
            least(own_block, other_block).alias("low"),
            greatest(own_block, other_block).alias("high"),
            (own_block > other_block).alias("is_high"),
            "node",
            "copies",
            "shingles",
        )
        .groupBy("low", "high")
        .applyInArrow(count_tile_links, LINK_COUNT_SCHEMA)
    )
