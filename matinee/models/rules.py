"""Association rules: "users who liked all these movies also liked that one".

Frequent itemsets are extended one movie at a time, as in Apriori (Agrawal and Srikant, 1994).
MLlib's FP-growth is not used because it needs all of a user's likes in one row, and builds trees as
deep as that row is long.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    bit_count,
    bit_or,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
)

from matinee.operators.joins import broadcast_if_small, lookup_join, union_all
from matinee.operators.ordering import add_sorted_row_numbers
from matinee.operators.pairs import find_pair_users
from matinee.operators.spreading import Spread
from matinee.workspace import materialize, materialize_columnar

MIN_USERS = 20
MIN_CONFIDENCE = 0.5

# An itemset is stored as its highest movie id and a sorted array of the remaining ids.
_ITEMSET_COLUMNS = ["others", "movieid"]
_MASK_BITS = 63


def mine_association_rules(
    likes: DataFrame, min_users: int = MIN_USERS, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Mine association rules from deduplicated likes.

    Each rule has an antecedent (the sorted `liked_movies` array) and a consequent (`movieid`).
    `user_count` is the support count: the number of users who like all of these movies.
    `confidence` is their share of the users who like the antecedent, and `lift` is the confidence
    divided by the consequent's support among all users with at least one like.
    """
    likes = materialize_columnar(likes)
    num_users = likes.select("userid").distinct().count()
    levels = list(mine_frequent_itemsets(likes, min_users))
    itemsets = union_all(levels)
    rules = (
        itemsets.filter(F.size("movies") > 1)
        .withColumn("movieid", explode("movies"))
        .withColumn("liked_movies", array_remove("movies", col("movieid")))
    )
    antecedents = itemsets.toDF("liked_movies", "premise_users")
    consequents = (
        levels[0].select(col("movies")[0], "user_count").toDF("movieid", "movie_users")
    )
    return (
        lookup_join(
            lookup_join(rules, antecedents, "liked_movies"), consequents, "movieid"
        )
        .withColumn("confidence", col("user_count") / col("premise_users"))
        .filter(col("confidence") >= min_confidence)
        .withColumn("lift", col("confidence") * num_users / col("movie_users"))
        .select("liked_movies", "movieid", "user_count", "confidence", "lift")
    )


def mine_frequent_itemsets(likes: DataFrame, min_users: int) -> Iterator[DataFrame]:
    """Yield the itemsets liked by at least `min_users` users, one DataFrame per size from 1 up.

    Each row has a sorted `movies` array and its `user_count`.

    The most active users would generate far more candidates than all others. Fewer than `min_users`
    users cannot make an itemset frequent on their own, so up to `min_users - 1` of them are left
    out of candidate generation. Each is encoded as a bit in the `mask` of the movies they like, and
    still counts towards the support of candidates generated by other users.
    """
    candidates = materialize_columnar(
        _encode_heavy_users_as_bitmask(likes, min(min_users - 1, _MASK_BITS))
    )
    mask = first("mask")
    user_count = F.count("*") + bit_count(mask)
    for size in count(1):
        support = candidates.groupBy(_ITEMSET_COLUMNS).agg(
            user_count.alias("user_count"), mask.alias("mask")
        )
        frequent = materialize(support.filter(col("user_count") >= min_users))
        movies = array_append("others", col("movieid"))
        yield frequent.select(movies.alias("movies"), "user_count")
        if frequent.isEmpty():
            return
        if size == 1:
            candidates = _generate_candidate_pairs(candidates, frequent, min_users)
            continue
        pruned = lookup_join(
            candidates,
            broadcast_if_small(frequent.select(_ITEMSET_COLUMNS)),
            _ITEMSET_COLUMNS,
            "left_semi",
        )
        candidates = _extend_itemsets(materialize_columnar(pruned))


def _encode_heavy_users_as_bitmask(likes: DataFrame, num_heavy: int) -> DataFrame:
    heavy_users = (
        likes.groupBy("userid").count().orderBy(desc("count"), "userid").take(num_heavy)
    )
    ids = lit([row.userid for row in heavy_users]).cast("array<bigint>")
    ranked = likes.withColumn("place", array_position(ids, col("userid")).cast("int"))
    masks = (
        ranked.filter("place > 0")
        .groupBy("movieid")
        .agg(bit_or(expr("shiftleft(1L, place - 1)")).alias("mask"))
    )
    regular = lookup_join(ranked.filter("place = 0"), masks, "movieid", "left").fillna(
        0, "mask"
    )
    return regular.select(
        "userid", array().cast("array<bigint>").alias("others"), "movieid", "mask"
    )


def _generate_candidate_pairs(
    likes: DataFrame, frequent: DataFrame, min_users: int
) -> DataFrame:
    """Generate each user's pairs of `frequent` movies, pruning those that cannot reach `min_users`.

    Nearly all pairs are infrequent, so they are counted before being expanded into rows.
    """
    movies = materialize_columnar(
        add_sorted_row_numbers(
            frequent.drop("others"), ["user_count", "movieid"], "place", start=0
        )
    )
    thresholds = movies.select(
        "movieid", "place", (min_users - bit_count("mask")).alias("needed")
    )
    entries = Spread.of(likes, "movieid").join(
        likes.select("userid", "movieid"), thresholds
    )
    pairs = find_pair_users(
        materialize_columnar(entries.drop("movieid")).withColumn("value", lit(1))
    )
    for side in ("a", "b"):
        lookup = movies.select("place", "movieid", "mask").toDF(
            side, f"id_{side}", f"mask_{side}"
        )
        pairs = lookup_join(pairs, broadcast_if_small(lookup), side)
    return materialize_columnar(
        pairs.select(
            "userid",
            array(least("id_a", "id_b").cast("bigint")).alias("others"),
            greatest("id_a", "id_b").alias("movieid"),
            col("mask_a").bitwiseAND(col("mask_b")).alias("mask"),
        )
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Merge each pair of a user's frequent itemsets that differ only in their highest movie id."""
    extensions = itemsets.withColumnsRenamed({"movieid": "added", "mask": "added_mask"})
    return (
        itemsets.join(extensions, ["userid", "others"])
        .filter(col("movieid") < col("added"))
        .select(
            "userid",
            array_append("others", col("movieid")).alias("others"),
            col("added").alias("movieid"),
            col("mask").bitwiseAND(col("added_mask")).alias("mask"),
        )
    )
