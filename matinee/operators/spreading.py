"""Skew-aware joins and aggregations whose partition size does not grow with the table.

Spark sizes tasks by compressed bytes and by a fixed number of shuffle partitions. Narrow rows take
many times that space in a sort or hash table, so partition counts here are based on row counts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from matinee.operators.joins import lookup_join
from matinee.session import get_max_group_rows, tasks_for

# Expected rows in the hot-key detection sample for a key with exactly `get_max_group_rows` rows.
_SAMPLED_ROWS = 100


@dataclass(frozen=True)
class Spread:
    """A plan for partitioning by `key`: the number of `tasks` and the `hot` keys too large for one.

    There is at most about one hot key per `get_max_group_rows` rows. Which keys are classified as
    hot affects only the execution plan, never the result.
    """

    key: str
    tasks: int
    hot: list

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Spread":
        """Choose the partition count and detect hot keys, scanning the table up to twice."""
        max_rows = get_max_group_rows(rows.sparkSession)
        row_count = rows.count()
        hot_keys = []
        if row_count > max_rows:
            rate = min(1.0, _SAMPLED_ROWS / max_rows)
            counts = rows.select(key).dropna().sample(rate, seed=0).groupBy(key).count()
            hot_keys = [
                row[0]
                for row in counts.filter(col("count") > rate * max_rows).collect()
            ]
        return cls(key, tasks_for(rows.sparkSession, row_count), hot_keys)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return isnotnull(self.key) & col(self.key).isin(self.hot)

    def apply(
        self, transform: Callable[..., DataFrame], *tables: DataFrame
    ) -> DataFrame:
        """Apply a transform that processes each key independently to tables that share the key.

        Non-hot rows are repartitioned by key first, so the transform needs no further shuffle for
        them. Hot-key rows keep their partitioning and are split by the transform's own shuffles.
        """
        non_hot_df = transform(*[self._ordinary(df) for df in tables])
        if not self.hot:
            return non_hot_df
        return non_hot_df.unionByName(
            transform(*[df.filter(self.is_hot) for df in tables])
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like an inner or left `lookup_join`, but fact rows with a hot key are never shuffled."""
        spark = lookup.sparkSession
        lookup_count = lookup.count()
        if lookup_count <= get_max_group_rows(spark):
            return lookup_join(facts, broadcast(lookup), self.key, how)
        repartition = replace(
            self, tasks=max(self.tasks, tasks_for(spark, lookup_count))
        )._ordinary
        joined = repartition(facts).join(
            repartition(lookup).hint("shuffle_hash"), self.key, how
        )
        if not self.hot:
            return joined
        hot_lookup = broadcast(lookup.filter(self.is_hot))
        return joined.unionByName(
            lookup_join(facts.filter(self.is_hot), hot_lookup, self.key, how)
        )

    def _ordinary(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~self.is_hot).repartition(self.tasks, self.key)
