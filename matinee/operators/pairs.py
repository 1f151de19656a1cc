"""Find item pairs with enough common users, without shuffling a row per user and pair.

Each item has a `place`: its zero-based index in ascending order of popularity. Pairs are
partitioned by the rarer item, so hot items do not cause skew. Each task receives the suffix it
needs of each user's item list once, in packed form. It sees all users of its pairs, so it can
filter out the many pairs below the minimum user count locally.

More tasks mean more copies of each list. The task count is therefore capped as the table grows,
until the lists no longer fit in a task's memory, and each task counts its pairs in batches.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from matinee.operators.arrays import pack, concat_ranges, find_runs, unpack
from matinee.session import task_count

_ROWS_PER_SENDER = 1_000_000
_PAIRS_PER_TASK = 2_000_000
_PAIRS_AT_ONCE = 250_000

# Exceed this many tasks, or one per core, only if memory requires it. A task uses about five
# bytes per list entry.
_TARGET_TASKS = 64
_ENTRIES_PER_TASK = 32_000_000

# A pair key stores the rarer item's index in the high bits and the other item's in the low bits.
_ITEM_INDEX_BITS = 32


def aggregate_item_pairs(rows: DataFrame) -> DataFrame:
    """Return item pairs `a` < `b` with their count of common `users` and their dot `product`.

    `rows` is scanned several times. It has one row per `userid` and `place`, with a `value` and the
    item's `needed`: the minimum user count for pairs in which it is the rarer item. Null values
    generate candidate pairs but do not contribute to either aggregate.
    """
    return _map_by_rarer_item(
        rows, _sums, "a int, b int, users bigint, product double", False
    )


def find_pair_users(rows: DataFrame) -> DataFrame:
    """Return `a`, `b` and `userid` for each user of each pair that `aggregate_item_pairs` finds."""
    return _map_by_rarer_item(
        rows, _iter_pair_users, "a int, b int, userid bigint", True
    )


class _UserItemLists(NamedTuple):
    """A task's concatenated item lists: item indices (`places`) and dictionary-encoded values.

    `codes` index into `values`. The remaining arrays describe the entries of the items assigned to
    this task, sorted by item index: each entry's offset, the number of entries after it in its
    list, its item's minimum user count, and its user ID if requested.
    """

    places: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    positions: np.ndarray
    partners: np.ndarray
    needed: np.ndarray
    owners: np.ndarray


def _map_by_rarer_item(
    rows: DataFrame, func: Callable, schema: str, with_users: bool
) -> DataFrame:
    spark = rows.sparkSession
    # Safe to collect: n distinct list lengths require at least n * n / 2 input rows.
    histogram = (
        rows.groupBy("userid").agg(count("*").alias("length")).groupBy("length").count()
    )
    lengths, users = np.array(histogram.collect(), np.float64).reshape(-1, 2).T
    num_senders = task_count(spark, int(lengths @ users), 50_000, _ROWS_PER_SENDER)
    tasks = _receiver_count(spark, lengths, users)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if messages := [
            unpack(payload) for batch in batches for payload in batch["lists"]
        ]:
            yield from func(_concat_messages(messages))

    return (
        rows.selectExpr("bigint(userid)", "int(place)", "double(value)", "int(needed)")
        .repartition(num_senders, "userid")
        .mapInArrow(
            partial(_send, tasks=tasks, with_users=with_users), "task int, lists binary"
        )
        .repartitionById(tasks, "task")
        .mapInArrow(process_partition, schema)
    )


def _receiver_count(spark: SparkSession, lengths: np.ndarray, users: np.ndarray) -> int:
    """Choose the number of pair-counting tasks, given `users[i]` lists of length `lengths[i]`."""
    cores = spark.sparkContext.defaultParallelism
    pairs = int(lengths * (lengths - 1) / 2 @ users)
    target_tasks = math.ceil(_TARGET_TASKS / cores) * cores
    tasks = min(target_tasks, task_count(spark, pairs, 100_000, _PAIRS_PER_TASK))
    # The n-th entry of a list is not sent to a given task with probability `(1 - 1 / tasks) ** n`.
    while (
        lengths - (tasks - 1) * (1 - (1 - 1 / tasks) ** lengths)
    ) @ users > _ENTRIES_PER_TASK:
        tasks += cores * math.ceil(tasks / cores / 10)
    return tasks


def _send(
    batches: Iterator[pa.RecordBatch], tasks: int, with_users: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one message per task, with each user's list from the first item assigned to it."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches).sort_by(
        [("userid", "ascending"), ("place", "ascending")]
    )
    users, items, values, min_users = (column.to_numpy() for column in rows.columns)
    values, codes = np.unique(values, return_inverse=True)
    starts, sizes = find_runs(users)
    ends = np.repeat(starts + sizes, sizes)
    left_rows = np.flatnonzero(np.arange(1, len(rows) + 1) < ends)
    left_rows = left_rows[np.argsort(items[left_rows] % tasks, kind="stable")]
    for start, size in zip(*find_runs(items[left_rows] % tasks)):
        assigned = left_rows[start : start + size]
        user_starts, rows_per_user = find_runs(ends[assigned])
        lengths = ends[assigned[user_starts]] - assigned[user_starts]
        suffix_rows = concat_ranges(assigned[user_starts], lengths)
        pair_counts = ends[assigned] - assigned - 1
        positions = np.repeat(np.cumsum(lengths), rows_per_user) - pair_counts - 1
        pos_deltas = np.diff(positions, prepend=0).astype(np.int32)
        user_ids = users[assigned] if with_users else users[:0]
        # Item indices are sorted within a list, so delta encoding produces smaller numbers.
        item_deltas = np.diff(items[suffix_rows], prepend=np.int32(0))
        encoded = _compact_dictionary(values, codes[suffix_rows])
        payload = pack(
            item_deltas,
            *encoded,
            pos_deltas,
            pair_counts.astype(np.int32),
            min_users[assigned],
            user_ids,
        )
        yield pa.record_batch({"task": items[assigned[:1]] % tasks, "lists": [payload]})


def _compact_dictionary(
    values: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop unused dictionary values; return the new codes, in the smallest dtype, and values."""
    used_codes = np.flatnonzero(np.bincount(codes))
    code_map = np.zeros(len(values), np.min_scalar_type(len(used_codes)))
    code_map[used_codes] = np.arange(len(used_codes))
    return code_map[codes], values[used_codes]


def _concat_messages(messages: list[list[np.ndarray]]) -> _UserItemLists:
    """Decode and concatenate the messages, emptying them column by column to free memory."""
    values = np.unique(np.concatenate([message[2] for message in messages]))
    offset = 0
    pos_dtype = np.min_scalar_type(-1 - sum(len(message[0]) for message in messages))
    for message in messages:
        item_deltas, codes, local_values, pos_deltas = message[:4]
        code_map = np.searchsorted(values, local_values).astype(
            np.min_scalar_type(len(values))
        )
        positions = (offset + np.cumsum(pos_deltas)).astype(pos_dtype)
        message[:4] = (
            np.cumsum(item_deltas, out=item_deltas),
            code_map[codes],
            positions,
        )
        offset += len(item_deltas)
    items, codes, positions = (_pop_column(messages) for _ in range(3))
    order = np.argsort(items[positions], kind="stable")
    pair_counts, min_users = (_pop_column(messages)[order] for _ in range(2))
    if len(user_ids := _pop_column(messages)):
        user_ids = user_ids[order]
    return _UserItemLists(
        items, codes, values, positions[order], pair_counts, min_users, user_ids
    )


def _pop_column(chunks: list[list[np.ndarray]]) -> np.ndarray:
    return np.concatenate([chunk.pop(0) for chunk in chunks])


def _iter_pair_batches(lists: _UserItemLists) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of pair keys, products, `needed` and user IDs (if sent), by rarer item."""
    items, codes, values, positions, pair_counts, min_users, user_ids = lists
    for start, size in zip(*find_runs(np.cumsum(pair_counts) // _PAIRS_AT_ONCE)):
        batch = slice(start, start + size)
        left = positions[batch].astype(np.int64)
        counts = pair_counts[batch]
        right = concat_ranges(left + 1, counts)
        yield (
            np.repeat(items[left].astype(np.int64) << _ITEM_INDEX_BITS, counts)
            | items[right],
            np.repeat(values[codes[left]], counts) * values[codes[right]],
            np.repeat(min_users[batch], counts),
            np.repeat(user_ids[batch], counts) if len(user_ids) else user_ids,
        )


def _iter_pair_totals(lists: _UserItemLists) -> Iterator[list[np.ndarray]]:
    """Yield the sorted keys, user counts and dot products of pairs that have enough users."""
    pending = []
    for keys, products, min_users, _ in _iter_pair_batches(lists):
        is_valid = ~np.isnan(products)
        chunk = [keys, is_valid, np.where(is_valid, products, 0), min_users]
        totals = _sum_by_key([*pending, chunk])
        # The last item may have more users in the next batch, so carry its totals over.
        split_at = np.searchsorted(
            totals[0], keys[-1] >> _ITEM_INDEX_BITS << _ITEM_INDEX_BITS
        )
        yield _filter_by_min_users(*[column[:split_at] for column in totals])
        pending = [[column[split_at:] for column in totals]]
    yield _filter_by_min_users(*pending[0])


def _filter_by_min_users(
    keys: np.ndarray, users: np.ndarray, products: np.ndarray, min_users: np.ndarray
) -> list[np.ndarray]:
    indices = np.flatnonzero(users >= min_users)
    return [column[indices] for column in (keys, users, products)]


def _sum_by_key(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum user counts and products by key, emptying `chunks` column by column to free memory."""
    keys = _pop_column(chunks)
    order = np.argsort(keys)
    starts = find_runs(keys[order])[0]
    keys = keys[order[starts]]
    users = np.add.reduceat(_pop_column(chunks)[order], starts, dtype=np.int64)
    products = np.add.reduceat(_pop_column(chunks)[order], starts)
    return [keys, users, products, _pop_column(chunks)[order[starts]]]


def _sums(lists: _UserItemLists) -> Iterator[pa.RecordBatch]:
    for keys, users, products in _iter_pair_totals(lists):
        if len(keys):
            yield pa.record_batch(
                {**_decode_pair_keys(keys), "users": users, "product": products}
            )


def _iter_pair_users(lists: _UserItemLists) -> Iterator[pa.RecordBatch]:
    if len(
        frequent_keys := np.concatenate(
            [keys for keys, _, _ in _iter_pair_totals(lists)]
        )
    ):
        for keys, _, _, user_ids in _iter_pair_batches(lists):
            mask = (
                frequent_keys.take(np.searchsorted(frequent_keys, keys), mode="clip")
                == keys
            )
            if mask.any():
                yield pa.record_batch(
                    {**_decode_pair_keys(keys[mask]), "userid": user_ids[mask]}
                )


def _decode_pair_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: items.astype(np.int32)
        for name, items in zip("ab", divmod(keys, 1 << _ITEM_INDEX_BITS))
    }
