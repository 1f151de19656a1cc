"""Block-partitioned alternating updates of user and movie factors, without reshuffling ratings.

Users and movies are hash-partitioned into blocks. A tile holds the ratings for one user block and
one movie block. In each half-iteration, a block sends one message to each block on the other side.
It contains the factor vectors their tile needs, deduplicated and in tile order, so no ids are sent.

Popular users and movies (hot keys) receive partial sums instead of vectors. Each block on the other
side pre-aggregates its ratings for the hot key. Merging these sums gives the exact result without
any task holding all of that key's ratings.

More blocks mean more vector replication, so large tables use large blocks, which a task processes
in sub-partitions called parts. Parts split the side with more ids, usually the users. A block on
that side receives its messages once, then solves and sends one part at a time. A block on the other
side receives messages for each part and keeps only the running sums for its own ids.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit, when

from matinee.functions.numbers import hash_bucket
from matinee.operators.arrays import (
    pack,
    concat_ranges,
    release_freed_memory,
    find_runs,
    to_column,
    to_matrix,
    unpack,
)
from matinee.operators.joins import broadcast_if_small, union_all
from matinee.ratings import OTHER_ID_COLUMN, PAIR_KEY
from matinee.session import (
    shuffle_cleanup_enabled,
    get_max_group_rows,
    run_concurrently,
    session_settings,
)
from matinee.workspace import ScratchTables, materialize_columnar

# Smaller tasks are not worth the startup overhead. A task holds 12 bytes per rating.
_MIN_TASK_RATINGS = 20_000
_MAX_TASK_RATINGS = 5_000_000
_SORT_ROWS_PER_TASK = 1_000_000
_RATINGS_PER_BATCH = 4096

# Approximate maximum number of ratings per sub-partitioned block and per part.
_MAX_BLOCK_RATINGS = 20_000_000
_PART_RATINGS = 750_000

_PACK_BATCH_SIZE = 500_000
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Partial sums are smaller than the vectors above about this many ratings per block and dimension.
_POPULARITY_THRESHOLD = 8
_MIN_POPULAR_RATINGS = 256

# Shuffle wide vectors in waves to cap the vector entries on disk, in total or per rating.
_ENTRIES_PER_WAVE = 1_000_000_000
_WAVE_ENTRIES_PER_RATING = 25

_RATING_COLUMNS = ["tile", "popular", *PAIR_KEY, "rating"]
_TILE_SCHEMA = "side string, block int, part int, peer int, owners binary, rated binary, outgoing binary"
_TILE_ARROW_SCHEMA = pa.schema(
    {"side": pa.string()}
    | dict.fromkeys(["block", "part", "peer"], pa.int32())
    | dict.fromkeys(["owners", "rated", "outgoing"], pa.binary())
)
_MESSAGE_SCHEMA = (
    "to int, for_part int, sender int, size int, vectors binary, sums binary"
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["to", "for_part", "sender", "size"], pa.int32())
    | dict.fromkeys(["vectors", "sums"], pa.binary())
)


class Solver(Protocol):
    """Computes factors for a batch of ids from ratings `y` and the other side's factors `x`."""

    width: int
    sums_width: int
    entry_type: str

    def solve(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Solve for one factor vector per id from all of its ratings."""

    def partial_sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return sufficient statistics per id that are additive across subsets of its ratings."""

    def solve_sums(self, sums: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve for one factor vector per id from its merged `partial_sums` over `n` ratings."""


class Blocks:
    """Ratings partitioned into user and movie blocks for repeatedly solving either side.

    `ratings` is scanned several times and should be cheap to read. A task holds at most about
    `max_vectors` vectors. `cores` is the target parallelism and defaults to all cores. More blocks
    mean more vector replication, so concurrent fits should each request only their share of cores.
    """

    def __init__(
        self,
        ratings: DataFrame,
        solver: Solver,
        max_vectors: int = _MAX_TASK_RATINGS,
        cores: int | None = None,
    ):
        spark = ratings.sparkSession
        cores = cores or spark.sparkContext.defaultParallelism
        ratings = ratings.select(
            *map(_id_column, PAIR_KEY), col("rating").cast("double")
        )
        count_dfs = [ratings.groupBy(side).count() for side in PAIR_KEY]
        counts_by_side = dict(
            zip(PAIR_KEY, run_concurrently(spark, materialize_columnar, count_dfs))
        )
        size_stats = run_concurrently(
            spark, _collect_size_stats, counts_by_side.values()
        )

        self._count, self._parts = _plan_partitioning(
            size_stats, solver, max_vectors, cores
        )
        self._parted = PAIR_KEY[size_stats[0].ids < size_stats[1].ids]
        self._solver = solver
        self._rating_count = size_stats[0].ratings
        self._waves = min(self._count, wave_count(self._rating_count, solver.width))
        break_even = max(
            _MIN_POPULAR_RATINGS, _POPULARITY_THRESHOLD * self._count * solver.width
        )
        popular_threshold = min(break_even, max_vectors, get_max_group_rows(spark))
        for side, stats in zip(PAIR_KEY, size_stats):
            is_popular = lit(False)
            if stats.largest > popular_threshold:
                popular_df = broadcast_if_small(
                    counts_by_side[side].filter(col("count") > popular_threshold)
                )
                ratings, is_popular = ratings.join(popular_df, side, "left"), isnotnull(
                    "count"
                )
            block_columns = {
                f"{side}_block": hash_bucket(self._count, side),
                f"{side}_popular": is_popular,
            }
            ratings = ratings.withColumns(block_columns).drop("count")
        self._ratings = ratings
        self._tiles: dict[str, DataFrame] = {}
        self._stored: dict[DataFrame, ScratchTables] = {}

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the partitioned tiles within the context, so that solving shuffles only factors."""
        spark = self._ratings.sparkSession
        with block_settings(spark):
            tiles = materialize_columnar(self._cut_into_tiles())
            for side in PAIR_KEY:
                side_tiles = self._by_block(
                    tiles.filter(col("side") == side).drop("side"), "block"
                )
                self._tiles[side] = side_tiles.sortWithinPartitions(
                    "block", "part", "peer"
                ).persist()
            try:
                # Spark only knows a cached DataFrame's partitioning once it is materialized.
                union_all(self._tiles.values()).count()
                yield self
            finally:
                while self._tiles:
                    self._tiles.popitem()[1].unpersist()

    def routes(self, side: str) -> DataFrame:
        """Return each id on `side` with `needed_in`, the peer blocks that receive its vector."""
        other_side = OTHER_ID_COLUMN[side]
        blocks = collect_set(
            when(~col(f"{other_side}_popular"), col(f"{other_side}_block"))
        )
        return self._ratings.groupBy(side).agg(blocks.alias("needed_in"))

    def solve(self, side: str, other_factors: DataFrame) -> DataFrame:
        """Solve `side` from all `other_factors`; materialize id, `rating_count` and `features`."""
        waves = (
            self._send(OTHER_ID_COLUMN[side], other_factors, wave)
            for wave in range(self._waves)
        )
        return self._store(side, waves)

    def alternate(self, side: str, factors: DataFrame) -> DataFrame:
        """Solve the other side from `factors`, then `side` from that, keeping only the latter."""
        if self._waves > 1:
            other_factors = self.solve(OTHER_ID_COLUMN[side], factors)
            updated_factors = self.solve(side, other_factors)
            self.discard(other_factors)
            return updated_factors

        solve = self._solving(OTHER_ID_COLUMN[side])
        send = self._sending(OTHER_ID_COLUMN[side])
        messages = self._per_block(
            OTHER_ID_COLUMN[side],
            self._send(side, factors),
            lambda parts: send(solve(parts)),
            _MESSAGE_SCHEMA,
        )
        return self._store(side, [messages])

    def discard(self, factors: DataFrame) -> None:
        """Free the scratch files of a `solve` or `alternate` result. No-op for other DataFrames."""
        self._stored.pop(factors, ScratchTables(factors.sparkSession)).free()

    def _part_count(self, side: str) -> int:
        return self._parts if side == self._parted else 1

    def _part(self, side: str) -> Column:
        # Salt the hash so that the part is independent of the block.
        return hash_bucket(self._part_count(side), lit(1), _id_column(side))

    def _solving(self, side: str) -> Callable:
        solve = (
            _solve_by_part
            if self._part_count(side) == self._parts
            else _solve_by_running_sums
        )
        return partial(solve, solver=self._solver)

    def _sending(self, side: str) -> Callable:
        return partial(
            _iter_part_messages, solver=self._solver, part_count=self._part_count(side)
        )

    def _send(self, side: str, factors: DataFrame, wave: int = 0) -> DataFrame:
        iter_messages = self._sending(side)

        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for messages in iter_messages(
                map(_split_tiles_and_vectors, _parts(batches))
            ):
                yield from messages.to_batches()

        is_in_wave = isnotnull("outgoing") & (col("peer") % self._waves == wave)
        tiles = self._tiles[side].filter(is_in_wave).drop("owners", "rated")
        partition_keys = hash_bucket(self._count, _id_column(side)), self._part(side)
        keyed_factors = factors.select(
            *partition_keys, _id_column(side), "features"
        ).toDF("block", "part", "id", "vector")
        combined_df = self._by_block(union_all([tiles, keyed_factors]), "block")
        return combined_df.sortWithinPartitions("part").mapInArrow(
            emit_messages, _MESSAGE_SCHEMA
        )

    def _store(self, side: str, waves: Iterable[DataFrame]) -> DataFrame:
        solver = self._solver
        solve_parts = self._solving(side)
        vector_type = pa.list_(pa.type_for_alias(solver.entry_type))
        arrow_schema = pa.schema(
            {side: pa.int64(), "rating_count": pa.int64(), "features": vector_type}
        )

        def solve(parts: Iterator[pa.Table]) -> Iterator[pa.Table]:
            for _, (ids, counts, matrix) in solve_parts(parts):
                if len(ids):
                    yield pa.table(
                        [ids, counts, to_column(matrix)], schema=arrow_schema
                    )

        schema = (
            f"{side} bigint, rating_count bigint, features array<{solver.entry_type}>"
        )
        scratch = ScratchTables(self._ratings.sparkSession)
        factors = union_all(
            scratch.store(self._per_block(side, messages, solve, schema, wave))
            for wave, messages in enumerate(waves)
        )
        self._stored[factors] = scratch
        return factors

    def _per_block(
        self, side: str, messages: DataFrame, func: Callable, schema: str, wave: int = 0
    ) -> DataFrame:
        """Join tiles to their messages and apply `func` to each block, with one table per part."""

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for result in func(_parts(batches)):
                yield from result.to_batches()

        tiles = self._tiles[side].filter(col("block") % self._waves == wave)
        join_condition = expr("block = `to` AND part = for_part AND peer = sender")
        joined_df = tiles.join(
            self._by_block(messages, "to").hint("merge"), join_condition, "left"
        )
        sorted_df = joined_df.sortWithinPartitions("block", "part")
        return sorted_df.groupBy("block").applyInArrow(process_block, schema)

    def _by_block(self, rows: DataFrame, block_column: str) -> DataFrame:
        # Use at least two partitions, as Spark would reshuffle a single partition before a join.
        return rows.repartitionById(max(2, self._count), block_column)

    def _cut_into_tiles(self) -> DataFrame:
        block_count = self._count
        part_count = self._parts
        split_side = self._parted

        def build_tile(chunks: pa.Table) -> pa.Table:
            columns = list(map(np.concatenate, zip(*map(unpack, chunks["ratings"]))))
            release_freed_memory()
            return _pack_tile(
                pa.table(columns, _RATING_COLUMNS), block_count, part_count, split_side
            )

        tile_id = col("userid_block").cast("bigint") * block_count + col(
            "movieid_block"
        )
        flags = col("userid_popular").cast("int") + 2 * col("movieid_popular").cast(
            "int"
        )
        columns = (
            tile_id * part_count + self._part(split_side),
            flags.cast("tinyint"),
            *PAIR_KEY,
            "rating",
        )
        return (
            self._ratings.select(*columns)
            .toDF(*_RATING_COLUMNS)
            .mapInArrow(
                partial(_pack_ratings, part_count=part_count),
                "tile bigint, ratings binary",
            )
            .repartition(
                max(2, block_count, self._rating_count // _SORT_ROWS_PER_TASK), "tile"
            )
            .groupBy("tile")
            .applyInArrow(build_tile, _TILE_SCHEMA)
        )


@contextmanager
def block_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the session settings for block solving. Wrap all concurrent fits in one context."""
    with shuffle_cleanup_enabled(spark), session_settings(spark, _SMALL_BATCH_CONF):
        yield


def wave_count(ratings: int, width: int) -> int:
    """Return the number of shuffle waves per half-iteration.

    Each wave's shuffle files are deleted before the next wave starts.
    """
    return math.ceil(
        max(
            1,
            min(ratings * width / _ENTRIES_PER_WAVE, width / _WAVE_ENTRIES_PER_RATING),
        )
    )


class _Vectors(NamedTuple):
    """Factor vectors for one block or part, sorted by id."""

    ids: np.ndarray
    counts: np.ndarray | None
    matrix: np.ndarray


_EMPTY_VECTORS = _Vectors(
    np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 0))
)


class _ReceivedVectors(NamedTuple):
    """A block's received factors, each message's row offset, and its popular ids' factors."""

    basis: np.ndarray | None
    offsets: np.ndarray
    popular: _Vectors


def _id_column(side: str) -> Column:
    # Always cast to bigint, as other integer widths would hash to a different block.
    return col(side).cast("bigint")


def _collect_size_stats(per_id: DataFrame) -> Row:
    totals = per_id.agg(F.count("*"), F.sum("count"), F.max("count"))
    return totals.toDF("ids", "ratings", "largest").fillna(0).first()


def _plan_partitioning(
    size_stats: list[Row], solver: Solver, max_vectors: int, cores: int
) -> tuple[int, int]:
    """Return the number of blocks per side and the number of parts per block."""
    # With equal block counts on both sides, a block sends no more than another receives.
    unsplit_blocks = max(
        _choose_block_count(stats, max_vectors, _MAX_TASK_RATINGS, cores)
        for stats in size_stats
    )
    smaller_side = min(size_stats, key=lambda stats: stats.ids)
    # Running sums are doubles and use the memory budget that would otherwise hold vectors.
    blocks_for_sums = math.ceil(
        2 * smaller_side.ids * solver.sums_width / (max_vectors * solver.width)
    )
    blocks_for_tiles = math.ceil(math.sqrt(smaller_side.ratings / _SORT_ROWS_PER_TASK))
    min_blocks = max(
        blocks_for_sums,
        blocks_for_tiles,
        _choose_block_count(smaller_side, max_vectors, _MAX_BLOCK_RATINGS, cores),
    )
    block_count = min(unsplit_blocks, math.ceil(min_blocks / cores) * cores)
    is_small = smaller_side.ratings <= block_count * _PART_RATINGS
    if (
        is_small
        or min_blocks > unsplit_blocks
        or wave_count(smaller_side.ratings, solver.width) > 1
    ):
        return unsplit_blocks, 1
    return block_count, math.ceil(
        smaller_side.ratings / block_count / min(_PART_RATINGS, max_vectors)
    )


def _choose_block_count(
    other_stats: Row, max_vectors: int, max_ratings: int, cores: int
) -> int:
    """Choose enough blocks to use the cores and limit each to `max_vectors` incoming vectors.

    An id with `n` ratings has none in a given block with probability `(1 - 1 / blocks) ** n`. Using
    the mean `n` for all ids overestimates the number of vectors a block needs.
    """
    parallelism = min(cores, other_stats.ratings // _MIN_TASK_RATINGS)
    blocks = max(parallelism, other_stats.ratings / max_ratings)
    if other_stats.ids > max_vectors:
        log_miss_prob = (
            math.log1p(-max_vectors / other_stats.ids)
            * other_stats.ids
            / other_stats.ratings
        )
        blocks = max(blocks, -1 / math.expm1(log_miss_prob))
    return max(1, math.ceil(blocks))


def _pack_ratings(
    batches: Iterator[pa.RecordBatch], part_count: int
) -> Iterator[pa.RecordBatch]:
    """Pack ratings into binary chunks per tile, which are much cheaper to shuffle than rows."""
    for batch in batches:
        release_freed_memory()
        buffer, row_count = [batch], len(batch)
        while (
            row_count < _PACK_BATCH_SIZE and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            row_count += len(batch)
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        buffer.clear()
        order = np.argsort(columns[0])
        tile_ids, sizes = _count_sorted_ids(columns[0][order] // part_count)
        rows_by_tile = np.split(order, np.cumsum(sizes))[:-1]
        packed = [pack(*[column[rows] for column in columns]) for rows in rows_by_tile]
        yield pa.record_batch(
            {"tile": tile_ids, "ratings": pa.array(packed, pa.binary())}
        )


def _pack_tile(
    tile: pa.Table, block_count: int, part_count: int = 1, split_side: str = PAIR_KEY[0]
) -> pa.Table:
    """Pack a tile into one row per side and part. The `tile` column encodes tile id and part.

    `owners` holds the block's regular (non-popular) ids, their rating counts, and its popular ids.
    `rated` holds the regular ids' ratings and the index of each one's vector in the peer's message.
    `outgoing` holds the ids whose vectors the peer needs and the ratings to pre-aggregate for the
    peer's popular ids. `split_side` receives one message for all its parts, so its peer sends once.
    """
    blocks = dict(
        zip(PAIR_KEY, divmod(tile["tile"][0].as_py() // part_count, block_count))
    )
    ids = {side: tile[side].to_numpy() for side in PAIR_KEY}
    values = tile["rating"].to_numpy()
    part_ids = (tile["tile"].to_numpy() % part_count).astype(
        np.min_scalar_type(part_count)
    )
    part_ends = np.cumsum(np.bincount(part_ids, minlength=part_count))
    rows_by_part = np.split(np.argsort(part_ids, kind="stable"), part_ends[:-1])
    records = {
        (side, part): {
            "side": side,
            "block": blocks[side],
            "part": part,
            "peer": blocks[other_side],
        }
        for side, other_side in OTHER_ID_COLUMN.items()
        for part in range(part_count)
    }
    for bit, side in enumerate(PAIR_KEY):
        other_side = OTHER_ID_COLUMN[side]
        side_ids, other_ids = ids[side], ids[other_side]
        is_popular = (tile["popular"].to_numpy() >> bit) & 1 == 1
        popular_ids = _distinct_ids([side_ids[is_popular]])
        for part, part_rows in enumerate(rows_by_part):
            if side != split_side or part == 0:
                message_rows = (
                    np.arange(len(tile), dtype=np.int32)
                    if side == split_side
                    else part_rows
                )
                required_ids = _distinct_ids(
                    [other_ids[message_rows[~is_popular[message_rows]]]]
                )
                popular_rows = _sort_rows(
                    message_rows[is_popular[message_rows]], side_ids, other_ids
                )
                sizes = np.diff(
                    np.searchsorted(side_ids[popular_rows], popular_ids),
                    append=len(popular_rows),
                )
                popular_ratings = (
                    popular_ids,
                    sizes.astype(np.int32),
                    other_ids[popular_rows],
                    values[popular_rows],
                )
                records[other_side, part]["outgoing"] = pack(
                    required_ids, *popular_ratings
                )
            regular_rows = _sort_rows(
                part_rows[~is_popular[part_rows]], side_ids, other_ids
            )
            part_popular_ids = _distinct_ids(
                [side_ids[part_rows[is_popular[part_rows]]]]
            )
            peer_ids, factor_indices = np.unique(
                other_ids[regular_rows], return_inverse=True
            )
            factor_indices = np.searchsorted(required_ids, peer_ids).astype(np.int32)[
                factor_indices
            ]
            records[side, part]["owners"] = pack(
                *_count_sorted_ids(side_ids[regular_rows]), part_popular_ids
            )
            records[side, part]["rated"] = pack(factor_indices, values[regular_rows])
    return pa.Table.from_pylist(list(records.values()), _TILE_ARROW_SCHEMA)


def _sort_rows(
    rows: np.ndarray, primary: np.ndarray, secondary: np.ndarray
) -> np.ndarray:
    """Sort row indices by two columns. A composite key of their ranks is faster than `lexsort`."""
    major, minor = (
        np.unique(column[rows], return_inverse=True)[1]
        for column in (primary, secondary)
    )
    return rows[np.argsort(major * len(rows) + minor)]


def _count_sorted_ids(sorted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, sizes = find_runs(sorted_ids)
    return sorted_ids[starts], sizes.astype(np.int32)


def _distinct_ids(ids: list[np.ndarray]) -> np.ndarray:
    return _count_sorted_ids(np.sort(np.concatenate(ids)))[0]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per part of a block. Input rows must be sorted by `part`."""
    chunks = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(*find_runs(batch["part"].to_numpy()))
    )
    previous_part = -1
    for part, part_chunks in groupby(chunks, lambda chunk: chunk["part"][0].as_py()):
        if part < previous_part:
            raise RuntimeError("the parts of a block arrived out of order")
        previous_part = part
        release_freed_memory()
        yield pa.Table.from_batches(part_chunks)


def _copy_tiles(rows: pa.Table) -> pa.Table:
    """Copy a part's tile columns. Columns share buffers, so a view would retain all of them."""
    return rows.drop_columns(_MESSAGE_ARROW_SCHEMA.names).take(np.arange(len(rows)))


def _split_tiles_and_vectors(rows: pa.Table) -> tuple[pa.Table, _Vectors]:
    tiles = rows.filter(rows["outgoing"].is_valid())
    factors = rows.select(["id", "vector"]).filter(rows["id"].is_valid()).sort_by("id")
    if not len(tiles) or not len(factors):
        return tiles, _EMPTY_VECTORS
    return tiles, _Vectors(factors["id"].to_numpy(), None, to_matrix(factors["vector"]))


def _iter_part_messages(
    solved: Iterable[tuple[pa.Table, _Vectors]], solver: Solver, part_count: int
) -> Iterator[pa.Table]:
    pending_sums: dict[int, tuple] = {}
    for part_number, (tiles, factors) in enumerate(solved, 1):
        if len(tiles):
            yield _build_messages(
                tiles, factors, solver, pending_sums, part_number == part_count
            )


def _build_messages(
    tiles: pa.Table,
    factors: _Vectors,
    solver: Solver,
    pending_sums: dict | None = None,
    is_last: bool = True,
) -> pa.Table:
    """Build a part's message to each peer, buffering sums in `pending_sums` until the last part."""
    messages = []
    pending_sums = {} if pending_sums is None else pending_sums
    for block, part, peer, outgoing in zip(
        *tiles.select(["block", "part", "peer", "outgoing"])
    ):
        required_ids, popular_ids, sizes, source_ids, values = unpack(outgoing)
        vectors = pack(factors.matrix[np.searchsorted(factors.ids, required_ids)])
        sums = None
        if len(popular_ids):
            factor_indices = np.searchsorted(factors.ids, source_ids)
            partial_sums = _iter_partial_sums(
                solver, popular_ids, sizes, factor_indices, values, factors.matrix
            )
            pending_sums[peer.as_py()] = _merge_partial_sums(
                popular_ids, partial_sums, solver, pending_sums.get(peer.as_py())
            )
            if is_last:
                sums = pack(popular_ids, *pending_sums.pop(peer.as_py()))
        row = peer, part, block, len(required_ids), vectors, sums
        messages.append(
            pa.table([[value] for value in row], schema=_MESSAGE_ARROW_SCHEMA)
        )
    return pa.concat_tables(messages)


def _solve_by_part(
    parts: Iterator[pa.Table], solver: Solver
) -> Iterator[tuple[pa.Table, _Vectors]]:
    """Yield each part's tiles and factors. All of the block's messages arrive in its first part."""
    received = None
    for rows in parts:
        received = received or _unpack_messages(rows, solver)
        rows = _copy_tiles(rows)
        yield rows, _solve_block(rows, rows, solver, received)


def _solve_by_running_sums(
    parts: Iterator[pa.Table], solver: Solver
) -> Iterator[tuple[pa.Table, _Vectors]]:
    """Yield the outgoing tiles and factors of a block whose ids have ratings across all parts."""

    def iter_part_sums(rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        basis, offsets = _stack_factors(rows)
        yield from _iter_partial_sums(solver, *_gather_ratings(rows, offsets), basis)
        yield from (unpack(sums) for sums in rows["sums"] if sums.is_valid)

    first_part = next(parts)
    partial_sums = chain(
        iter_part_sums(first_part), chain.from_iterable(map(iter_part_sums, parts))
    )
    first_part = _copy_tiles(first_part)
    # Every id in the block either has its vector sent or contributes to a partial sum.
    outgoing = map(unpack, first_part["outgoing"])
    ids = _distinct_ids(
        [
            id_array
            for required_ids, _, _, source_ids, _ in outgoing
            for id_array in (required_ids, source_ids)
        ]
    )
    yield first_part, _solve_from_partial_sums(ids, partial_sums, solver)


def _solve_block(
    tiles: pa.Table,
    messages: pa.Table,
    solver: Solver,
    received: _ReceivedVectors | None = None,
) -> _Vectors:
    """Solve all ids in a block or part from one message per tile, or from `received` if given."""
    basis, offsets, popular_factors = received or _unpack_messages(messages, solver)
    ids, counts, factor_indices, values = _gather_ratings(tiles, offsets)
    results = []
    if len(ids):
        results.append(
            _Vectors(
                ids,
                counts,
                _apply_kernel_per_id(
                    solver.solve, counts, factor_indices, values, basis
                ),
            )
        )
    if len(popular_factors.ids):
        part_popular_ids = _distinct_ids(
            [unpack(owners)[2] for owners in tiles["owners"]]
        )
        indices = np.searchsorted(popular_factors.ids, part_popular_ids)
        results.append(_Vectors(*[column[indices] for column in popular_factors]))
    if not results:
        return _EMPTY_VECTORS
    order = np.argsort(
        np.concatenate([result.ids for result in results]), kind="stable"
    )
    return _Vectors(*[np.concatenate(column)[order] for column in zip(*results)])


def _sort_by_key(table: pa.Table, key: str) -> pa.Table:
    """Sort a table with a few large rows using zero-copy slices."""
    return pa.concat_tables(
        [table.slice(row, 1) for row in np.argsort(table[key].to_numpy())]
    )


def _unpack_messages(messages: pa.Table, solver: Solver) -> _ReceivedVectors:
    popular_factors = _EMPTY_VECTORS
    if partial_sums := [
        unpack(sums)
        for sums in _sort_by_key(messages, "sender")["sums"]
        if sums.is_valid
    ]:
        popular_factors = _solve_from_partial_sums(
            _distinct_ids([ids for ids, _, _ in partial_sums]), partial_sums, solver
        )
    return _ReceivedVectors(*_stack_factors(messages), popular_factors)


def _stack_factors(messages: pa.Table) -> tuple[np.ndarray | None, np.ndarray]:
    """Return the vectors stacked in sender order (None if empty) and each message's row offset."""
    messages = _sort_by_key(messages, "sender")
    basis = None
    offsets = np.cumsum([0, *messages["size"].to_pylist()])
    for offset, (vectors,) in zip(offsets, map(unpack, messages["vectors"])):
        if len(vectors):
            if basis is None:
                basis = np.empty((offsets[-1], vectors.shape[1]), vectors.dtype)
            basis[offset : offset + len(vectors)] = vectors
    return basis, offsets


def _gather_ratings(tiles: pa.Table, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return regular ids, their counts, and each rating's factor index and value, grouped by id."""
    tiles = _sort_by_key(tiles, "peer")
    ids = _distinct_ids([unpack(owners)[0] for owners in tiles["owners"]])
    counts = np.zeros(len(ids), np.int64)
    tile_groups = []
    for owner_ids, sizes, _ in map(unpack, tiles["owners"]):
        tile_groups.append((np.searchsorted(ids, owner_ids).astype(np.int32), sizes))
        counts[tile_groups[-1][0]] += sizes

    # Write each tile's ratings directly to their final positions, after earlier ones for that id.
    factor_indices = np.empty(counts.sum(), np.int32)
    values = np.empty(counts.sum())
    write_offsets = np.cumsum(counts) - counts
    tile_ratings = map(unpack, tiles["rated"])
    for (id_indices, sizes), offset, (local_indices, tile_values) in zip(
        tile_groups, offsets.tolist(), tile_ratings
    ):
        positions = concat_ranges(write_offsets[id_indices], sizes)
        factor_indices[positions], values[positions] = (
            local_indices + offset,
            tile_values,
        )
        write_offsets[id_indices] += sizes
    return ids, counts, factor_indices, values


def _iter_partial_sums(
    solver: Solver, ids: np.ndarray, sizes: np.ndarray, *ratings: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ids with their rating counts and partial sums."""
    for batch_indices, x, y in _iter_equal_length_batches(sizes, *ratings):
        yield ids[batch_indices], sizes[batch_indices], solver.partial_sums(x, y)


def _merge_partial_sums(
    ids: np.ndarray, partial_sums: Iterable, solver: Solver, acc: tuple | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial sums into total rating counts and sums per id. `ids` must be ascending."""
    id_count = len(ids)
    counts, totals = acc or (
        np.zeros(id_count, np.int64),
        np.zeros((id_count, solver.sums_width)),
    )
    for batch_ids, sizes, sums in partial_sums:
        indices = np.searchsorted(ids, batch_ids)
        counts[indices] += sizes
        totals[indices] += sums
    return counts, totals


def _solve_from_partial_sums(
    ids: np.ndarray, partial_sums: Iterable, solver: Solver
) -> _Vectors:
    counts, totals = _merge_partial_sums(ids, partial_sums, solver)
    batch_size = max(1, _RATINGS_PER_BATCH // solver.width)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
    )
    factors = [solver.solve_sums(totals[batch], counts[batch]) for batch in batches]
    return _Vectors(ids, counts, np.concatenate(factors))


def _apply_kernel_per_id(
    kernel: Callable, sizes: np.ndarray, *ratings: np.ndarray
) -> np.ndarray:
    """Apply `kernel` to each id's ratings and return one row per id."""
    result = None
    for batch_indices, x, y in _iter_equal_length_batches(sizes, *ratings):
        rows = kernel(x, y)
        if result is None:
            result = np.empty((len(sizes), rows.shape[1]), rows.dtype)
        result[batch_indices] = rows
    return result


def _iter_equal_length_batches(
    sizes: np.ndarray, factor_indices: np.ndarray, values: np.ndarray, basis: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield indices, factors and ratings for batches of ids with the same nonzero rating count."""
    starts = np.cumsum(sizes) - sizes
    size_order = np.argsort(sizes, kind="stable")
    size_order = size_order[sizes[size_order] > 0]
    for start, count in zip(*find_runs(sizes[size_order])):
        group_indices = size_order[start : start + count]
        size = sizes[group_indices[0]]
        batch_size = max(1, _RATINGS_PER_BATCH // size)
        for batch_start in range(0, len(group_indices), batch_size):
            batch_indices = group_indices[batch_start : batch_start + batch_size]
            positions = starts[batch_indices, None] + np.arange(size)
            yield batch_indices, basis.take(factor_indices[positions], axis=0), values[
                positions
            ]
