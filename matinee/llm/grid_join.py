"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

Two unit vectors have a cosine similarity of at least `c` if and only if their distance is at most
`epsilon = sqrt(2 - 2c)`. Vectors are sorted by their cell in a grid of that width on the leading
principal axes, so each interval of the sort order has a small bounding box. Interval pairs are split
recursively and pruned once their boxes are more than epsilon apart. Pruning is lossless because
projection never increases a distance. Spark recurses down to block pairs, and each task continues
the recursion within its pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from matinee.llm.linking import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    group_exact_duplicates,
    find_duplicate_groups,
)
from matinee.llm.vectors import validate_vectors, normalize_rows, infer_dimension
from matinee.operators.arrays import to_column, to_matrix
from matinee.operators.joins import lookup_join
from matinee.operators.ordering import add_sorted_row_numbers
from matinee.workspace import materialize

MIN_COSINE = 0.9
GRID_AXES = 16
BLOCK_VALUES = 1 << 18

_LEAF_ROWS = 256
_FAN_OUT = 16
_ROUNDING_MARGIN = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_axes: int = GRID_AXES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Group near-duplicate embeddings using an exact similarity join.

    Returns one row per input row: `vec_id`, `n_links`, `component_id` and `kept`. Rows are linked if
    the cosine similarity of their `embedding`, in double precision, is at least `min_cosine`.
    `component_id` is the minimum id in the connected component, and `kept` is true for rows with that
    id. Duplicate rows link to each other. Embeddings that are null, zero, contain non-finite values
    or differ from the inferred dimension have no links. A row with a null id is linked normally, but
    never supplies the component id and is not kept.

    A block holds about `block_values` vector components. Larger blocks are shuffled fewer times,
    while smaller blocks are pruned more often. Unstructured vectors cannot be pruned, so their cost
    is quadratic in the number of vectors.
    """
    vector_dim = infer_dimension(embeddings)
    block_rows = max(1, block_values // vector_dim)
    digest = struct(*[xxhash64(lit(salt), "vector").alias(salt) for salt in ("a", "b")])
    vectors_df = validate_vectors(embeddings, vector_dim).withColumn("digest", digest)
    distinct_vectors = group_exact_duplicates(vectors_df.filter(isnotnull("vector")))

    axes = _compute_principal_axes(distinct_vectors, vector_dim)[:, :grid_axes]
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_MARGIN
    blocks = materialize(
        _build_grid_blocks(distinct_vectors, axes, epsilon, block_rows)
    )
    boxes = materialize(blocks.drop("members"))
    block_pairs = find_close_intervals(boxes, boxes.count(), axes.shape[1], epsilon)
    for side in block_pairs.columns:
        # Force a sort-merge join: Spark assumes one element per array and would broadcast the blocks.
        block_members = (
            blocks.select("interval", "members")
            .toDF(side, f"{side}_members")
            .hint("merge")
        )
        block_pairs = lookup_join(block_pairs, block_members, side)

    def join_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_members"], batch["right_members"]):
                yield _join_blocks(left.values, right.values, axes, min_cosine, epsilon)

    groups = find_duplicate_groups(
        distinct_vectors, block_pairs.mapInArrow(join_block_pairs, LINK_COUNT_SCHEMA)
    )
    component_id = coalesce("group_id", "id")
    return lookup_join(
        vectors_df.select("id", "digest"), groups, "digest", "left"
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def find_close_intervals(
    boxes: DataFrame, num_intervals: int, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the interval pairs `left <= right` whose bounding boxes are at most `epsilon` apart.

    `boxes` holds the `low` and `high` corners of `num_intervals` intervals, numbered from 0.
    Consecutive intervals are merged into parents, and only the children of close parents are compared.
    """
    if num_intervals <= 1:
        return boxes.select(
            col("interval").alias("left"), col("interval").alias("right")
        )
    parent_boxes = materialize(
        boxes.groupBy(expr(f"`interval` div {_FAN_OUT}").alias("run"))
        .agg(
            *_bounding_box("low", "high", dimensions),
            collect_list(struct("*")).alias("parts"),
        )
        .withColumnRenamed("run", "interval")
    )
    pairs = find_close_intervals(
        parent_boxes.drop("parts"),
        math.ceil(num_intervals / _FAN_OUT),
        dimensions,
        epsilon,
    )
    for side in ("left", "right"):
        child_boxes = (
            parent_boxes.select("interval", "parts")
            .toDF(side, f"{side}_parts")
            .hint("merge")
        )
        pairs = lookup_join(pairs, child_boxes, side)
    squared_distance = " + ".join(
        f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(dimensions)
    )
    return (
        pairs.select(explode("left_parts").alias("a"), "right_parts")
        .select("a", explode("right_parts").alias("b"))
        .filter(
            (col("a.interval") <= col("b.interval"))
            & (expr(squared_distance) <= epsilon**2)
        )
        .select(col("a.interval").alias("left"), col("b.interval").alias("right"))
    )


def _compute_principal_axes(distinct_vectors: DataFrame, vector_dim: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a constant 1 so that one matrix product gives the count, sums and second moments.
        moments = np.zeros((vector_dim + 1, vector_dim + 1))
        for batch in batches:
            points = np.c_[
                normalize_rows(to_matrix(batch["vector"])), np.ones(len(batch))
            ]
            moments += points.T @ points
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "part": moments.ravel()}
        )

    partial_moments = distinct_vectors.select("vector").mapInArrow(
        compute_moments, "entry bigint, part double"
    )
    entries = partial_moments.groupBy("entry").agg(F.sum("part").alias("sum")).toArrow()
    moments = np.zeros((vector_dim + 1, vector_dim + 1))
    moments.flat[entries["entry"].to_numpy()] = entries["sum"].to_numpy()
    sums = moments[-1, :-1]
    count = max(1, moments[-1, -1])
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count)[1][
        :, ::-1
    ].copy()


def _build_grid_blocks(
    distinct_vectors: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Return one row per `interval` of `block_rows` vectors, with its `members` and bounding box."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_column(normalize_rows(to_matrix(vectors)) @ axes)

    projected = distinct_vectors.select(
        "node", "copies", "vector", project("vector").alias("point")
    )
    cells = projected.withColumn(
        "cell", transform("point", lambda coord: floor(coord / epsilon))
    )
    members = sort_array(collect_list(struct("place", "node", "copies", "vector")))
    return (
        add_sorted_row_numbers(cells, ["cell", "node"], "place", start=0)
        .groupBy(expr(f"place div {block_rows}").alias("interval"))
        .agg(*_bounding_box("point", "point", axes.shape[1]), members.alias("members"))
    )


def _bounding_box(low_col: str, high_col: str, dimensions: int) -> list[Column]:
    return [
        array(*[F.min(col(low_col)[axis]) for axis in range(dimensions)]).alias("low"),
        array(*[F.max(col(high_col)[axis]) for axis in range(dimensions)]).alias(
            "high"
        ),
    ]


def _join_blocks(
    left: pa.StructArray,
    right: pa.StructArray,
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> pa.RecordBatch:
    """Count the links between two blocks, or within one block if both sides are the same."""
    is_self_join = left.field("place")[0] == right.field("place")[0]
    members = left if is_self_join else pa.concat_arrays([left, right])
    vectors = normalize_rows(to_matrix(members.field("vector")))
    points = axes.T @ vectors.T
    link_counter = LinkCounter(
        members.field("node").to_numpy(), members.field("copies").to_numpy()
    )

    def join_intervals(a: slice, b: slice) -> None:
        gaps = np.maximum(
            points[:, a].min(axis=1) - points[:, b].max(axis=1),
            points[:, b].min(axis=1) - points[:, a].max(axis=1),
        )
        if np.linalg.norm(gaps.clip(0)) > epsilon:
            return
        child_pairs = [
            (x, y)
            for x in _bisect_interval(a)
            for y in _bisect_interval(b)
            if x.start <= y.start
        ]
        if len(child_pairs) > 1:
            for pair in child_pairs:
                join_intervals(*pair)
        elif (is_linked := vectors[a] @ vectors[b].T >= min_cosine).any():
            rows, columns = np.nonzero(np.triu(is_linked, 1) if a == b else is_linked)
            link_counter.add(rows + a.start, columns + b.start)

    join_intervals(slice(0, len(left)), slice(len(members) - len(right), len(members)))
    return link_counter.rows()


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
