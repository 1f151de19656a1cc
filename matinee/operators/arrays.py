"""Utilities for converting between Arrow columns and NumPy arrays within a task."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list column to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def to_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays into one losslessly compressed value for a binary column.

    With one row per number or vector, row overhead in a shuffle outweighs the data itself. Bytes
    are grouped by significance because the high-order bytes vary little and compress well together.
    """
    byte_planes = [
        np.ascontiguousarray(array)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T
        for array in arrays
    ]
    parts = [
        pa.compress(np.ascontiguousarray(plane).reshape(-1), "zstd")
        for plane in byte_planes
    ]
    header = [
        (array.dtype.str, array.shape, len(part)) for array, part in zip(arrays, parts)
    ]
    return b"".join([json.dumps(header).encode(), b"\n", *parts])


def unpack(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays serialized by `pack`."""
    data, arrays = packed.as_py(), []
    offset = data.index(b"\n") + 1
    for dtype, shape, length in json.loads(data[:offset]):
        array = np.empty(shape, dtype)
        byte_planes = pa.decompress(
            memoryview(data)[offset : offset + length], array.nbytes, "zstd"
        )
        byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
            array.itemsize, array.size
        )
        for byte_index, plane in enumerate(byte_planes):
            array.reshape(-1).view(np.uint8)[byte_index :: array.itemsize] = plane
        arrays.append(array)
        offset += length
    return arrays


def release_freed_memory() -> None:
    """Release unused Arrow memory to the operating system. Call this between units of work.

    Spark reuses Python workers across tasks, and Arrow's allocator retains memory freed by earlier
    tasks. NumPy cannot reuse that memory, so its allocations would add to the worker's footprint.
    """
    pa.default_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` for each start and size."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices), dtype=np.min_scalar_type(len(indices)))
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))
