"""Check that a reused Python worker releases memory from previous tasks, using synthetic data."""

import mmap
import weakref
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from matinee.models import blocks


def make_small_tile():
    user_ids, movie_ids = np.divmod(np.arange(100), 10)
    zeros = np.zeros_like(user_ids)
    columns = {
        "tile": zeros,
        "popular": zeros,
        "userid": user_ids,
        "movieid": movie_ids,
    }
    return pa.table({**columns, "rating": zeros + 3.0})


def bundle_ratings():
    list(blocks._pack_ratings(iter(make_small_tile().to_batches()), 1))


def read_a_part():
    list(blocks._parts([pa.record_batch({"part": [0]})]))


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def bytes_left_from_an_earlier_task(step):
    """Return RSS growth, excluding live arrays, after a simulated task followed by `step`.

    The simulated task allocates 200 MB of Arrow arrays, of which 2 MB remain referenced.
    """
    step()
    baseline_rss = resident_bytes()
    live_arrays = [pa.repeat(1.0, 125_000) for _ in range(200)][::-100]
    step()
    return resident_bytes() - baseline_rss - sum(array.nbytes for array in live_arrays)


@pytest.mark.parametrize("step", [bundle_ratings, read_a_part])
def test_memory_freed_by_previous_task_is_released_to_os(step):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(bytes_left_from_an_earlier_task, step).result() < 50_000_000
