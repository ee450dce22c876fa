"""Helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Give back what finished batches left; a reused worker would keep it through later jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that ``column`` holds at most ``max_bytes`` in a slice.

    A single larger row stays whole. This bounds what a task turns into Python objects at once.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never split a key.

    Only the last, unfinished key of a batch is held back until its remaining rows arrive.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        start = batch.num_rows - 1
        if held and held[-1].column(key)[-1] == last and keys[0] == last:
            held.append(batch)
            continue
        same = pc.fill_null(pc.equal(keys, last), False).to_numpy(zero_copy_only=False)
        start = int(np.argmax(same))
        done = [*held, batch.slice(0, start)] if start else held
        if done:
            yield pa.Table.from_batches(done)
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)
