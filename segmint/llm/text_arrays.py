"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are taken together up to this many bytes; a longer text is taken alone. The
#: arrays over a block take some 50 times its size in every Python worker.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_powers = {0: np.ones(1, np.uint64), 1: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a block: where they lie in `data`, their hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Spark keeps Python processes between stages; without this a process holds on to
    some 100 MB that an earlier stage needed for its arrays.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """BASE ** i, or its inverse, for i up to `n`, modulo 2 ** 64."""
    if len(_powers[inverse]) <= n:
        factor = pow(BASE, -1, 1 << 64) if inverse else BASE
        steps = np.full(n + 1, factor, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, bounds of each text in them) of successive texts; null is empty."""
    release_memory()  # of the batch or the stage before
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """The words of the texts in `data`, between bytes that `gaps` marks; no word reaches over the end of a text."""
    if lower:
        data = LOWER[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    gap = np.ones(n + 2, bool)
    gap[1:-1] = gaps[data]
    inside = ~gap[1:-1]
    starts = np.flatnonzero(inside & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (gap[2:] | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(n, inverse=True)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def per_text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def summed_over_words(docs: DataFrame, measure: Callable[[Words, np.ndarray], None], shape: tuple[int, int]) -> np.ndarray:
    """Sum over all texts of the array that `measure` adds to; tasks' arrays meet in blocks of rows."""
    rows = max(1, shape[0] // 16)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                words = find_words(data, bounds, lower=True)
                if len(words.starts):
                    measure(words, total)
        if total.any():
            blocks = [total[i : i + rows].astype(np.float32).tobytes() for i in range(0, shape[0], rows)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "part"])

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in parts:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[block] = totals.get(block, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "part"]
        )

    parts = docs.select("text").mapInArrow(per_task, "block int, part binary").repartition("block").mapInArrow(join, "block int, part binary")
    total = np.zeros(shape)
    for row in parts.toLocalIterator():
        total[row.block * rows : (row.block + 1) * rows] = np.frombuffer(row.part).reshape(-1, shape[1])
    return total
