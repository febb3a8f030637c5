"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and word shingles.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters compare without
case. Words never cross documents. Hashes are 64 bits wide."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeshore.session import ship_library

SLICE_BYTES = 2_000_000

_BYTES = np.arange(256)
_WORD = ((_BYTES >= 0x80) | ((_BYTES >= 48) & (_BYTES <= 57))
         | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)))
_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function: equal inputs give equal outputs, others look independent."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, and where each row starts and the last one ends; a null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about `SLICE_BYTES`; a longer text stands alone."""
    for batch in batches:
        offsets = buffers(batch.column(column))[1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """`mapInArrow` with this package at hand on every executor."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each row the number of words before it (one more entry at the end)."""
    inside = _WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begins] = inside[begins]
    at = np.flatnonzero(inside)
    first = np.flatnonzero(starts[at])
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    hashes = np.add.reduceat(_FOLD[data[at]] * powers(_BASE, int(lengths.max()))[place], first)
    return mix(hashes), np.searchsorted(at[first], offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within a row, and for each row the number of runs before it."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    weights = powers(_BASE, size + 1)[1:]
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k:len(total) + k] * weights[k]
    counts = np.maximum(np.diff(rows) - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(ends[-1]) + np.repeat(rows[:-1] - ends[:-1], counts)
    return mix(total[place]), ends
