"""Vectorised helpers over the bytes of text columns, for use inside Arrow tasks.

A text column is handled as one array of UTF-8 bytes plus the bounds of each row,
so words, hashes and windows of many documents are found by a few array operations.
Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Bytes of text handled at once; a longer single document is handled alone.
SLICE_BYTES = 512 << 10

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
NOT_SPACES = ~SPACES
# Letters in lower case, digits, and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _power_table(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64."""
    return _power_table(base, max(1 << 12, 1 << count.bit_length()))[:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of `data`."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=prefix[1:])
    return prefix


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the bounds of its rows in them."""
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of a few MB, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action when it ends, for jobs that keep results in checkpoints."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about `size` bytes of text, with those bytes and bounds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch[column])
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def words(data: np.ndarray, bounds: np.ndarray,
          inside: np.ndarray = NOT_SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words (runs of bytes marked in `inside`), and each row's bounds in them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    within = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], within[:-1]))
    after = np.concatenate((within[1:], [False]))
    starts = np.flatnonzero(within & (edge[:-1] | ~before))
    ends = np.flatnonzero(within & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    prefix = prefix_hashes(data)
    shift = powers(BASE_INVERSE, len(data) + 1)
    return mix((prefix[ends] - prefix[starts]) * shift[starts])


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of `width` words, letters A-Z in lower case.

    A row with fewer words has its whole sequence as its one element; a row without words has none.
    """
    data = LOWER[data]
    starts, ends, rows = words(data, bounds)
    hashes = span_hashes(data, starts, ends)
    runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(BASE) + hashes[k:len(hashes) - width + 1 + k]
    runs = mix(runs)
    sets = []
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if last - first >= width:
            found = np.sort(runs[first:last - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif last > first:
            sets.append(mix(np.sum(hashes[first:last] * powers(BASE, last - first), keepdims=True)
                            + np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def joined_sha256(rows: DataFrame, key: str, order: str, part: str, separator: str) -> DataFrame:
    """SHA-256 of each key's parts in order, joined by a separator, as (key, sha256).

    Parts are hashed as they stream by, so a key's joined text is never held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running, names = None, None, [key, "sha256"]
        for batch in batches:
            done = []
            for value, group in groupby(zip(batch[key].to_pylist(), batch[part].to_pylist()), lambda row: row[0]):
                if running and value != now:
                    done.append((now, running.hexdigest()))
                    running = None
                now = value
                for _, text in group:
                    if running:
                        running.update(separator.encode())
                    else:
                        running = hashlib.sha256()
                    running.update(text.encode())
            kind = batch.schema.field(key).type
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([running.hexdigest()])], names)

    return rows.select(key, order, part).repartition(key).sortWithinPartitions(key, order).mapInArrow(
        digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
