"""Vectorised views of document text: words, word hashes and hashes of word runs.

The functions work on the UTF-8 bytes of many documents at once, so a task spends its time in numpy and not in
per-word Python. A 64-bit hash of a span is a polynomial over random byte values, which lets the hash of any span
follow from two prefix sums."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_table(seed: int, fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_tables: dict[int, np.ndarray] = {}


def byte_values(data: np.ndarray, seed: int = 1) -> np.ndarray:
    """A random 64-bit value for each byte."""
    if seed not in _tables:
        _tables[seed] = _byte_table(seed, False)
    return _tables[seed][data]


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table asked for is kept."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for many spans of one array of 64-bit values."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    spans = (total[end] - total[start]) * powers(_BASE_INVERSE, len(values) + 1)[start]
    return mix(spans + (end - start).astype(np.uint64))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbours; empty if there are fewer values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values) * powers(_BASE, len(values)), out=total[1:])
    return mix((total[length:] - total[:n]) * powers(_BASE_INVERSE, n) + np.uint64(length))


@dataclass
class Words:
    """The words of several documents: byte spans in ``data`` and, per document, the range of its words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # document d has the words first[d] .. first[d + 1] - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 1, fold_case: bool = False) -> np.ndarray:
        return span_hashes(_byte_table(seed, fold_case)[self.data], self.start, self.end)


#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that end a word when only ASCII letters and digits and all non-ASCII characters count.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def split_words(texts: list[bytes | None], separator: np.ndarray = WHITESPACE) -> Words:
    """All words of ``texts``; a null text has none."""
    lengths = np.array([len(t) if t else 0 for t in texts], np.int64)
    data = np.frombuffer(b"\n" + b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    inside = ~separator[data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    begins = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
    return Words(data, start, end, np.searchsorted(start, begins))


def release_memory() -> None:
    """Give memory that earlier tasks freed back to the system. A worker lives on from task to task, and its allocators
    would otherwise keep the most that any task needed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one longer document."""
    import pyarrow.compute as pc

    release_memory()
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            done = size[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(begin, stop - begin)
            begin = stop


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns that an operator reads, so that extra columns of any name never reach it."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int = 32 << 20) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Gather sorted batches to tables that hold whole groups of equal keys, with the bounds of the groups. A table is
    cut at the first group that ends beyond ``limit`` bytes."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < limit:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if last:
            yield table.slice(0, last), bounds(keys[:last])
            held = table.slice(last).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table.column(key).to_numpy())


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)
